"""Jobs over landed API responses: decoding, snapshots, roll-ups and listings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import snapshots as S
from queuelens.operators import status as ST
from queuelens.session import QUEUE_KEY, path_exists, prepare, read_table, run_dir
from queuelens.sources import archive as A
from queuelens.functions.times import parse_instant
from queuelens.schemas import RESPONSE_SHAPE
from queuelens.sources.responses import decode_responses as _decode


def landed(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "landed_responses")


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row (copies kept) with its parsed time, body validity and page counts."""
    d = _decode(landed(spark, root), RESPONSE_SHAPE)
    return d.select(
        "response_id", "repository", "branch",
        F.col("collected_ts").alias("collected_at"),
        "landed_at", "body_ok", "has_errors", "total_count",
        F.size("nodes").alias("node_count"),
    )


def extract_entries(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcome and entry count per distinct response."""
    return S.extract_entries(landed(spark, root))


def cap_page(spark: SparkSession, root: str, max_entries: int = S.MAX_ENTRIES, max_checks: int = S.MAX_CHECKS) -> DataFrame:
    """Entries and checks returned versus kept under the page cap."""
    return S.cap_page(landed(spark, root), max_entries, max_checks)


def normalize_entries(spark: SparkSession, root: str) -> DataFrame:
    """Kept queue nodes renamed to the snapshot entry fields."""
    return S.normalize_entries(landed(spark, root))


def normalize_checks(spark: SparkSession, root: str) -> DataFrame:
    """Kept context nodes merged into one check shape."""
    return S.normalize_checks(landed(spark, root))


def check_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Check counts and overall state per entry with a head commit."""
    r = S.entry_rollups(landed(spark, root))
    ci = F.col("ci")
    return r.select("response_id", "entry_no", ci["overall_state"].alias("overall_state"),
                    ci["total_checks"].alias("total_checks"), ci["running"].alias("running"),
                    ci["completed"].alias("completed"), ci["queued"].alias("queued"))


def ci_start_time(spark: SparkSession, root: str) -> DataFrame:
    """Earliest check start per entry with a head commit."""
    r = S.entry_rollups(landed(spark, root))
    return r.select("response_id", "entry_no", F.col("ci")["ci_started_at"].alias("ci_started_at"))


def time_in_queue(spark: SparkSession, root: str) -> DataFrame:
    """Age at poll time of every kept entry, as minutes, hours or days text."""
    return S.time_in_queue(landed(spark, root))


def collect_snapshots(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Build snapshots from landed responses and append the new ones to the archive.

    The archive is partitioned by UTC snapshot date; a rerun appends nothing
    already there.  Returns the snapshots of this table, one per response.
    """
    archive_path = archive_path or os.path.join(run_dir(spark, "collect_snapshots"), "archive")
    raw = landed(spark, root)
    snaps = S.build_snapshots(raw)
    existed = path_exists(spark, archive_path)
    dates = A.touched_dates(S.response_dates(raw)) if existed else None
    A.append_new(spark, snaps, archive_path, ("response_id",), dates=dates, layout="local")
    stored = A.read_archive(spark, archive_path, schema=snaps.schema)
    if existed:
        stored = A.of_dates(stored, dates).join(
            raw.select("response_id").distinct(), "response_id", "left_semi")
    return stored.select("response_id", *QUEUE_KEY, "collected_at", "fetch_ok", "total_prs")


def queue_status_listing(spark: SparkSession, root: str) -> DataFrame:
    """One listing row per kept entry of every successful response."""
    return ST.status_listing(S.response_entries(landed(spark, root)))


def current_queue_listing(spark: SparkSession, root: str) -> DataFrame:
    """The listing of each queue's most recent poll only."""
    raw = landed(spark, root)
    # Choosing each queue's newest poll needs only the envelope, not the body.
    polls = raw.select("response_id", *QUEUE_KEY, parse_instant("collected_at").alias("collected_ts"))
    latest = S.latest_per_queue(polls)
    cur = ST.status_listing(S.response_entries(raw.join(latest.select("response_id"), "response_id", "left_semi")))
    return cur.select(
        *QUEUE_KEY, "response_id", "collected_at", "entry_no", "pr_number", "pr_title", "author",
        "position", "state", "time_in_queue", "eta_seconds", "short_sha", "ci_overall_state",
        "total_checks", "running", "completed", "queued",
    )

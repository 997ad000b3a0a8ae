"""From landed responses to nested queue snapshots.

Everything here is a projection over one response at a time: higher-order
array functions (``slice``, ``transform``, ``filter``, ``aggregate``) nest,
cap and roll up inside the row, so building snapshots moves no body between
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.checks import check_name, check_status, details_url
from queuelens.functions.times import micros_between, parse_instant, time_in_queue_text, utc_date
from queuelens.schemas import RESPONSE, RESPONSE_SHAPE
from queuelens.sources.responses import decode_responses, distinct_responses, with_fetch_outcome

MAX_ENTRIES = 100
MAX_CHECKS = 100


def _cap(arr: Column, n: int | None) -> Column:
    return arr if n is None else F.slice(arr, 1, n)


def _count_status(checks: Column, status: str) -> Column:
    return F.size(F.filter(checks, lambda c: F.upper(c["status"]) == status)).cast("long")


def raw_contexts(node: Column, max_checks: int | None = MAX_CHECKS) -> Column:
    """The first ``max_checks`` context nodes of an entry's roll-up (empty if none)."""
    nodes = node["headCommit"]["statusCheckRollup"]["contexts"]["nodes"]
    return _cap(F.coalesce(nodes, F.array()), max_checks)


def normalize_check(c: Column) -> Column:
    """One context node in the archived check shape."""
    return F.struct(
        check_name(c["name"], c["context"]).alias("name"),
        check_status(c["status"], c["state"]).alias("status"),
        c["conclusion"].alias("conclusion"),
        c["startedAt"].alias("started_at"),
        c["completedAt"].alias("completed_at"),
        details_url(c["detailsUrl"], c["targetUrl"]).alias("details_url"),
    )


def earliest_start(starts: Column) -> Column:
    """Smallest non-empty start time, compared as text; null when none."""
    return F.array_min(F.filter(starts, lambda s: s.isNotNull() & (s != "")))


def rollup(node: Column, max_checks: int | None = MAX_CHECKS, with_checks: bool = True) -> Column:
    """``ci_status`` of an entry: counts on raw status, state, CI start, checks.

    Null without a head commit.  With a commit but no roll-up the counts are 0,
    the state and start are null and the check list is empty.  Jobs that need
    only the counts pass ``with_checks=False`` and skip building the list.
    """
    roll = node["headCommit"]["statusCheckRollup"]
    raw = raw_contexts(node, max_checks)
    has = roll.isNotNull()
    zero = F.lit(0).cast("long")
    status = F.struct(
        F.when(has, F.coalesce(roll["state"], F.lit("UNKNOWN"))).alias("overall_state"),
        F.when(has, earliest_start(F.transform(raw, lambda c: c["startedAt"]))).alias("ci_started_at"),
        F.when(has, F.size(raw).cast("long")).otherwise(zero).alias("total_checks"),
        F.when(has, _count_status(raw, "IN_PROGRESS")).otherwise(zero).alias("running"),
        F.when(has, _count_status(raw, "COMPLETED")).otherwise(zero).alias("completed"),
        F.when(has, _count_status(raw, "QUEUED")).otherwise(zero).alias("queued"),
        *([F.transform(raw, normalize_check).alias("checks")] if with_checks else []),
    )
    return F.when(node["headCommit"].isNotNull(), status)


def age_seconds(collected: Column, enqueued_text: Column) -> Column:
    """Seconds from enqueue to poll, microseconds kept; may be negative."""
    return micros_between(collected, parse_instant(enqueued_text)) / F.lit(1e6)


def normalize_node(node: Column, collected: Column, max_checks: int | None = MAX_CHECKS) -> Column:
    """One raw queue node in the archived entry shape."""
    pr = node["pullRequest"]
    commit = node["headCommit"]
    return F.struct(
        node["position"].alias("position"),
        node["state"].alias("state"),
        pr["number"].alias("pr_number"),
        pr["title"].alias("pr_title"),
        pr["url"].alias("pr_url"),
        pr["author"]["login"].alias("author"),
        node["enqueuedAt"].alias("enqueued_at"),
        node["estimatedTimeToMerge"].alias("estimated_time_to_merge_seconds"),
        time_in_queue_text(age_seconds(collected, node["enqueuedAt"])).alias("time_in_queue"),
        F.when(commit.isNotNull(), F.struct(commit["oid"].alias("sha"), commit["commitUrl"].alias("url"))).alias("commit"),
        rollup(node, max_checks).alias("ci_status"),
    )


def response_pages(landed: DataFrame, distinct: bool = True, schema=RESPONSE) -> DataFrame:
    """Decoded responses with ``fetch_ok``; one row per response id by default.

    Copies of a response are dropped before decoding.  Jobs with small outputs
    decode first and drop copies of their small rows instead
    (``distinct_small``).
    """
    raw = distinct_responses(landed) if distinct else landed
    return with_fetch_outcome(decode_responses(raw, schema)).drop("body")


def distinct_small(rows: DataFrame) -> DataFrame:
    """Drop copies of a redelivered response from already-reduced rows (copies reduce to equal rows)."""
    return rows.distinct()


def kept_nodes(max_entries: int | None = MAX_ENTRIES) -> Column:
    return _cap(F.col("nodes"), max_entries)


def build_snapshots(
    landed: DataFrame,
    max_entries: int | None = MAX_ENTRIES,
    max_checks: int | None = MAX_CHECKS,
    distinct: bool = True,
) -> DataFrame:
    """One nested snapshot per distinct landed response.

    Columns: response_id, repository, branch, collected_at, fetch_ok,
    total_prs (entries kept, never the server's count), timestamp (UTC ISO
    text), snapshot_date (UTC date) and entries.
    """
    pages = response_pages(landed, distinct)
    collected = F.col("collected_ts")
    entries = F.transform(kept_nodes(max_entries), lambda n: normalize_node(n, collected, max_checks))
    return pages.select(
        "response_id",
        "repository",
        "branch",
        collected.alias("collected_at"),
        "fetch_ok",
        F.size(kept_nodes(max_entries)).cast("long").alias("total_prs"),
        F.date_format(collected, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        utc_date(collected).alias("snapshot_date"),
        entries.alias("entries"),
    )


def extract_entries(landed: DataFrame) -> DataFrame:
    """Per distinct response: fetch outcome and the uncapped number of nodes."""
    pages = response_pages(landed, distinct=False, schema=RESPONSE_SHAPE)
    return distinct_small(pages.select(
        "response_id",
        "repository",
        "branch",
        F.col("collected_ts").alias("collected_at"),
        "fetch_ok",
        F.size("nodes").cast("long").alias("entry_count"),
    ))


def cap_page(landed: DataFrame, max_entries: int | None = MAX_ENTRIES, max_checks: int | None = MAX_CHECKS) -> DataFrame:
    """What the page cap keeps and cuts, per distinct successful response."""
    pages = response_pages(landed, distinct=False, schema=RESPONSE_SHAPE).where("fetch_ok")
    kept = kept_nodes(max_entries)
    lengths = F.transform(kept, lambda n: F.coalesce(F.size(n["headCommit"]["statusCheckRollup"]["contexts"]["nodes"]), F.lit(0)))
    capped = lengths if max_checks is None else F.transform(lengths, lambda x: F.least(x, F.lit(max_checks)))
    total = lambda arr: F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return distinct_small(pages.select(
        "response_id",
        F.size("nodes").cast("long").alias("nodes_returned"),
        F.size(kept).cast("long").alias("entries_kept"),
        total(lengths).alias("checks_returned"),
        total(capped).alias("checks_kept"),
    ))


def response_entries(landed: DataFrame, max_entries: int | None = MAX_ENTRIES) -> DataFrame:
    """One row per kept node of each distinct successful response.

    Columns: response_id, repository, branch, collected_at, queue_size,
    entry_no (1-based place in the node array) and node (raw struct).  Failed
    fetches have no nodes, so they need no filter, which would parse each body twice.
    """
    pages = response_pages(landed)
    kept = kept_nodes(max_entries)
    return pages.select(
        "response_id",
        "repository",
        "branch",
        F.col("collected_ts").alias("collected_at"),
        F.size(kept).cast("long").alias("queue_size"),
        F.posexplode(kept).alias("pos", "node"),
    ).withColumn("entry_no", (F.col("pos") + 1).cast("int")).drop("pos")


def normalize_entries(landed: DataFrame) -> DataFrame:
    """Flat, renamed entry fields of every kept node."""
    e = response_entries(landed)
    n = F.col("node")
    return e.select(
        "response_id",
        "entry_no",
        n["position"].alias("position"),
        n["state"].alias("state"),
        n["pullRequest"]["number"].alias("pr_number"),
        n["pullRequest"]["title"].alias("pr_title"),
        n["pullRequest"]["url"].alias("pr_url"),
        n["pullRequest"]["author"]["login"].alias("author"),
        n["enqueuedAt"].alias("enqueued_at"),
        n["estimatedTimeToMerge"].alias("estimated_time_to_merge_seconds"),
        n["headCommit"]["oid"].alias("commit_sha"),
        n["headCommit"]["commitUrl"].alias("commit_url"),
    )


def normalize_checks(landed: DataFrame, max_checks: int | None = MAX_CHECKS) -> DataFrame:
    """One row per kept context node, in the merged check shape."""
    e = response_entries(landed)
    rows = e.select("response_id", "entry_no", F.posexplode(raw_contexts(F.col("node"), max_checks)).alias("pos", "c"))
    c = F.col("c")
    return rows.select(
        "response_id",
        "entry_no",
        (F.col("pos") + 1).cast("int").alias("check_no"),
        check_name(c["name"], c["context"]).alias("name"),
        check_status(c["status"], c["state"]).alias("status"),
        c["conclusion"].alias("conclusion"),
        c["startedAt"].alias("started_at"),
        c["completedAt"].alias("completed_at"),
        details_url(c["detailsUrl"], c["targetUrl"]).alias("details_url"),
    )


def entry_rollups(landed: DataFrame, max_checks: int | None = MAX_CHECKS) -> DataFrame:
    """Roll-up of every kept entry that has a head commit."""
    e = response_entries(landed).where(F.col("node")["headCommit"].isNotNull())
    return e.select("response_id", "entry_no", rollup(F.col("node"), max_checks, with_checks=False).alias("ci"))


def time_in_queue(landed: DataFrame) -> DataFrame:
    """Age text of every kept entry whose enqueue time parses."""
    e = response_entries(landed)
    age = age_seconds(F.col("collected_at"), F.col("node")["enqueuedAt"])
    return (
        e.select("response_id", "entry_no", age.alias("age_seconds"))
        .where(F.col("age_seconds").isNotNull())
        .withColumn("time_in_queue", time_in_queue_text(F.col("age_seconds")))
    )


def response_dates(landed: DataFrame) -> DataFrame:
    """UTC snapshot date of each landed row, from the envelope time alone (no body decoding)."""
    return landed.select(F.to_date(parse_instant("collected_at")).alias("snapshot_date"))


def latest_per_queue(pages: DataFrame) -> DataFrame:
    """Per queue, the response with the greatest collected time, ties by greater id.

    ``max_by`` is a partial aggregate, so even the busiest queue is reduced
    map-side before the shuffle.
    """
    order = F.struct(F.col("collected_ts"), F.col("response_id"))
    return pages.groupBy("repository", "branch").agg(F.max_by("response_id", order).alias("response_id"))

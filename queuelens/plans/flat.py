"""Jobs over the flat poll, entry and check tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.checks import check_name, check_status, details_url
from queuelens.operators import status as ST
from queuelens.functions.times import time_in_queue_text, utc_date
from queuelens.operators.snapshots import MAX_CHECKS, MAX_ENTRIES, age_seconds, earliest_start
from queuelens.session import QUEUE_KEY, path_exists, run_dir, table
from queuelens.sources import archive as A


def entry_numbering(spark: SparkSession, root: str) -> DataFrame:
    """1-based place of every entry within its poll, by position then entry id."""
    e = table(spark, root, "queue_entries").select("entry_id", "poll_id", "position")
    return ST.number_entries(e).withColumn("entry_no", F.col("entry_no").cast("int"))


def kept_checks(checks: DataFrame, max_checks: int | None = MAX_CHECKS) -> DataFrame:
    """Distinct checks of each entry in ``check_no`` order, the first ``max_checks`` only.

    Sorted once within each entry: copies then stand side by side, and the
    same order serves to drop them, to rank the others and to group them
    later.  Sorting can spill, and no task keeps a table of all its rows.
    """
    row = [c for c in checks.columns if c != "entry_id"]
    w = Window.partitionBy("entry_id").orderBy("check_no", *[c for c in row if c != "check_no"])
    copy = F.lag(F.struct(*row)).over(w).eqNullSafe(F.struct(*row))
    ranked = checks.withColumn("copy", copy).where("NOT copy").drop("copy").withColumn("check_rank", F.row_number().over(w))
    return ranked if max_checks is None else ranked.where(F.col("check_rank") <= max_checks)


def _count(status: str):
    return F.count_if(F.upper("status") == status)


def rollup_flat(entries: DataFrame, checks: DataFrame, max_checks: int | None = MAX_CHECKS) -> DataFrame:
    """Per entry with a head commit: counts on raw status, CI start and state.

    Without a roll-up the counts are 0 and state and start are null; a
    roll-up without check rows gives zero counts.
    """
    agg = kept_checks(checks, max_checks).groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("total_checks"),
        _count("IN_PROGRESS").alias("running"),
        _count("COMPLETED").alias("completed"),
        _count("QUEUED").alias("queued"),
        F.min(F.nullif(F.col("started_at"), F.lit(""))).alias("ci_started_at"),
    )
    has = F.coalesce(F.col("rollup_present"), F.lit(False))
    zero = F.lit(0).cast("long")
    e = entries.where(F.col("head_oid").isNotNull()).select("entry_id", "rollup_present", "rollup_state")
    j = e.join(agg, "entry_id", "left")
    return j.select(
        "entry_id",
        F.when(has, F.coalesce("rollup_state", F.lit("UNKNOWN"))).alias("overall_state"),
        *[F.when(has, F.coalesce(c, zero)).otherwise(zero).alias(c) for c in ("total_checks", "running", "completed", "queued")],
        F.when(has, F.col("ci_started_at")).alias("ci_started_at"),
    )


def check_rollup_flat(spark: SparkSession, root: str) -> DataFrame:
    """Check roll-up per entry from the flat check table."""
    return rollup_flat(table(spark, root, "queue_entries"), table(spark, root, "entry_checks"))


def check_classification(spark: SparkSession, root: str) -> DataFrame:
    """Symbol and label of every distinct check."""
    c = ST.classify_checks(ST.distinct_checks(table(spark, root, "entry_checks")))
    return c.select("entry_id", "check_no", F.col("check_name").alias("name"), "symbol", "label")


def check_preview(spark: SparkSession, root: str, n: int = ST.PREVIEW_CHECKS) -> DataFrame:
    """First ``n`` checks of each entry, classified, and the number left out."""
    return ST.check_preview(table(spark, root, "entry_checks"), n)


def nest_polls(
    polls: DataFrame,
    entries: DataFrame,
    checks: DataFrame,
    max_entries: int | None = MAX_ENTRIES,
    max_checks: int | None = MAX_CHECKS,
) -> DataFrame:
    """One nested snapshot per poll from the flat tables, entries and checks in order.

    The result has the archive's snapshot shape (``timestamp`` text and each
    entry's ``time_in_queue`` included), so it can be reported on like any
    collected snapshot.

    Checks are grouped per entry (at most ``max_checks`` each) and entries per
    poll (at most ``max_entries`` each), so every collected list is bounded by
    the page cap.  A failed or empty poll keeps its row with an empty list.
    """
    read = checks.select(
        "entry_id",
        "check_no",
        check_name(F.col("name"), F.col("context")).alias("name"),
        check_status(F.col("status"), F.col("state")).alias("status"),
        "conclusion",
        "started_at",
        "completed_at",
        details_url(F.col("details_url"), F.col("target_url")).alias("details_url"),
        F.upper("status").alias("raw_status"),
    )
    kc = kept_checks(read, max_checks)
    check = F.struct("check_no", "name", "status", "conclusion", "started_at", "completed_at", "details_url", "raw_status")
    per_entry = kc.groupBy("entry_id").agg(F.sort_array(F.collect_list(check)).alias("cl"))

    w = Window.partitionBy("poll_id").orderBy("position", "entry_id")
    ranked = entries.withColumn("entry_no", F.row_number().over(w))
    if max_entries is not None:
        ranked = ranked.where(F.col("entry_no") <= max_entries)

    cl = F.coalesce(F.col("cl"), F.array())
    has = F.coalesce(F.col("rollup_present"), F.lit(False))
    kept = F.when(has, cl).otherwise(F.array())
    zero = F.lit(0).cast("long")

    def n_status(s):
        return F.size(F.filter(kept, lambda c: c["raw_status"] == s)).cast("long")

    ci = F.struct(
        F.when(has, F.coalesce("rollup_state", F.lit("UNKNOWN"))).alias("overall_state"),
        F.when(has, earliest_start(F.transform(kept, lambda c: c["started_at"]))).alias("ci_started_at"),
        F.when(has, F.size(kept).cast("long")).otherwise(zero).alias("total_checks"),
        n_status("IN_PROGRESS").alias("running"),
        n_status("COMPLETED").alias("completed"),
        n_status("QUEUED").alias("queued"),
        F.transform(kept, lambda c: F.struct(
            c["name"].alias("name"), c["status"].alias("status"), c["conclusion"].alias("conclusion"),
            c["started_at"].alias("started_at"), c["completed_at"].alias("completed_at"),
            c["details_url"].alias("details_url"))).alias("checks"),
    )
    commit = F.col("head_oid").isNotNull()
    entry = F.struct(
        F.col("entry_no"),
        F.col("position"),
        F.col("state"),
        F.col("pr_number"),
        F.col("pr_title"),
        F.col("pr_url"),
        F.col("author"),
        F.col("enqueued_at"),
        F.col("estimated_time_to_merge").alias("estimated_time_to_merge_seconds"),
        F.lit(None).cast("string").alias("time_in_queue"),
        F.when(commit, F.struct(F.col("head_oid").alias("sha"), F.col("commit_url").alias("url"))).alias("commit"),
        F.when(commit, ci).alias("ci_status"),
    )
    per_poll = ranked.join(per_entry, "entry_id", "left").groupBy("poll_id").agg(
        F.sort_array(F.collect_list(entry)).alias("el")
    )
    ok = F.col("fetch_error").isNull()
    collected = F.col("collected_at")

    def finish(e):
        age = time_in_queue_text(age_seconds(collected, e["enqueued_at"]))
        return e.dropFields("entry_no").withField("time_in_queue", age)

    entries_out = F.transform(F.coalesce(F.when(ok, F.col("el")), F.array()), finish)
    return polls.join(per_poll, "poll_id", "left").select(
        "poll_id",
        *QUEUE_KEY,
        "collected_at",
        ok.alias("fetch_ok"),
        F.size(entries_out).cast("long").alias("total_prs"),
        F.date_format(collected, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        utc_date(collected).alias("snapshot_date"),
        entries_out.alias("entries"),
    )


def flat_snapshot_assembly(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Nest the flat tables into snapshots, append polls the archive lacks, and read them back."""
    archive_path = archive_path or os.path.join(run_dir(spark, "flat_snapshot_assembly"), "archive")
    snaps = nest_polls(table(spark, root, "queue_polls"), table(spark, root, "queue_entries"), table(spark, root, "entry_checks"))
    polls = table(spark, root, "queue_polls").select("poll_id", utc_date(F.col("collected_at")).alias("snapshot_date"))
    existed = path_exists(spark, archive_path)
    A.append_new(spark, snaps, archive_path, ("poll_id",), dates=A.touched_dates(polls) if existed else None)
    stored = A.read_archive(spark, archive_path)
    if existed:
        stored = stored.join(polls.select("poll_id"), "poll_id", "left_semi")
    return stored.select("poll_id", *QUEUE_KEY, "collected_at", "fetch_ok", "total_prs")

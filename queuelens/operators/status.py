"""Queue status listing, entry numbering and CI check classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.checks import check_label, check_name, check_status, check_symbol
from queuelens.operators.snapshots import age_seconds, rollup
from queuelens.functions.times import time_in_queue_text

NA = "N/A"
PREVIEW_CHECKS = 10


def status_listing(entries: DataFrame) -> DataFrame:
    """One row per kept entry: identity, place, age, ETA, short commit, CI state and counts.

    ``entries`` is one row per kept node (``response_entries``).  Missing text
    shows ``N/A``; an ETA of null or 0 hides both ETA columns; without a head
    commit the commit and CI columns are null, and a commit without a roll-up
    shows ``UNKNOWN``.
    """
    n = F.col("node")
    pr = n["pullRequest"]
    eta = F.nullif(n["estimatedTimeToMerge"], F.lit(0))
    ci = rollup(n, with_checks=False)
    has_commit = n["headCommit"].isNotNull()
    return entries.select(
        "response_id",
        "repository",
        "branch",
        "collected_at",
        "queue_size",
        "entry_no",
        pr["number"].alias("pr_number"),
        F.coalesce(pr["title"], F.lit(NA)).alias("pr_title"),
        F.coalesce(pr["author"]["login"], F.lit(NA)).alias("author"),
        n["position"].alias("position"),
        F.coalesce(n["state"], F.lit(NA)).alias("state"),
        F.coalesce(pr["url"], F.lit(NA)).alias("pr_url"),
        time_in_queue_text(age_seconds(F.col("collected_at"), n["enqueuedAt"])).alias("time_in_queue"),
        eta.alias("eta_seconds"),
        F.floor(eta / 60).cast("long").alias("eta_minutes"),
        F.substring(n["headCommit"]["oid"], 1, 7).alias("short_sha"),
        F.when(has_commit, F.coalesce(ci["overall_state"], F.lit("UNKNOWN"))).alias("ci_overall_state"),
        ci["ci_started_at"].alias("ci_started_at"),
        ci["total_checks"].alias("total_checks"),
        ci["running"].alias("running"),
        ci["completed"].alias("completed"),
        ci["queued"].alias("queued"),
    )


def number_entries(entries: DataFrame, group: str = "poll_id", order: tuple[str, ...] = ("position", "entry_id")) -> DataFrame:
    """1-based place of each entry within its poll, distinct even when positions repeat.

    A poll holds at most one page of entries, so each window partition is small.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return entries.withColumn("entry_no", F.row_number().over(w))


def distinct_checks(checks: DataFrame) -> DataFrame:
    """One row per (entry_id, check_no).

    Rows sharing that key are whole-row copies, so a plain ``distinct`` gives
    the same rows as de-duplicating on the key, but as a hash aggregate with
    map-side combining instead of a sort-based one over the largest table.
    """
    return checks.distinct()


def classify_checks(checks: DataFrame) -> DataFrame:
    """Name, status symbol and label of each flat check row."""
    status = F.upper(check_status(F.col("status"), F.col("state")))
    return checks.select(
        "*",
        check_name(F.col("name"), F.col("context")).alias("check_name"),
        check_symbol(status, F.col("conclusion")).alias("symbol"),
        check_label(status, F.col("conclusion")).alias("label"),
    )


def check_preview(checks: DataFrame, n: int = PREVIEW_CHECKS) -> DataFrame:
    """The first ``n`` distinct checks of each entry, classified, and how many more there are."""
    w = Window.partitionBy("entry_id")
    ranked = (
        classify_checks(distinct_checks(checks))
        .withColumn("_rank", F.row_number().over(w.orderBy("check_no")))
        .withColumn("_total", F.count(F.lit(1)).over(w))
    )
    return ranked.where(F.col("_rank") <= n).select(
        "entry_id",
        "check_no",
        F.col("check_name").alias("name"),
        "symbol",
        "label",
        F.greatest(F.col("_total") - n, F.lit(0)).cast("long").alias("more_checks"),
    )

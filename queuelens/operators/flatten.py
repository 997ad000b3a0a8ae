"""Flatten nested snapshots to entry and check rows, and nest them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.schemas import SNAPSHOT


def flatten_entries(snaps: DataFrame, keep: tuple[str, ...] = ("repository", "branch", "timestamp")) -> DataFrame:
    """One row per entry element; null or empty entries give no row."""
    return snaps.select(*keep, F.posexplode("entries").alias("pos", "e")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("entry_no"), "e"
    )


def flatten_checks(snaps: DataFrame, keep: tuple[str, ...] = ("repository", "branch", "timestamp")) -> DataFrame:
    """One row per check element of each entry; entries without checks give no row."""
    e = flatten_entries(snaps, keep)
    return e.select(
        *keep,
        "entry_no",
        F.col("e.pr_number").alias("pr_number"),
        F.posexplode("e.ci_status.checks").alias("pos", "c"),
    ).select(*keep, "entry_no", (F.col("pos") + 1).cast("int").alias("check_no"), "pr_number", "c")


def split_snapshots(numbered: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Snapshot, entry and check tables keyed by ``row_id`` and 1-based places.

    Flags record whether a list was null or empty so nesting can restore it.
    """
    top = numbered.select(
        "row_id", "timestamp", "repository", "branch", "total_prs",
        F.col("entries").isNull().alias("entries_null"),
    )
    entries = numbered.select("row_id", F.posexplode("entries").alias("pos", "e")).select(
        "row_id",
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        F.col("e").dropFields("ci_status").alias("e"),
        F.col("e.ci_status").dropFields("checks").alias("ci"),
        F.col("e.ci_status.checks").isNull().alias("checks_null"),
    )
    checks = numbered.select("row_id", F.posexplode("entries").alias("epos", "e")).select(
        "row_id",
        (F.col("epos") + 1).cast("int").alias("entry_no"),
        F.posexplode("e.ci_status.checks").alias("pos", "c"),
    ).select("row_id", "entry_no", (F.col("pos") + 1).cast("int").alias("check_no"), "c")
    return top, entries, checks


def nest_snapshots(top: DataFrame, entries: DataFrame, checks: DataFrame) -> DataFrame:
    """Rebuild nested rows from ``split_snapshots`` output, in array order.

    Lists are gathered per entry and per snapshot, each bounded by the page
    cap of what was archived.
    """
    per_entry = checks.groupBy("row_id", "entry_no").agg(F.sort_array(F.collect_list(F.struct("check_no", "c"))).alias("cl"))
    e = entries.join(per_entry, ["row_id", "entry_no"], "left")
    checks_list = F.when(F.col("checks_null"), F.lit(None)).otherwise(
        F.transform(F.coalesce("cl", F.array()), lambda x: x["c"])
    )
    ci = F.when(F.col("ci").isNull(), F.lit(None)).otherwise(F.col("ci").withField("checks", checks_list))
    entry = F.col("e").withField("ci_status", ci)
    names = [f.name for f in SNAPSHOT["entries"].dataType.elementType.fields]
    ordered = F.struct(*[entry[n].alias(n) for n in names])
    per_row = e.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("entry_no", ordered.alias("v")))).alias("el"))
    j = top.join(per_row, "row_id", "left")
    ents = F.when(F.col("entries_null"), F.lit(None)).otherwise(F.transform(F.coalesce("el", F.array()), lambda x: x["v"]))
    return j.select("row_id", "timestamp", "repository", "branch", "total_prs", ents.alias("entries"))

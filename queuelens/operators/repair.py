"""Repair of stored counts in the snapshot archive that disagree with what they sum up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.session import QUEUE_KEY

CI_FIELDS = ("total_checks", "running", "completed", "queued", "ci_started_at")


def _summed_up(checks: Column) -> dict[str, Column]:
    """What an entry's ``CI_FIELDS`` must be, by its checks."""
    count = lambda status: F.size(F.filter(checks, lambda c: F.upper(c["status"]) == status)).cast("long")
    starts = F.filter(F.transform(checks, lambda c: c["started_at"]), lambda t: t != "")
    values = F.size(checks).cast("long"), count("IN_PROGRESS"), count("COMPLETED"), count("QUEUED"), F.array_min(starts)
    return dict(zip(CI_FIELDS, values))


def _repaired_entry(entry: Column) -> Column:
    ci = entry["ci_status"]
    right = ci
    for field, value in _summed_up(ci["checks"]).items():
        right = right.withField(field, value)
    return F.when(ci["checks"].isNull(), entry).otherwise(entry.withField("ci_status", right))


def repaired(snapshots: DataFrame) -> DataFrame:
    """The same rows with sizes, check counts and CI starts that fit their entries and checks.

    What rests on a missing entry list, CI status or check list stays as it is.
    """
    size = F.when(F.col("entries").isNull(), F.col("total_prs")).otherwise(F.size("entries").cast("long"))
    return snapshots.withColumns({"total_prs": size, "entries": F.transform("entries", _repaired_entry)})


def replaced_values(snapshots: DataFrame) -> DataFrame:
    """One row per value that ``repaired`` replaces, as text: ``field``, ``old_value`` and ``new_value``.

    ``entry_no`` is the entry's place from 1, and null for the snapshot's own
    size.  A snapshot stored twice gives its rows twice.
    """
    change = lambda entry_no, field, old, new: F.struct(
        entry_no.cast("int").alias("entry_no"), F.lit(field).alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    def of_entry(entry: Column, place: Column) -> Column:
        ci = entry["ci_status"]
        found = F.array(*[change(place + 1, field, ci[field], new) for field, new in _summed_up(ci["checks"]).items()])
        return F.when(ci["checks"].isNull(), F.array().cast(_CHANGES)).otherwise(found)

    own = F.array(change(F.lit(None), "total_prs", F.col("total_prs"), F.size("entries")))
    changes = F.concat(own, F.flatten(F.transform("entries", of_entry)))
    rows = snapshots.where("entries is not null").select(*QUEUE_KEY, "timestamp", F.inline(changes))
    return rows.where("not (old_value <=> new_value)")


_CHANGES = "array<struct<entry_no:int,field:string,old_value:string,new_value:string>>"

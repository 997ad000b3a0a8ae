"""The queue report: one row per snapshot with depth, clear time and head CI runtime.

Works on archive rows (``timestamp, repository, branch, total_prs, entries``)
whatever their source.  Every metric reads one array field through the
element path (``entries.field``) before indexing, so a Parquet scan reads only
the three nested leaves it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.text import one_decimal
from queuelens.functions.times import minutes_between, parse_instant, report_date, report_time
from queuelens.session import QUEUE_KEY

PST = "-08:00"
# Bytes of a snapshot file's name up to the end of its date: merge_queue_YYYYMMDD.
NAME_PART = 20
REPORT_METRICS = ("num_prs", "estimated_clear_time_minutes", "top_job_ci_runtime_minutes")


def queue_depth(total_prs: Column | str = "total_prs", entries: str = "entries") -> Column:
    """Stored queue size, else the number of entries, else 0."""
    size = F.array_size(F.col(f"{entries}.estimated_time_to_merge_seconds"))
    return F.coalesce(F.col(total_prs) if isinstance(total_prs, str) else total_prs, size, F.lit(0)).cast("long")


def clear_time(entries: str = "entries") -> Column:
    """Last element's estimated time to merge, in minutes (not the largest, not the last non-null)."""
    last = F.try_element_at(F.col(f"{entries}.estimated_time_to_merge_seconds"), F.lit(-1))
    return (last / F.lit(60.0)).cast("double")


def head_ci_start_text(entries: str = "entries") -> Column:
    """CI start text of the head of the queue (first element only)."""
    return F.try_element_at(F.col(f"{entries}.ci_status.ci_started_at"), F.lit(1))


def head_ci_runtime(collected: Column, entries: str = "entries") -> Column:
    """Minutes the head's CI had been running at the snapshot; null if negative or unknown."""
    d = minutes_between(collected, parse_instant(head_ci_start_text(entries)))
    return F.when(d >= 0, d)


def head_start_ok(entries: str = "entries") -> Column:
    """The head's CI start is null, empty or ISO (else the snapshot is rejected)."""
    s = head_ci_start_text(entries)
    return s.isNull() | (s == "") | parse_instant(s).isNotNull()


def report_columns(snapshots: DataFrame, offset: str = PST, keep: tuple[str, ...] = ()) -> DataFrame:
    """The report columns of every archive row, valid or not (no filter).

    Rows whose time does not parse get null times; callers that know which
    rows are valid (file validation) use this to keep all rows in one pass.
    """
    collected = parse_instant("timestamp")
    rows = snapshots.select(
        *keep,
        "repository",
        "branch",
        collected.alias("collected_at"),
        queue_depth().alias("num_prs"),
        clear_time().alias("estimated_clear_time_minutes"),
        head_ci_runtime(collected).alias("top_job_ci_runtime_minutes"),
    )
    return rows.select(
        *keep,
        "repository",
        "branch",
        "collected_at",
        report_date(F.col("collected_at"), offset).alias("date_pst"),
        report_time(F.col("collected_at"), offset).alias("time_pst"),
        *REPORT_METRICS,
    )


def report_rows(snapshots: DataFrame, offset: str = PST, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows of archive snapshots whose times parse.

    Columns: ``keep`` columns, repository, branch, collected_at, date_pst,
    time_pst and the three metrics.  An empty queue keeps its row; a snapshot
    stored twice gives two equal rows.
    """
    collected = parse_instant("timestamp")
    rows = snapshots.select(
        *keep,
        "repository",
        "branch",
        collected.alias("collected_at"),
        queue_depth().alias("num_prs"),
        clear_time().alias("estimated_clear_time_minutes"),
        head_ci_runtime(collected).alias("top_job_ci_runtime_minutes"),
        head_start_ok().alias("_start_ok"),
    ).where(F.col("collected_at").isNotNull() & F.col("_start_ok"))
    return rows.select(
        *keep,
        "repository",
        "branch",
        "collected_at",
        report_date(F.col("collected_at"), offset).alias("date_pst"),
        report_time(F.col("collected_at"), offset).alias("time_pst"),
        *REPORT_METRICS,
    )


def report_summary(report: DataFrame, by: tuple[str, ...] = QUEUE_KEY) -> DataFrame:
    """Plain means per group: depth over all rows, the other two over non-null rows (0 if none)."""
    grouped = report.groupBy(*by) if by else report.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("num_prs").alias("avg_num_prs"),
        F.coalesce(F.avg("estimated_clear_time_minutes"), F.lit(0.0)).alias("avg_clear_time_minutes"),
        F.coalesce(F.avg("top_job_ci_runtime_minutes"), F.lit(0.0)).alias("avg_ci_runtime_minutes"),
    ).where(F.col("n_rows") > 0)
    return agg.select(
        *by,
        "n_rows",
        "avg_num_prs",
        "avg_clear_time_minutes",
        "avg_ci_runtime_minutes",
        one_decimal(F.col("avg_num_prs")).alias("avg_num_prs_text"),
        one_decimal(F.col("avg_clear_time_minutes")).alias("avg_clear_time_text"),
        one_decimal(F.col("avg_ci_runtime_minutes")).alias("avg_ci_runtime_text"),
    )


def datetime_pst(date_col: str = "date_pst", time_col: str = "time_pst") -> Column:
    """Report date and time text joined into a wall-clock timestamp without zone."""
    return F.to_timestamp_ntz(F.concat_ws(" ", F.col(date_col), F.col(time_col)), F.lit("yyyy-MM-dd HH:mm:ss"))


def metric_series(report: DataFrame, by: tuple[str, ...] = QUEUE_KEY) -> DataFrame:
    """The three report metrics as one long series; null values give no row."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in REPORT_METRICS
    ])
    return (
        report.select(*by, datetime_pst().alias("datetime_pst"), F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def order_report(report: DataFrame, by: tuple[str, ...] = QUEUE_KEY) -> DataFrame:
    """Number each queue's rows in legacy order: file name, full path, then time.

    Rows are numbered within the part of the name that holds the date, on top
    of the rows of earlier parts, so no task sorts a queue's whole history.
    """
    name = F.regexp_extract("source_file", r"([^/]*)$", 1).cast("binary")
    rows = report.withColumn("_name", name).withColumn("_part", F.substring("_name", 1, NAME_PART))
    until = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*by, "_part").agg(F.count("*").alias("_rows")).select(
        *by, "_part", F.coalesce(F.sum("_rows").over(until), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_part").orderBy("_name", F.col("source_file").cast("binary"), "collected_at")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in (*by, "_part")]
    numbered = rows.withColumn("_no", F.row_number().over(within)).alias("r").join(parts.alias("p"), same)
    return numbered.select(*[F.col(f"r.{c}") for c in report.columns], (F.col("_before") + F.col("_no")).cast("int").alias("row_no"))


def ingest_counts(validated: DataFrame) -> DataFrame:
    """Files found, report rows produced and files rejected, in one row."""
    return validated.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("valid")).alias("rows_produced"),
    ).select("files_found", "rows_produced", (F.col("files_found") - F.col("rows_produced")).alias("files_rejected"))

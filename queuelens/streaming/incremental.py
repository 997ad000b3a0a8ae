"""Incremental maintenance of the legacy report and the hour-of-day profile.

Both keep their result in tables of the catalog (``sources.catalog``), and a
run writes only the days that it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.times import utc_date
from queuelens.operators import hourly as H
from queuelens.operators import report as R
from queuelens.schemas import SNAPSHOT_REPORT_SHAPE
from queuelens.session import QUEUE_KEY, prepare, written
from queuelens.sources import catalog
from queuelens.sources.snapshot_files import file_name, snapshot_files_only, validate_snapshots
from queuelens.streaming.collect import EVERY_30_MINUTES, start

SNAPSHOT_FILES = "file_path string, modified_at timestamp, content string"
REPORT_COLUMNS = (
    "source_file", "repository", "branch", "collected_at", "date_pst", "time_pst",
    "num_prs", "estimated_clear_time_minutes", "top_job_ci_runtime_minutes",
)


def _file_day() -> F.Column:
    """Day of a snapshot file: the stamp in its name, which a rewrite doesn't change."""
    day = F.regexp_extract(file_name(F.col("source_file")), r"^merge_queue_(\d{8})_", 1)
    return F.when(day != "", day).otherwise(F.lit("unknown"))


def merge_report(files: DataFrame, table: str, folder: str) -> None:
    """Merge the report rows of snapshot files (``file_path``, ``modified_at``, ``content``) into the report.

    The table holds one row for every file ever seen, that of its latest
    ``modified_at``.  A file that became invalid stays with its
    ``reject_reason`` and so leaves the report.
    """
    validated = validate_snapshots(snapshot_files_only(files), SNAPSHOT_REPORT_SHAPE)
    keep = ("source_file", "modified_at", "valid", "reject_reason")
    rows = R.report_columns(validated.select(*keep, "snapshot.*"), keep=keep).withColumn(catalog.DAY, _file_day())
    catalog.merge(rows, table, folder, ("source_file",), F.struct("modified_at", "valid"))


def start_report(spark: SparkSession, source: str, table: str, folder: str, checkpoint: str, trigger: str = EVERY_30_MINUTES):
    """Keep the report up to date from snapshot files landing in ``source`` as Parquet rows.

    The checkpoint remembers what was read: a run without new rows reads and
    writes nothing.
    """
    files = prepare(spark).readStream.schema(SNAPSHOT_FILES).parquet(source)
    return start(files.writeStream.foreachBatch(lambda batch, _: merge_report(batch, table, folder)), checkpoint, trigger)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The current report: one row per file that is valid now."""
    return spark.table(table).where("valid").select(*REPORT_COLUMNS)


def rejected_files(spark: SparkSession, table: str) -> DataFrame:
    """Files that are invalid now, with the reason."""
    return spark.table(table).where("not valid").select("source_file", "modified_at", "reject_reason")


def apply_snapshots(spark: SparkSession, snapshots: DataFrame, store: str, tables: str) -> None:
    """Fold a batch of archive snapshots into the stored hour-of-day profile.

    ``<tables>_cells`` holds the first sample of every queue, date and hour;
    a batch writes only the dates it touches.  ``<tables>_counts`` holds, by
    month, how many cells of a queue's hour have each depth; medians come from
    these counts alone, and only touched months are counted again.
    ``<tables>_applied`` lists the snapshots already folded in, which are
    passed over.  It is written last: a run stopped midway is simply repeated.
    """
    prepare(spark)
    cells, counts, applied = (f"{tables}_{name}" for name in ("cells", "counts", "applied"))
    rows = R.report_rows(snapshots).select(*QUEUE_KEY, "collected_at", "date_pst", "time_pst", "num_prs").distinct()
    rows = rows.withColumn(catalog.DAY, catalog.day_of(utc_date(F.col("collected_at"))))
    catalog.create(spark, applied, rows.schema, os.path.join(store, "applied"))
    days = [r[0] for r in rows.select(catalog.DAY).distinct().collect()]
    done = spark.table(applied).where(F.col(catalog.DAY).isin(days))
    rows = written(rows.join(done, [*QUEUE_KEY, "collected_at", "num_prs"], "left_anti"), "new_snapshots")
    if rows.isEmpty():
        return
    first = H.with_date_hour(rows).select(*QUEUE_KEY, "date", "hour", "collected_at", "num_prs", F.col("date_pst").alias(catalog.DAY))
    earliest = F.struct(-F.unix_micros("collected_at"), -F.col("num_prs"))
    catalog.merge(first, cells, os.path.join(store, "cells"), (*QUEUE_KEY, "date", "hour"), earliest)

    months = [r[0] for r in first.select(F.substring(catalog.DAY, 1, 7)).distinct().collect()]
    touched = spark.table(cells).where(F.substring(catalog.DAY, 1, 7).isin(months))
    by_month = H.depth_counts(H.hourly_dense_grid(touched).withColumn("month", F.date_format("date", "yyyy-MM")), (*QUEUE_KEY, "month"))
    catalog.create(spark, counts, by_month.schema, os.path.join(store, "counts"), ("month",))
    catalog.replace(by_month, counts, os.path.join(store, "counts"), "month", months)
    rows.write.mode("append").partitionBy(catalog.DAY).saveAsTable(applied)


def read_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The stored profile: the grid of first samples with medians from the counts."""
    medians = H.upper_medians(spark.table(f"{tables}_counts"))
    return H.flag_medians(H.hourly_dense_grid(spark.table(f"{tables}_cells")), medians)

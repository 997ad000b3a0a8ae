"""Queue report jobs over the snapshot archive and the legacy snapshot folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.times import parse_instant, report_date, report_time
from queuelens.operators import report as R
from queuelens.schemas import REPORT_COLUMNS, SNAPSHOT_REPORT_SHAPE
from queuelens.session import QUEUE_KEY, path_below, prepare, read_table, run_dir
from queuelens.sources import report_csv
from queuelens.sources.snapshot_files import file_name, read_snapshot_folder, valid_snapshots, validate_snapshots


def archive(spark: SparkSession, root: str) -> DataFrame:
    """The nested snapshot archive table."""
    prepare(spark)
    return read_table(spark, root, "queue_snapshots")


def queue_report_archive(spark: SparkSession, root: str) -> DataFrame:
    """The queue report over every queue and the whole archive history."""
    return R.report_rows(archive(spark, root))


def select_queue_rows(spark: SparkSession, root: str, repository: str, branch: str = "main") -> DataFrame:
    """Archive rows of one queue, whole and unchanged (entries included); the filter reaches the scan."""
    snaps = archive(spark, root)
    return snaps.where((F.col("repository") == repository) & (F.col("branch") == branch))


def select_queue(spark: SparkSession, root: str, repository: str = "northwind-labs/core-platform", branch: str = "main") -> DataFrame:
    """One queue's archive rows, shown by time, queue and stored size; ``select_queue_rows`` keeps the entries."""
    return select_queue_rows(spark, root, repository, branch).select("timestamp", "repository", "branch", "total_prs")


def queue_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every archived snapshot: stored size, else entries, else 0."""
    return archive(spark, root).select("repository", "branch", "timestamp", R.queue_depth().alias("num_prs"))


def clear_time(spark: SparkSession, root: str) -> DataFrame:
    """Estimated minutes to clear every archived snapshot (last entry's ETA)."""
    return archive(spark, root).select(
        "repository", "branch", "timestamp", R.clear_time().alias("estimated_clear_time_minutes")
    )


def head_ci_runtime(spark: SparkSession, root: str) -> DataFrame:
    """Minutes the head's CI had run, for snapshots whose time parses."""
    collected = parse_instant("timestamp")
    return (
        archive(spark, root)
        .select("repository", "branch", collected.alias("collected_at"),
                R.head_ci_runtime(collected).alias("top_job_ci_runtime_minutes"))
        .where(F.col("collected_at").isNotNull())
    )


def event_time_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot time text (Z, offsets, naive) as one UTC instant."""
    return archive(spark, root).select("repository", "branch", "timestamp", parse_instant("timestamp").alias("collected_at"))


def report_clock(spark: SparkSession, root: str, offset: str = R.PST) -> DataFrame:
    """Report date and time text on a fixed-offset clock."""
    collected = parse_instant("timestamp")
    rows = archive(spark, root).select("repository", "branch", collected.alias("collected_at")).where(
        F.col("collected_at").isNotNull()
    )
    return rows.select(
        "repository", "branch", "collected_at",
        report_date(F.col("collected_at"), offset).alias("date_pst"),
        report_time(F.col("collected_at"), offset).alias("time_pst"),
    )


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean depth, clear time and head CI runtime per queue, with one-decimal text."""
    return R.report_summary(queue_report_archive(spark, root))


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Depth, clear time and CI runtime per queue as one long time series."""
    return R.metric_series(queue_report_archive(spark, root))


def write_report_csv(spark: SparkSession, root: str, name: str = "queue_report_csv") -> DataFrame:
    """Write the archive report as one CSV folder per queue and read it back by ``name``.

    The new report replaces any earlier one of that name in the catalog.
    """
    out = os.path.join(run_dir(spark, "report_csv"), "reports")
    report_csv.write_report(queue_report_archive(spark, root), out)
    report_csv.publish_report(spark, out, name)
    return report_csv.read_report_folders(spark, out)


# Legacy snapshot folder -------------------------------------------------------

def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "snapshot_files")


def validate(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot file with ``valid`` and the first ``reject_reason``."""
    return validate_snapshots(snapshot_files(spark, root), SNAPSHOT_REPORT_SHAPE).select("source_file", "valid", "reject_reason")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files found, rows produced and files rejected for one report run."""
    return R.ingest_counts(validate_snapshots(snapshot_files(spark, root), SNAPSHOT_REPORT_SHAPE))


def legacy_report(validated: DataFrame) -> DataFrame:
    """Report rows of the valid files, keyed by ``source_file``."""
    return R.report_rows(valid_snapshots(validated), keep=("source_file",))


def queue_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The queue report of the table of legacy snapshot files, with its side outputs."""
    return report_files(spark, snapshot_files(spark, root), out or run_dir(spark, "queue_report"))


def report_files(spark: SparkSession, files: DataFrame, out: str, by: tuple[str, ...] = QUEUE_KEY, order: tuple = ()) -> DataFrame:
    """Build the report of snapshot files and write it, its summary, counts and rejected files to ``out``.

    One pass decodes every file and writes ``checked/``, partitioned by
    ``outcome``: ``outcome=report`` holds the report rows, ``outcome=rejected``
    the quarantined files with their reason.  The counts of files found, rows
    produced and files rejected are observed during that same pass and
    written to ``counts/``.  ``csv/`` (one CSV folder per queue, or
    per value of ``by``) and ``summary/`` (their means) are built from the
    written report, which is also what is returned.  ``by`` may name
    ``folder``, the folder of the snapshot file.  Without files the report is empty.
    """
    validated = validate_snapshots(files, SNAPSHOT_REPORT_SHAPE)
    observed = Observation("ingest")
    checked = R.report_columns(validated.select("source_file", "modified_at", "valid", "reject_reason", "snapshot.*"),
                               keep=("source_file", "modified_at", "valid", "reject_reason"))
    checked = checked.withColumn("outcome", F.when(F.col("valid"), F.lit("report")).otherwise(F.lit("rejected")))
    checked.observe(observed, F.count(F.lit(1)).alias("files_found"), F.count_if("valid").alias("rows_produced")).write.partitionBy(
        "outcome").parquet(os.path.join(out, "checked"))
    found = observed.get
    spark.createDataFrame(
        [(found["files_found"], found["rows_produced"], found["files_found"] - found["rows_produced"])],
        "files_found long, rows_produced long, files_rejected long",
    ).write.parquet(os.path.join(out, "counts"))
    report_cols = ["source_file", *QUEUE_KEY, "collected_at", "date_pst", "time_pst", *R.REPORT_METRICS]
    report = spark.read.schema(checked.schema).parquet(os.path.join(out, "checked")).where(F.col("outcome") == "report").select(*report_cols)
    folder = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    placed = report.withColumn("folder", F.when(folder == "", ".").otherwise(folder))
    report_csv.write_report(placed, os.path.join(out, "csv"), by, order)
    R.report_summary(placed, by).write.parquet(os.path.join(out, "summary"))
    return report


def folder_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """One report CSV for every folder below ``path`` that holds valid snapshot files, read back.

    Rows are in order of file name; ``row_no`` counts them from 1 and
    ``folder`` is relative to ``path`` (``.`` for ``path`` itself).  Under
    ``out`` are also the summary per folder and the rejected files, as
    ``report_files`` writes them.  An empty tree gives no rows.
    """
    prepare(spark)
    out = out or run_dir(spark, "folder_report")
    files = read_snapshot_folder(spark, path)
    files = files.withColumn("file_path", path_below(spark, path, F.col("file_path")))
    report_files(spark, files, out, ("folder",), (file_name(F.col("source_file")).cast("binary"),))
    rows = report_csv.load_report(report_csv.read_report_lines(spark, os.path.join(out, "csv")))
    # Folder names are percent-encoded on storage, except for plus signs.
    written = F.replace(F.regexp_extract("file_name", r"/folder=([^/]*)/[^/]*$", 1), F.lit("+"), F.lit("%2B"))
    return rows.select(F.url_decode(written).alias("folder"), (F.col("line_no") - 1).alias("row_no"), *REPORT_COLUMNS)


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    """Files ``queue_report`` set aside under ``out``, with their reasons."""
    checked = spark.read.parquet(os.path.join(out, "checked"))
    return checked.where(F.col("outcome") == "rejected").select("source_file", "modified_at", "reject_reason")


def report_order(spark: SparkSession, root: str) -> DataFrame:
    """Legacy report rows numbered per queue in file-name order."""
    report = legacy_report(validate_snapshots(snapshot_files(spark, root), SNAPSHOT_REPORT_SHAPE))
    return R.order_report(report).select("source_file", *QUEUE_KEY, "collected_at", "row_no")

"""Archive jobs: writing, migrating, de-duplicating and flattening snapshots."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.times import parse_instant, utc_date
from queuelens.operators import compaction
from queuelens.operators import flatten as FL
from queuelens.operators import repair
from queuelens.plans.report import archive, snapshot_files
from queuelens.session import QUEUE_KEY, prepare, run_dir, written
from queuelens.sources import archive as A
from queuelens.sources import catalog
from queuelens.sources.snapshot_files import validate_snapshots

SNAPSHOT_COLUMNS = ("timestamp", "repository", "branch", "total_prs", "entries")


def dated(snaps: DataFrame) -> DataFrame:
    """Add ``collected_at`` and the UTC ``snapshot_date`` to archive rows."""
    ts = parse_instant("timestamp")
    return snaps.withColumn("collected_at", ts).withColumn("snapshot_date", utc_date(ts))


def write_snapshot_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append snapshots whose time parses to a date-partitioned archive; count what was written."""
    out = out or os.path.join(run_dir(spark, "write_snapshot_archive"), "archive")
    rows = dated(archive(spark, root)).where(F.col("collected_at").isNotNull())
    A.write_snapshots(rows.select(*SNAPSHOT_COLUMNS, "collected_at", "snapshot_date"), out)
    written = A.read_archive(spark, out, schema=rows.schema)
    return written.groupBy(*QUEUE_KEY, "snapshot_date").agg(F.count(F.lit(1)).alias("snapshots"))


def flatten_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per queued entry per archived snapshot."""
    e = FL.flatten_entries(archive(spark, root))
    return e.select(
        *QUEUE_KEY, "timestamp", "entry_no",
        *[F.col(f"e.{c}").alias(c) for c in ("position", "pr_number", "state", "author", "estimated_time_to_merge_seconds")],
        F.col("e.commit").isNotNull().alias("has_commit"),
    )


def flatten_checks(spark: SparkSession, root: str) -> DataFrame:
    """One row per CI check per entry per archived snapshot."""
    c = FL.flatten_checks(archive(spark, root))
    return c.select(
        *QUEUE_KEY, "timestamp", "entry_no", "check_no", "pr_number",
        *[F.col(f"c.{x}").alias(x) for x in ("name", "status", "conclusion", "started_at")],
    )


def snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Flatten every archived row and nest it back; ``row_ok`` says it came back equal.

    Row numbers are fixed by a reliable checkpoint so both sides see the same rows.
    """
    from queuelens.session import shared_dir

    shared_dir(spark)
    numbered = archive(spark, root).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    rebuilt = FL.nest_snapshots(*FL.split_snapshots(numbered))
    orig = numbered.select("row_id", F.struct(*SNAPSHOT_COLUMNS).alias("orig"))
    back = rebuilt.select("row_id", F.struct(*SNAPSHOT_COLUMNS).alias("back"))
    return orig.join(back, "row_id", "left").select("row_id", F.col("orig").eqNullSafe(F.col("back")).alias("row_ok"))


def archive_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge snapshots into an archive keyed by queue and instant; repeats are dropped.

    Rows whose time does not parse go to ``rejected/run=<id>/``, one folder per run.  The merge appends
    only keys the archive lacks, so running it again changes nothing.
    """
    out = out or run_dir(spark, "archive_upsert")
    rows = dated(archive(spark, root))
    A.quarantine(rows.where(F.col("collected_at").isNull()).select(*SNAPSHOT_COLUMNS[:4]),
                 os.path.join(out, "rejected", f"run={uuid.uuid4().hex}"))
    key = (*QUEUE_KEY, "collected_at")
    batch = rows.where(F.col("collected_at").isNotNull()).dropDuplicates(list(key))
    path = os.path.join(out, "archive")
    A.append_new(spark, batch, path, key)
    return A.read_archive(spark, path, schema=rows.schema).select(*key, "snapshot_date", "timestamp", "total_prs")


def snapshot_archive_migration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move valid legacy snapshot files into the date-partitioned archive, keeping the file name.

    One pass decodes every file and writes ``checked/``, partitioned by
    ``outcome`` and ``snapshot_date``: ``outcome=archived`` is the archive
    (read it with ``read_migrated``), ``outcome=rejected`` the quarantined
    files with their reason.
    """
    out = out or run_dir(spark, "snapshot_archive_migration")
    validated = validate_snapshots(snapshot_files(spark, root))
    rows = validated.select(
        "source_file", "modified_at", "reject_reason", "collected_at",
        *[F.when(F.col("valid"), F.col(f"snapshot.{c}")).alias(c) for c in SNAPSHOT_COLUMNS],
        F.when(F.col("valid"), utc_date(F.col("collected_at"))).alias("snapshot_date"),
        F.when(F.col("valid"), F.lit("archived")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    (
        rows.hint("rebalance", "outcome", "snapshot_date")
        .write.partitionBy("outcome", "snapshot_date")
        .parquet(os.path.join(out, "checked"))
    )
    return read_migrated(spark, out).select("source_file", "collected_at", "snapshot_date", *QUEUE_KEY, "total_prs")


def read_migrated(spark: SparkSession, out: str) -> DataFrame:
    """The archive written by ``snapshot_archive_migration`` under ``out``."""
    checked = spark.read.parquet(os.path.join(out, "checked"))
    return checked.where(F.col("outcome") == "archived").drop("outcome", "reject_reason")


def migration_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Files ``snapshot_archive_migration`` set aside under ``out``, with their reasons."""
    checked = spark.read.parquet(os.path.join(out, "checked"))
    return checked.where(F.col("outcome") == "rejected").select("source_file", "modified_at", "reject_reason")


def compact_archive(spark: SparkSession, folder: str, name: str, file_bytes: int = compaction.FILE_BYTES) -> DataFrame:
    """Rewrite the closed dates of an archive into few files, and count files before and after.

    ``name`` is the archive's table in the catalog, made from the files in
    ``folder`` at the first run; read and append to it by that name from then
    on.  Returns one row per date: whether it's closed, its snapshots and
    entries, and the number of files that held and hold them.
    """
    prepare(spark)
    if not spark.catalog.tableExists(name):
        catalog.register(spark, name, folder)
    before = written(compaction.date_files(spark.table(name)).select("snapshot_date", F.col("files").alias("files_before")), "archive_files")
    compaction.compact(spark.table(name), name, folder, file_bytes)
    after = compaction.date_files(spark.table(name))
    latest = before.agg(F.max("snapshot_date").alias("latest"))
    return after.join(before, after.snapshot_date.eqNullSafe(before.snapshot_date)).join(F.broadcast(latest)).select(
        after.snapshot_date,
        F.coalesce(after.snapshot_date < F.col("latest"), F.lit(False)).alias("closed"),
        "snapshots", "entries", "files_before", F.col("files").alias("files_after"))


def archive_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the archive to a new folder with its stored counts put right, and list every replaced value.

    All rows are kept, also those whose time doesn't parse; repairing the
    result again replaces nothing.
    """
    snaps = archive(spark, root)
    out = out or os.path.join(run_dir(spark, "archive_repair"), "archive")
    A.write_snapshots(dated(repair.repaired(snaps)).select(*SNAPSHOT_COLUMNS, "snapshot_date"), out)
    return repair.replaced_values(snaps)


ARCHIVE_REPAIR = """
WITH s AS (
    SELECT row_number() OVER () AS id, * FROM queue_snapshots
), e AS (
    SELECT id, repository, branch, timestamp, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no FROM s
), c AS (
    SELECT id, entry_no, unnest(e.ci_status.checks) AS c FROM e
), sums AS (
    SELECT id, entry_no, count(*) FILTER (WHERE upper(c.status) = 'IN_PROGRESS') AS running, count(*) FILTER (WHERE upper(c.status) = 'COMPLETED') AS completed,
           count(*) FILTER (WHERE upper(c.status) = 'QUEUED') AS queued, min(nullif(c.started_at, '')) AS ci_started_at
    FROM c GROUP BY ALL
), ci AS (
    SELECT e.*, len(e.ci_status.checks) AS total, sums.* EXCLUDE (id, entry_no)
    FROM e LEFT JOIN sums USING (id, entry_no) WHERE e.ci_status.checks IS NOT NULL
), pairs AS (
    SELECT repository, branch, timestamp, NULL::INTEGER AS entry_no, 'total_prs' AS field, total_prs::VARCHAR AS old_value, len(entries)::VARCHAR AS new_value
    FROM s WHERE entries IS NOT NULL
    UNION ALL SELECT repository, branch, timestamp, entry_no, 'total_checks', e.ci_status.total_checks::VARCHAR, total::VARCHAR FROM ci
    UNION ALL SELECT repository, branch, timestamp, entry_no, 'running', e.ci_status.running::VARCHAR, coalesce(running, 0)::VARCHAR FROM ci
    UNION ALL SELECT repository, branch, timestamp, entry_no, 'completed', e.ci_status.completed::VARCHAR, coalesce(completed, 0)::VARCHAR FROM ci
    UNION ALL SELECT repository, branch, timestamp, entry_no, 'queued', e.ci_status.queued::VARCHAR, coalesce(queued, 0)::VARCHAR FROM ci
    UNION ALL SELECT repository, branch, timestamp, entry_no, 'ci_started_at', e.ci_status.ci_started_at, ci_started_at FROM ci
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""

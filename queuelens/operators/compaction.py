"""Compaction of a snapshot archive that grew by many small appends."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.sources import catalog
from queuelens.sources.archive import PARTITION

FILE_BYTES = 128 << 20
_COMPACTED = "compacted-"


def date_files(rows: DataFrame) -> DataFrame:
    """Per date of an archive: its ``snapshots``, ``entries``, ``files``, their ``bytes``, and whether it's ``tidy``.

    A tidy date was compacted and had no append since: its files come from one
    write to a compaction's folder.
    """
    path = F.col("_metadata.file_path")
    entries = F.coalesce(F.size("entries"), F.lit(0))
    files = rows.groupBy(PARTITION, path.alias("path"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count("*").alias("snapshots"), F.sum(F.greatest(entries, F.lit(0))).alias("entries"))
    write = F.regexp_extract("path", r"/part-\d+-([0-9a-f-]{36})", 1)
    return files.groupBy(PARTITION).agg(
        F.sum("snapshots").alias("snapshots"),
        F.sum("entries").alias("entries"),
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        ((F.count_distinct(write) == 1) & F.bool_and(F.contains("path", F.lit(f"/{_COMPACTED}")))).alias("tidy"),
    )


def compact(rows: DataFrame, table: str, folder: str, file_bytes: int = FILE_BYTES) -> list:
    """Rewrite the closed dates of the archive ``table`` into files of about ``file_bytes``.

    ``rows`` is the table as read.  A date is closed when the archive holds a
    later one.  The latest date, dates already in few enough files, and rows
    without a date stay as they are.  New files lie under ``folder``; the
    catalog points a date at them once all are written, so a run stopped
    midway neither loses nor doubles a row.  Returns the rewritten dates.
    """
    spark = rows.sparkSession
    found = date_files(rows).where(f"{PARTITION} is not null").select(PARTITION, "files", "bytes", "tidy").collect()
    latest = max((r[PARTITION] for r in found), default=None)
    wanted = {r[PARTITION]: -(-r.bytes // file_bytes) for r in found}
    dates = [r[PARTITION] for r in found if r[PARTITION] != latest and not r.tidy and r.files > wanted[r[PARTITION]]]
    if not dates:
        return []
    new = os.path.join(folder, f"{_COMPACTED}{uuid.uuid4().hex}")
    parts = F.create_map(*[F.lit(x) for date in dates for x in (date, wanted[date])])[F.col(PARTITION)]
    part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), parts)
    grown = rows.where(F.col(PARTITION).isin(dates)).withColumn("_part", part)
    tasks = sum(wanted[date] for date in dates)
    grown.repartition(tasks, PARTITION, "_part").drop("_part").sortWithinPartitions(PARTITION).write.partitionBy(PARTITION).parquet(new)
    catalog.point(spark, table, PARTITION, {str(date): f"{new}/{PARTITION}={date}" for date in dates})
    return dates

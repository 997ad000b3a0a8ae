"""The legacy snapshot folder: one indented JSON document per poll.

Files are named ``merge_queue_YYYYMMDD_HHMMSS.json``.  A folder can be read
straight from storage (``read_snapshot_folder``) or from a table of
``(file_path, modified_at, content)`` rows; both give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.sources.responses import one_document
from queuelens.functions.times import parse_instant
from queuelens.schemas import SNAPSHOT

SNAPSHOT_FILE_NAME = r"^merge_queue_.*\.json$"

# Reasons a snapshot file is set aside, in the order they are tested.
NOT_JSON = "not_json"
NO_TIMESTAMP = "no_timestamp"
BAD_TIMESTAMP = "bad_timestamp"
BAD_CI_START = "bad_ci_start"


def read_snapshot_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every snapshot file under ``path`` as ``(file_path, modified_at, content)``; other files aren't opened.

    Whole-file text, so a half-written file still gives a row and can be
    rejected with a reason instead of failing the read.  Spark passes over
    files of no bytes at all.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "merge_queue_*.json")
        .load(path)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string").alias("content"),
        )
    )


def file_name(path_col) -> F.Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def snapshot_files_only(files: DataFrame) -> DataFrame:
    """Rows whose file name matches ``merge_queue_*.json`` (``.tmp`` leftovers excluded)."""
    return files.where(file_name(F.col("file_path")).rlike(SNAPSHOT_FILE_NAME))


def validate_snapshots(files: DataFrame, schema=SNAPSHOT) -> DataFrame:
    """Parse each snapshot file and give the first reason it is rejected.

    Columns: source_file, modified_at, snapshot (parsed struct), collected_at,
    valid, reject_reason.  A file is ``not_json`` when it is empty or not one
    complete JSON object; ``no_timestamp`` when the timestamp is absent, null
    or empty; ``bad_timestamp`` when it is not ISO; ``bad_ci_start`` when the
    head entry's CI start is non-empty and not ISO.  Other fields never make a
    file invalid.  Jobs that only report pass ``SNAPSHOT_REPORT_SHAPE`` so the
    reader skips the checks and other entry fields.
    """
    content = F.col("content")
    is_json = F.coalesce(F.json_object_keys(content).isNotNull() & one_document(content), F.lit(False))
    snap = F.from_json(content, schema)
    parsed = snapshot_files_only(files).select(
        F.col("file_path").alias("source_file"),
        "modified_at",
        is_json.alias("is_json"),
        F.when(is_json, snap).alias("snapshot"),
    )
    ts_text = F.col("snapshot.timestamp")
    head_start = F.try_element_at(F.col("snapshot.entries.ci_status.ci_started_at"), F.lit(1))
    collected = parse_instant(ts_text)
    reason = (
        F.when(~F.col("is_json"), NOT_JSON)
        .when(ts_text.isNull() | (ts_text == ""), NO_TIMESTAMP)
        .when(collected.isNull(), BAD_TIMESTAMP)
        .when(head_start.isNotNull() & (head_start != "") & parse_instant(head_start).isNull(), BAD_CI_START)
    )
    return parsed.select(
        "source_file",
        "modified_at",
        "snapshot",
        collected.alias("collected_at"),
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
    )


def valid_snapshots(validated: DataFrame) -> DataFrame:
    """Valid files as archive rows: source_file plus the snapshot's own columns."""
    return validated.where("valid").select("source_file", "modified_at", "collected_at", "snapshot.*")

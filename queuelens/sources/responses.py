"""Landed API responses: envelope time, body decoding and fetch outcome."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.times import parse_instant
from queuelens.schemas import LANDED, RESPONSE
from queuelens.session import written

_END = "end of the text"


def one_document(text: F.Column) -> F.Column:
    """Whether a text is one JSON document to its end; the parser alone stops after the first.

    In an array of the text and a marker, the marker comes second only if the text is one document.
    """
    return F.get_json_object(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "$[1]") == _END


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed responses stored as Parquet or JSON Lines envelopes, with the declared schema."""
    reader = spark.read.schema(LANDED)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def decode_responses(landed: DataFrame, schema=RESPONSE) -> DataFrame:
    """Add ``collected_ts``, ``body_ok``, ``has_errors``, ``nodes`` and counts.

    ``body_ok`` is true when the body is one complete JSON object.
    ``has_errors`` is true when such a body has a top-level ``errors`` key,
    even beside data.  ``nodes`` is the raw node array of the merge queue,
    null when any level of the path is missing or the body is not valid.
    ``schema`` may be narrowed (``RESPONSE_SHAPE``) for jobs that only count.
    """
    keys = F.json_object_keys("body")
    body_ok = F.coalesce(keys.isNotNull() & one_document(F.col("body")), F.lit(False))
    parsed = F.from_json("body", schema)
    page = parsed["data"]["repository"]["mergeQueue"]["entries"]
    return landed.select(
        "*",
        parse_instant("collected_at").alias("collected_ts"),
        body_ok.alias("body_ok"),
        (body_ok & F.coalesce(F.array_contains(keys, "errors"), F.lit(False))).alias("has_errors"),
        F.when(body_ok, page["totalCount"]).alias("total_count"),
        F.when(body_ok, page["nodes"]).alias("nodes"),
    )


def with_fetch_outcome(decoded: DataFrame) -> DataFrame:
    """``fetch_ok``: a valid body without errors whose node path is an array.

    A failed fetch counts as an empty queue, so ``nodes`` becomes empty.
    """
    ok = F.col("body_ok") & ~F.col("has_errors") & F.col("nodes").isNotNull()
    return decoded.withColumn("fetch_ok", ok).withColumn(
        "nodes", F.when(ok, F.col("nodes")).otherwise(F.array())
    )


def distinct_responses(landed: DataFrame) -> DataFrame:
    """One row per ``response_id``: a redelivered response repeats the whole row.

    For Parquet files, ids and row positions tell which rows are surplus; only
    those few positions are joined, so no body leaves its task.  Rows that
    don't come from such files are moved as a whole.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        placed = landed.select("*", *place)
    except AnalysisException:
        return landed.dropDuplicates(["response_id"])
    copies = Window.partitionBy("response_id").orderBy("_file", "_row")
    numbered = placed.select("response_id", "_file", "_row", F.row_number().over(copies).alias("copy"))
    surplus = written(numbered.where("copy > 1").select("_file", "_row"), "surplus_responses")
    return placed.join(surplus, ["_file", "_row"], "left_anti").drop("_file", "_row")

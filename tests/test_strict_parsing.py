"""Texts that look right at their start only, and samples that don't depend on file splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from queuelens.functions.times import parse_instant
from queuelens.sources.responses import decode_responses

from builders import landed


def test_body_is_one_document(spark):
    bodies = [(1, "{}"), (2, "{}{}"), (3, "{} oops }"), (4, " {} \n"), (5, "[{}]"), (6, None), (7, "{}, {}"), (8, "{}] x"), (9, "{},")]
    rows = decode_responses(landed(spark, [(k, "2026-02-02T00:00:00Z", b) for k, b in bodies])).collect()
    assert {r.response_id for r in rows if r.body_ok} == {1, 4}


def test_instant_ends_with_its_text(spark):
    times = spark.createDataFrame([("2026-02-02T10:00:00Z",), ("2026-02-02T10:00:00Z\n",)], "t string")
    assert [r.ok for r in times.select(parse_instant(F.col("t")).isNotNull().alias("ok")).collect()] == [True, False]

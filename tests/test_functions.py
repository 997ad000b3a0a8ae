"""Column expressions: instants, report clock, time in queue, one decimal, check symbols."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuelens.functions import (
    parse_instant,
    report_date,
    report_time,
    time_in_queue_text,
)


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-08T03:00:56.266368+02:00", dt.datetime(2026, 3, 8, 1, 0, 56, 266368)),
    ("2025-10-29T04:07:35+02:00", dt.datetime(2025, 10, 29, 2, 7, 35)),
    ("2025-10-29T04:07:35-03:30", dt.datetime(2025, 10, 29, 7, 37, 35)),
    ("2025-10-29T04:08:38.549400", dt.datetime(2025, 10, 29, 4, 8, 38, 549400)),
    ("2025-10-29T04:08:38.5494", dt.datetime(2025, 10, 29, 4, 8, 38, 549400)),
    ("2025-10-29T04:08:00", dt.datetime(2025, 10, 29, 4, 8, 0)),
    ("2025-10-29T04:08:38Z", dt.datetime(2025, 10, 29, 4, 8, 38)),
    ("2025", None),
    ("2025-10-29", None),
    ("", None),
    (None, None),
    ("not a time", None),
    ("2026-02-30T01:00:00", None),
    ("2026-02-03T01:00:00.1234567", None),
])
def test_parse_instant(spark, text, expected):
    assert _one(spark, parse_instant(F.col("v")), text, "v string") == expected


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _one(spark, F.unix_micros(parse_instant(F.col("v"))), "2026-02-02T00:00:00", "v string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_report_clock_drops_fraction(spark):
    ts = parse_instant(F.col("v"))
    row = spark.createDataFrame([("2025-10-29T04:08:38.999999",)], "v string").select(
        report_date(ts).alias("d"), report_time(ts).alias("t")).first()
    assert (row.d, row.t) == ("2025-10-28", "20:08:38")


@pytest.mark.parametrize("age,text", [
    (-90, "-1 minutes"), (59, "0 minutes"), (60, "1 minutes"), (3599, "59 minutes"),
    (3600, "1.0 hours"), (4140, "1.1 hours"), (4500, "1.2 hours"), (86399, "24.0 hours"),
    (86400, "1.0 days"), (3 * 86400, "3.0 days"), (None, None),
])
def test_time_in_queue_text(spark, age, text):
    v = None if age is None else float(age)
    assert _one(spark, time_in_queue_text(F.col("v")), v, "v double") == text


def test_report_clock_ignores_session_zone(spark):
    from queuelens.functions.times import clock_hour, utc_date

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ts = parse_instant(F.col("v"))
        row = spark.createDataFrame([("2025-10-29T04:08:38.999999",)], "v string").select(
            report_date(ts).alias("d"), report_time(ts).alias("t"), utc_date(ts).alias("u"),
            clock_hour(ts, "-08:00").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.d, row.t, str(row.u), row.h) == ("2025-10-28", "20:08:38", "2025-10-29", 20)


@pytest.mark.parametrize("text,date,time", [
    ("1969-12-31T23:59:59.5Z", "1969-12-31", "15:59:59"),
    ("2026-03-08T10:30:00Z", "2026-03-08", "02:30:00"),
    ("2026-03-08T07:59:59Z", "2026-03-07", "23:59:59"),
])
def test_report_clock_edges(spark, text, date, time):
    ts = parse_instant(F.col("v"))
    row = spark.createDataFrame([(text,)], "v string").select(report_date(ts).alias("d"), report_time(ts).alias("t")).first()
    assert (row.d, row.t) == (date, time)

"""Property tests: age text and instant parsing agree with plain-Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuelens.functions import parse_instant, time_in_queue_text


def python_age_text(age: float) -> str:
    if age < 3600:
        return f"{int(age / 60)} minutes"
    if age / 3600 < 24:
        return f"{age / 3600:.1f} hours"
    return f"{age / 86400:.1f} days"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-10_000, max_value=40 * 86400), min_size=300, max_size=300))
def test_age_text_matches_python(spark, ages):
    ages = ages + [4500, 86399, 86400, 5 * 3600 + 180, 3 * 86400 + 4320]
    df = spark.createDataFrame([(float(a),) for a in ages], "age double")
    got = [r.t for r in df.select(time_in_queue_text(F.col("age")).alias("t")).collect()]
    assert got == [python_age_text(float(a)) for a in ages]


instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = st.sampled_from(["", "Z", "+00:00", "+02:00", "-03:30", "+05:45", "-08:00"])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(instants, offsets, st.sampled_from([0, 1, 3, 6])), min_size=200, max_size=200))
def test_parse_instant_matches_python(spark, cases):
    texts, want = [], []
    for t, off, digits in cases:
        base = t.strftime("%Y-%m-%dT%H:%M:%S")
        frac = f"{t.microsecond:06d}"[:digits]
        text = base + (f".{frac}" if digits else "") + off
        texts.append(text)
        py = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if py.tzinfo is None:
            py = py.replace(tzinfo=dt.timezone.utc)
        want.append(py.astimezone(dt.timezone.utc).replace(tzinfo=None))
    df = spark.createDataFrame([(x,) for x in texts], "v string")
    got = [r.t for r in df.select(parse_instant(F.col("v")).alias("t")).collect()]
    assert got == want

"""Streams and incremental jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid

import pytest

import builders
from queuelens.plans import collect
from queuelens.session import read_table
from queuelens.streaming import incremental as I


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land(spark, odd, landing, halves):
    """Land the small test table's rows in two arrival-ordered halves."""
    landed = read_table(spark, odd, "landed_responses")
    ordered = landed.orderBy("landed_at").collect()
    mid = len(ordered) // 2
    parts = [ordered[:mid], ordered[mid:]]
    for i in halves:
        spark.createDataFrame(parts[i], landed.schema).write.mode("append").parquet(landing)


HOURLY = ["repository", "branch", "window_start", "polls", "ok_polls", "max_depth", "sum_depth"]


@pytest.fixture()
def name():
    return f"t_{uuid.uuid4().hex}"


def _files(table):
    return {r[0] for r in table.select("_metadata.file_path").distinct().collect()}


def test_incremental_report_drops_file_that_became_invalid(spark, tmp_out, name):
    good = '{"timestamp": "2026-02-02T10:00:00", "repository": "r/x", "branch": "main", "entries": []}'
    path = "stats/r/x/main/merge_queue_20260202_100000.json"

    def version(day, content):
        return spark.createDataFrame([(path, dt.datetime(2026, 2, day), content)], I.SNAPSHOT_FILES)

    I.merge_report(version(2, good), name, tmp_out)
    assert I.read_report(spark, name).count() == 1
    # A made-up half-written file, then the older version again.
    I.merge_report(version(3, "{"), name, tmp_out)
    I.merge_report(version(2, good), name, tmp_out)
    assert I.read_report(spark, name).count() == 0
    assert [r.reject_reason for r in I.rejected_files(spark, name).collect()] == ["not_json"]


def test_late_snapshot_rewrites_one_date(spark, sf01, tmp_out, name):
    I.apply_snapshots(spark, read_table(spark, sf01, "queue_snapshots"), tmp_out, name)
    before = _files(spark.table(f"{name}_cells"))
    late = {"timestamp": "2026-02-10T20:00:00Z", "repository": "acme/late", "branch": "main", "total_prs": 4, "entries": []}
    I.apply_snapshots(spark, builders.snapshots(spark, [late]), tmp_out, name)
    new = _files(spark.table(f"{name}_cells")) - before
    assert new and all("day=2026-02-10" in f for f in new)
    cell = I.read_profile(spark, name).where("repository = 'acme/late' and observed").collect()
    assert [(c.hour, c.num_prs, c.median_prs) for c in cell] == [(12, 4, 4)]

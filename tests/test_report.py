"""Golden report, summary and hourly profile from eight snapshots; legacy file validation."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from builders import snapshots
from queuelens.operators import report as R
from queuelens.sources.snapshot_files import validate_snapshots

DAY = "2025-10-29T"


def _entry(eta, start=None, pos=1):
    return {"position": pos, "state": "QUEUED", "pr_number": 100 + pos, "estimated_time_to_merge_seconds": eta,
            "commit": {"sha": "abc", "url": "https://git.example.test/c"},
            "ci_status": {"overall_state": "PENDING", "ci_started_at": start, "total_checks": 0,
                          "running": 0, "completed": 0, "queued": 0, "checks": []}}


GOLDEN = [
    ("03:47:01.931479", []),
    ("04:08:38.549479", [_entry(5553, DAY + "04:07:35Z")]),
    ("07:04:40.422907", [_entry(5405, DAY + "07:04:33Z"), _entry(6436, DAY + "07:04:34Z", 2)]),
    ("09:04:44.993572", []),
    ("09:35:52.192496", []),
    ("10:04:48.018570", []),
    ("11:33:40.485066", []),
    ("12:46:06.069412", [_entry(5421, DAY + "12:33:23Z")]),
]

EXPECTED = [
    ("2025-10-28", "19:47:01", 0, None, None),
    ("2025-10-28", "20:08:38", 1, 92.55, 1.059158),
    ("2025-10-28", "23:04:40", 2, 107.266667, 0.123715),
    ("2025-10-29", "01:04:44", 0, None, None),
    ("2025-10-29", "01:35:52", 0, None, None),
    ("2025-10-29", "02:04:48", 0, None, None),
    ("2025-10-29", "03:33:40", 0, None, None),
    ("2025-10-29", "04:46:06", 1, 90.35, 12.717824),
]


@pytest.fixture()
def golden(spark):
    docs = [{"timestamp": DAY + t, "repository": "acme/widgets", "branch": "main", "total_prs": len(e), "entries": e}
            for t, e in GOLDEN]
    return R.report_rows(snapshots(spark, docs))


def _r(x):
    return None if x is None else round(x, 6)


def test_golden_report(golden):
    rows = golden.orderBy("collected_at").collect()
    got = [(r.date_pst, r.time_pst, r.num_prs, _r(r.estimated_clear_time_minutes), _r(r.top_job_ci_runtime_minutes))
           for r in rows]
    assert got == EXPECTED


def test_golden_summary(golden):
    s = R.report_summary(golden).first()
    assert (round(s.avg_num_prs, 6), round(s.avg_clear_time_minutes, 6), round(s.avg_ci_runtime_minutes, 6)) == (
        0.5, 96.722222, 4.633566)
    assert (s.avg_num_prs_text, s.avg_clear_time_text, s.avg_ci_runtime_text) == ("0.5", "96.7", "4.6")


def test_summary_of_no_rows_and_null_metrics(spark, golden):
    empty = golden.where("false")
    assert R.report_summary(empty, by=()).count() == 0
    zeros = R.report_summary(golden.where("num_prs = 0"), by=()).first()
    assert (zeros.avg_clear_time_minutes, zeros.avg_ci_runtime_minutes) == (0.0, 0.0)


def test_clear_time_rules(spark):
    def doc(etas, total=None):
        ents = [{"position": i + 1, "estimated_time_to_merge_seconds": e} for i, e in enumerate(etas)]
        return {"timestamp": "2026-02-02T00:00:00", "repository": "r/x", "branch": "main", "total_prs": total, "entries": ents}

    docs = [doc([600, 120]), doc([600, None]), doc([0]), doc([], 5), doc([1, 2], None)]
    rows = R.report_rows(snapshots(spark, docs)).collect()
    assert [r.estimated_clear_time_minutes for r in rows] == [2.0, None, 0.0, None, pytest.approx(2 / 60)]
    assert [r.num_prs for r in rows] == [2, 2, 1, 5, 2]


def test_head_runtime_rules(spark):
    def doc(starts):
        ents = [{"position": i + 1, "ci_status": {"ci_started_at": s}} for i, s in enumerate(starts)]
        return {"timestamp": "2026-02-02T10:00:00", "repository": "r/x", "branch": "main", "entries": ents}

    docs = [doc(["2026-02-02T10:00:01Z"]), doc(["2026-02-02T10:00:00Z"]), doc([None, "2026-02-02T09:00:00Z"]),
            doc([""]), doc(["junk"])]
    rows = R.report_rows(snapshots(spark, docs)).collect()
    assert [r.top_job_ci_runtime_minutes for r in rows] == [None, 0.0, None, None]


def _files(spark, items):
    return spark.createDataFrame(
        [(p, c) for p, c in items], "file_path string, content string"
    ).withColumn("modified_at", F.current_timestamp())


def test_validation_reasons(spark):
    good = {"timestamp": "2026-02-02T10:00:00", "repository": "r/x", "branch": "main", "total_prs": 0, "entries": []}
    bad_start = dict(good, entries=[{"position": 1, "ci_status": {"ci_started_at": "soon"}}])
    items = [
        ("stats/r/x/main/merge_queue_20260202_100000.json", json.dumps(good, indent=2)),
        ("stats/backup/merge_queue_20260202_100000.json", json.dumps(good, indent=2)),
        ("stats/r/x/main/merge_queue_20260202_100100.json", json.dumps(good, indent=2)[:40]),
        ("stats/r/x/main/merge_queue_20260202_100200.json", ""),
        ("stats/r/x/main/merge_queue_20260202_100300.json", json.dumps(dict(good, timestamp=""))),
        ("stats/r/x/main/merge_queue_20260202_100400.json", json.dumps({k: v for k, v in good.items() if k != "timestamp"})),
        ("stats/r/x/main/merge_queue_20260202_100500.json", json.dumps(dict(good, timestamp="2026"))),
        ("stats/r/x/main/merge_queue_20260202_100600.json", json.dumps(bad_start)),
        ("stats/r/x/main/merge_queue_20260202_100700.json", json.dumps(dict(good, total_prs="many"))),
        ("stats/r/x/main/merge_queue_20260202_100800.json.tmp", json.dumps(good)),
        ("stats/r/x/main/notes.txt", "x"),
    ]
    got = {r.source_file.split("/")[-1] + ("@backup" if "backup" in r.source_file else ""): r.reject_reason
           for r in validate_snapshots(_files(spark, items)).collect()}
    assert got == {
        "merge_queue_20260202_100000.json": None,
        "merge_queue_20260202_100000.json@backup": None,
        "merge_queue_20260202_100100.json": "not_json",
        "merge_queue_20260202_100200.json": "not_json",
        "merge_queue_20260202_100300.json": "no_timestamp",
        "merge_queue_20260202_100400.json": "no_timestamp",
        "merge_queue_20260202_100500.json": "bad_timestamp",
        "merge_queue_20260202_100600.json": "bad_ci_start",
        "merge_queue_20260202_100700.json": None,
    }


def test_report_scan_has_no_exchange(spark, odd):
    from queuelens.plans import report

    plan = report.queue_report_archive(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    scan = report.queue_report_archive(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "pr_title" not in scan and "checks" not in scan

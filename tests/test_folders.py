"""Jobs that take a folder, also an empty one, and jobs on empty tables."""

from __future__ import annotations

import json
import os

from queuelens.plans import collect, report
from queuelens.session import read_table

HEADER = "date_pst,time_pst,num_prs,estimated_clear_time_minutes,top_job_ci_runtime_minutes\n"


def _write(base, path, text):
    target = os.path.join(base, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_report_has_one_csv_per_folder(spark, tmp_out):
    tree = os.path.join(tmp_out, "tree")
    os.makedirs(tree)
    assert report.folder_report(spark, tree).count() == 0
    for k, (folder, stamp, hour) in enumerate([("a b+c", "20260202_100000", 9), ("a b+c", "20260201_100000", 11), ("a b+c/sub", "1", 3)]):
        snap = {"timestamp": f"2026-02-02T{hour:02d}:00:00Z", "total_prs": k, "entries": [{"estimated_time_to_merge_seconds": 100}]}
        _write(tree, f"{folder}/merge_queue_{stamp}.json", json.dumps(snap))
    _write(tree, "a b+c/merge_queue_0.json", "{")
    _write(tree, "a b+c/notes.json", "{}")
    _write(tree, "bad/merge_queue_0.json", " ")
    out = os.path.join(tmp_out, "out")
    rows = [(r.folder, r.row_no, r.num_prs, r.estimated_clear_time_minutes) for r in report.folder_report(spark, tree, out).collect()]
    assert sorted(rows) == [("a b+c", 1, 1, 100 / 60), ("a b+c", 2, 0, 100 / 60), ("a b+c/sub", 1, 2, 100 / 60)]
    assert {r.source_file for r in report.rejected_files(spark, out).collect()} == {"a b+c/merge_queue_0.json", "bad/merge_queue_0.json"}
    assert {(r.folder, r.avg_num_prs) for r in spark.read.parquet(f"{out}/summary").collect()} == {("a b+c", 0.5), ("a b+c/sub", 2.0)}


def test_empty_tables_give_empty_results(spark, sf001, tmp_out):
    for name in ("landed_responses", "snapshot_files"):
        read_table(spark, sf001, name).where("false").write.parquet(os.path.join(tmp_out, f"{name}.parquet"))
    for job in (report.queue_report, collect.collect_snapshots, collect.current_queue_listing, report.report_order):
        assert job(spark, tmp_out).count() == 0

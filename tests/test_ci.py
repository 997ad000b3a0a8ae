"""CI load, breakages and waits, and the repair of stored counts.  All snapshots here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import snapshots
from oracle import assert_matches
from queuelens.operators import ci, repair
from queuelens.plans import archive
from queuelens.plans import ci as jobs


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.queue_wait_breakdown, jobs.QUEUE_WAIT_BREAKDOWN),
    (jobs.ci_load_by_hour, jobs.CI_LOAD_BY_HOUR),
    (jobs.check_breakages, jobs.CHECK_BREAKAGES),
    (archive.archive_repair, archive.ARCHIVE_REPAIR),
])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_matches(job(spark, root), sql, root)


def check(status, start=None, end=None, conclusion=None, name="build"):
    day = lambda t: t and f"2026-02-02T{t}Z"
    return {"name": name, "status": status, "conclusion": conclusion, "started_at": day(start), "completed_at": day(end)}


def snapshot(at, *entries, day="2026-02-02"):
    return {"timestamp": f"{day}T{at}", "repository": "acme/widgets", "branch": "main", "total_prs": len(entries), "entries": list(entries)}


def entry(pr, checks, sha="a1", enqueued="2026-02-02T10:00:00Z"):
    return {"pr_number": pr, "enqueued_at": enqueued, "commit": {"sha": sha}, "ci_status": {"checks": checks}}


def clock(*parts):
    return dt.datetime(2026, 2, 2, *parts)


def test_wait_is_split_without_counting_overlaps_twice(spark):
    rows = ci.queue_wait_breakdown(snapshots(spark, [
        snapshot("10:20:00", entry(1, [check("IN_PROGRESS", "10:10:00"), check("COMPLETED", "10:12:00", "10:15:00")])),
        snapshot("11:00:00", entry(1, [check("COMPLETED", "10:10:00", "10:30:00"), check("completed", "10:25:00", "10:40:00")])),
        snapshot("09:00:00", entry(2, [])),  # listed before it was enqueued
        snapshot("10:30:00", entry(3, [check("QUEUED", "10:01:00")]), entry(4, [check("COMPLETED", "09:00:00", "10:05:00")])),
    ])).collect()
    got = {r.pr_number: (r.waiting_minutes, r.running_minutes, r.idle_minutes) for r in rows}
    assert got == {1: (10, 30, 20), 2: (0, 0, 0), 3: (30, 0, 0), 4: (0, 5, 25)}


def test_load_counts_a_run_once_and_not_at_its_end(spark):
    one = [check("COMPLETED", "10:50:00", "11:10:00"), check("COMPLETED", "11:10:00", "12:00:00")]
    rows = ci.ci_load_by_hour(snapshots(spark, [
        snapshot("12:30:00", entry(1, one), entry(2, one)),  # two PRs with one commit
        snapshot("12:40:00", entry(1, one), entry(3, [check("IN_PROGRESS", "12:10:00"), check("IN_PROGRESS", "12:50:00")], sha="b2")),
    ])).collect()
    got = {r.window_start: (r.runs, r.run_minutes, r.peak_runs) for r in rows}
    assert got == {clock(10): (1, 10, 1), clock(11): (2, 60, 1), clock(12): (1, 30, 1)}


def test_breakage_ends_at_the_next_success_also_on_a_later_day(spark):
    fail = lambda t, sha: entry(1, [check("COMPLETED", "08:00:00", t, "failure")], sha=sha)
    good = entry(1, [{**check("COMPLETED", conclusion="SUCCESS"), "completed_at": "2026-02-05T09:00:00Z"}], sha="c3")
    broken = [fail("10:00:00", "a1"), fail("11:00:00", "b2"), fail("11:30:00", "b2")]
    rows = ci.check_breakages(snapshots(spark, [snapshot("12:00:00", *broken), snapshot("12:30:00", *broken), snapshot("10:00:00", good, day="2026-02-05")]))
    assert [tuple(r)[3:] for r in rows.collect()] == [(clock(10), clock(11, 30), dt.datetime(2026, 2, 5, 9), 3, 2)]
    # A success at the instant of a failure parts it from the others.
    tie = entry(1, [check("COMPLETED", "08:00:00", "10:00:00", "SUCCESS")], sha="d4")
    assert ci.check_breakages(snapshots(spark, [snapshot("12:00:00", *broken[:2], tie)])).count() == 0


def test_repair_replaces_only_what_disagrees_and_is_done_at_once(spark, data_dir, tmp_out):
    whole = {**entry(1, [check("queued"), check("COMPLETED", "10:00:00", "10:05:00")])}
    whole["ci_status"] |= {"total_checks": 2, "running": 0, "completed": 2, "queued": 1, "ci_started_at": ""}
    rows = snapshots(spark, [{**snapshot("10:00:00", whole, {"pr_number": 2}), "total_prs": None}, {"timestamp": "junk", "total_prs": 7}])
    got = {(r.entry_no, r.field, r.old_value, r.new_value) for r in repair.replaced_values(rows).collect()}
    assert got == {(None, "total_prs", None, "2"), (1, "completed", "2", "1"), (1, "ci_started_at", "", "2026-02-02T10:00:00Z")}
    fixed = repair.repaired(rows)
    assert fixed.schema.simpleString() == rows.schema.simpleString()
    assert repair.replaced_values(fixed).count() == 0 and fixed.where("total_prs = 7 and entries is null").count() == 1

    out = f"{tmp_out}/archive"
    archive.archive_repair(spark, f"{data_dir}/odd", out)
    written = spark.read.parquet(out)
    before = archive.archive(spark, f"{data_dir}/odd")
    assert written.count() == before.count() and repair.replaced_values(written).count() == 0

"""Landed responses: fetch outcome, page cap, entry and check normalisation, roll-up."""

from __future__ import annotations

from builders import check_run, landed, node, page, status_context
from queuelens.operators import snapshots as S
from queuelens.operators import status as ST

T0 = "2026-02-02T12:00:00.000000Z"


def _by_id(df, key="response_id"):
    return {r[key]: r for r in df.collect()}


def test_fetch_outcome(spark):
    rows = [
        (1, T0, page([node(1, 11)])),
        (2, T0, {"errors": [{"message": "made up for the test"}], **page([node(1, 12)])}),
        (3, T0, {"data": {"repository": {"mergeQueue": None}}}),
        (4, T0, "<html>502 Bad Gateway</html>"),
        (5, T0, '{"data":{"repository":{"mergeQueue":{"entries":{"totalCount":1,"nodes":[{"id"'),
        (6, T0, None),
        (7, T0, page([], total=3)),
        (1, T0, page([node(1, 11)])),
    ]
    got = _by_id(S.extract_entries(landed(spark, rows)))
    assert len(got) == 7
    assert {k: (v.fetch_ok, v.entry_count) for k, v in got.items()} == {
        1: (True, 1), 2: (False, 0), 3: (False, 0), 4: (False, 0), 5: (False, 0), 6: (False, 0), 7: (True, 0),
    }
    snaps = _by_id(S.build_snapshots(landed(spark, rows)))
    assert snaps[2].total_prs == 0 and snaps[2].entries == []
    assert snaps[7].fetch_ok and snaps[7].total_prs == 0


def test_page_cap(spark):
    many_checks = [check_run(f"c{i}", "QUEUED", started="2026-02-02T11:00:00Z") for i in range(101)]
    nodes = [node(1, 1, contexts=many_checks)] + [node(i, i, commit=False) for i in range(2, 103)]
    df = landed(spark, [(1, T0, page(nodes))])
    cap = S.cap_page(df).first()
    assert (cap.nodes_returned, cap.entries_kept, cap.checks_returned, cap.checks_kept) == (102, 100, 101, 100)
    snap = S.build_snapshots(df).first()
    assert snap.total_prs == 100
    head = snap.entries[0].ci_status
    assert head.total_checks == 100 and head.queued == 100 and len(head.checks) == 100
    small = S.cap_page(df, max_entries=1, max_checks=10).first()
    assert (small.entries_kept, small.checks_kept) == (1, 10)


def test_rollup_counts_and_start(spark):
    checks = [
        check_run("a", "queued", started=None),
        check_run("b", "COMPLETED", "SUCCESS", started=""),
        check_run("c", "WAITING", started="2026-02-02T10:05:00Z"),
        status_context("lint", "SUCCESS"),
        check_run("d", "in_progress", started="2026-02-02T10:01:00Z"),
    ]
    nodes = [node(1, 1, contexts=checks), node(2, 2, rollup=False), node(3, 3, commit=False),
             node(4, 4, rollup_state=None, contexts=[])]
    snap = S.build_snapshots(landed(spark, [(1, T0, page(nodes))])).first()
    ci = snap.entries[0].ci_status
    assert (ci.total_checks, ci.running, ci.completed, ci.queued) == (5, 1, 1, 1)
    assert ci.ci_started_at == "2026-02-02T10:01:00Z" and ci.overall_state == "PENDING"
    no_roll = snap.entries[1].ci_status
    assert (no_roll.total_checks, no_roll.running, no_roll.overall_state, no_roll.ci_started_at, no_roll.checks) == (0, 0, None, None, [])
    assert snap.entries[2].ci_status is None and snap.entries[2].commit is None
    assert snap.entries[3].ci_status.overall_state == "UNKNOWN"


def test_check_normalisation(spark):
    checks = [
        {"name": "", "context": "lint", "state": "SUCCESS", "targetUrl": "https://ci.example.test/t"},
        {"name": None, "status": None, "detailsUrl": "", "targetUrl": "https://ci.example.test/u"},
        {"name": "build", "status": "completed", "conclusion": "SKIPPED", "detailsUrl": "https://ci.example.test/d"},
    ]
    df = landed(spark, [(1, T0, page([node(1, 1, contexts=checks)]))])
    rows = S.normalize_checks(df).orderBy("check_no").collect()
    assert [(r.check_no, r.name, r.status, r.details_url) for r in rows] == [
        (1, "lint", "SUCCESS", "https://ci.example.test/t"),
        (2, "Unknown", "UNKNOWN", "https://ci.example.test/u"),
        (3, "build", "completed", "https://ci.example.test/d"),
    ]


def test_status_listing(spark):
    nodes = [node(1, 7, eta=0, author=None, title=None), node(2, 8, eta=119, commit=False),
             node(None, 9, eta=None, rollup=False, enqueued=None)]
    entries = S.response_entries(landed(spark, [(1, T0, page(nodes)), (2, T0, page([]))]))
    rows = ST.status_listing(entries).orderBy("entry_no").collect()
    assert len(rows) == 3
    a, b, c = rows
    assert (a.queue_size, a.pr_title, a.author, a.eta_seconds, a.eta_minutes, a.short_sha) == (3, "N/A", "N/A", None, None, "0123456")
    assert (a.time_in_queue, a.ci_overall_state) == ("2.0 hours", "PENDING")
    assert (b.eta_seconds, b.eta_minutes, b.short_sha, b.ci_overall_state, b.total_checks) == (119, 1, None, None, None)
    assert (c.position, c.time_in_queue, c.ci_overall_state, c.total_checks) == (None, None, "UNKNOWN", 0)


def test_latest_per_queue_ignores_arrival_order(spark):
    rows = [(5, "2026-02-02T12:00:00Z", page([node(1, 1)])), (3, "2026-02-02T13:00:00Z", page([])),
            (4, "2026-02-02T13:00:00Z", page([]))]
    pages = S.response_pages(landed(spark, rows))
    assert S.latest_per_queue(pages).first().response_id == 4


def test_build_snapshots_has_no_python_udf(spark, odd):
    from queuelens.plans import collect

    plan = collect.landed(spark, odd).transform(S.build_snapshots)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_timestamp_round_trips(spark):
    snap = S.build_snapshots(landed(spark, [(1, "2026-02-02T12:00:00.5+00:00", page([]))])).first()
    assert snap.timestamp == "2026-02-02T12:00:00.500000Z"
    assert str(snap.snapshot_date) == "2026-02-02"

"""Hand-built polls, entries and checks for the statistics jobs."""

from __future__ import annotations

import datetime as dt

Q = ("acme/widgets", "main")


def _polls(spark, rows):
    """(poll_id, minute, failed) rows of one made-up queue."""
    data = [(pid, *Q, dt.datetime(2026, 2, 2, 8) + dt.timedelta(minutes=m), "HTTP 502" if bad else None, 0)
            for pid, m, bad in rows]
    return spark.createDataFrame(data, "poll_id long, repository string, branch string, collected_at timestamp, "
                                       "fetch_error string, total_count long")


def _entries(spark, rows):
    """(entry_id, poll_id, pr_number, head_oid) rows."""
    data = [(eid, pid, f"N{eid}", 1, "QUEUED", 60, None, pr, "t", "u", "a", "c", oid, None, True, "PENDING")
            for eid, pid, pr, oid in rows]
    return spark.createDataFrame(data, "entry_id long, poll_id long, node_id string, position long, state string, "
                                       "estimated_time_to_merge long, enqueued_at string, pr_number long, pr_title string, "
                                       "pr_url string, author string, pr_created_at string, head_oid string, "
                                       "commit_url string, rollup_present boolean, rollup_state string")


CHECK_ROWS = "entry_id string, check_no int, kind string, name string, status string, conclusion string, started_at string, completed_at string, details_url string, context string, state string, target_url string"


def _check_rows(spark):
    """Made-up runs of one check: failed on the first entry, passed later on the second; one row comes twice."""
    failed = ("e1", 0, "run", "build", "COMPLETED", "FAILURE", "2026-01-01T00:00:00Z", "2026-01-01T00:10:00Z", "u", None, None, None)
    passed = ("e2", 0, "run", "build", "COMPLETED", "SUCCESS", "2026-01-01T00:20:00Z", "2026-01-01T00:30:00Z", "u", None, None, None)
    return spark.createDataFrame([failed, failed, passed, ("e2", 1, *passed[2:])], CHECK_ROWS)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_copies_of_checks_are_dropped_without_hashing_rows(spark):
    from queuelens.plans.flat import kept_checks

    found = kept_checks(_check_rows(spark))
    assert sorted((r.entry_id, r.check_no, r.check_rank) for r in found.collect()) == [("e1", 0, 1), ("e2", 0, 1), ("e2", 1, 2)]
    assert "Aggregate" not in _plan(found)

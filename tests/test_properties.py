"""Properties: results do not depend on partitioning, counts are consistent, plans stay in the JVM."""

from __future__ import annotations

import pytest
from queuelens.operators import report as R
from queuelens.operators import snapshots as S
from queuelens.plans import collect, flat, report
from queuelens.session import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshots_independent_of_partitioning(spark, odd):
    landed = read_table(spark, odd, "landed_responses")
    a = S.build_snapshots(landed.coalesce(1)).drop("entries")
    b = S.build_snapshots(landed.repartition(7)).drop("entries")
    assert _rows(a) == _rows(b)


def test_rollup_counts_bounded_by_total(spark, sf01):
    bad = collect.check_rollup(spark, sf01).where("running + completed + queued > total_checks").count()
    assert bad == 0
    assert flat.check_rollup_flat(spark, sf01).where("running + completed + queued > total_checks").count() == 0


def test_flat_assembly_matches_flat_rollup(spark, sf01, tmp_out):
    snaps = flat.nest_polls(read_table(spark, sf01, "queue_polls"), read_table(spark, sf01, "queue_entries"),
                            read_table(spark, sf01, "entry_checks"))
    nested = snaps.selectExpr("inline(entries)").where("ci_status IS NOT NULL").selectExpr(
        "ci_status.total_checks", "ci_status.running", "ci_status.completed", "ci_status.queued", "ci_status.ci_started_at")
    rolled = flat.check_rollup_flat(spark, sf01).select("total_checks", "running", "completed", "queued", "ci_started_at")
    assert _rows(nested) == _rows(rolled)


@pytest.mark.parametrize("job", [
    report.queue_report_archive, collect.queue_status_listing, collect.check_rollup,
    flat.check_preview,
])
def test_no_python_in_plans(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_flat_snapshots_have_the_archive_shape(spark, sf01):
    from queuelens.schemas import SNAPSHOT

    snaps = flat.nest_polls(read_table(spark, sf01, "queue_polls"), read_table(spark, sf01, "queue_entries"),
                            read_table(spark, sf01, "entry_checks"))
    assert snaps.schema["entries"].dataType.elementType.names == SNAPSHOT["entries"].dataType.elementType.names
    rows = R.report_rows(snaps)
    assert rows.count() == snaps.count()
    ages = snaps.selectExpr("inline(entries)").where("enqueued_at IS NOT NULL AND time_in_queue IS NULL").count()
    assert ages == 0

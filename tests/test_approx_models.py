"""Approximate aggregates within their stated error; models beat simple baselines on held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from queuelens.operators import models as M
from queuelens.plans import models, report
from queuelens.session import table


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    return below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n and v in values


def test_forecast_beats_zero_on_last_day(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rep = report.queue_report_archive(spark, root)
    last = rep.agg(F.max("collected_at")).first()[0]
    cut = F.lit(last) - F.expr("INTERVAL 1 DAY")
    history, future = rep.where(F.col("collected_at") <= cut), rep.where(F.col("collected_at") > cut)
    fc = M.depth_forecast(history, horizon_hours=24)
    actual = future.withColumn("forecast_for", F.date_trunc("hour", "collected_at")).groupBy(
        "repository", "branch", "forecast_for").agg(F.avg("num_prs").alias("actual"))
    j = actual.join(fc, ["repository", "branch", "forecast_for"])
    err = j.agg(F.avg(F.abs(F.col("forecast_num_prs") - F.col("actual"))).alias("fc"),
                F.avg(F.abs(F.col("actual"))).alias("zero")).first()
    assert j.count() > 0 and err.fc <= err.zero


def test_anomalies_flag_injected_outlier(spark, data_dir):
    rep = report.queue_report_archive(spark, f"{data_dir}/sf0.1")
    base = rep.where("top_job_ci_runtime_minutes IS NOT NULL")
    top = base.groupBy("repository", "branch", F.substring("time_pst", 1, 2).alias("h")).count().orderBy(F.desc("count")).first()
    row = base.where((F.col("repository") == top.repository) & (F.col("branch") == top.branch)
                     & (F.substring("time_pst", 1, 2) == top.h)).first()
    # A made-up runtime of ten days for one existing snapshot.
    outlier = spark.createDataFrame([row], base.schema).withColumn("top_job_ci_runtime_minutes", F.lit(14400.0))
    flags = M.head_runtime_anomalies(base.unionByName(outlier))
    assert flags.where("is_anomaly AND top_job_ci_runtime_minutes = 14400.0").count() == 1
    assert models.head_runtime_anomalies(spark, f"{data_dir}/sf0.1").where("is_anomaly").count() < base.count() * 0.05


def test_wait_model_joins_its_tables_once(spark, tmp_out):
    from queuelens.plans.models import wait_time_model

    # Made-up queue: each PR is listed at three polls in a row, the last ones are still waiting.
    polls = [(f"p{k}", "r", "main", dt.datetime(2026, 1, 1 + k // 24, k % 24), None, 3) for k in range(30)]
    entries = [(f"e{k}-{n}", f"p{k}", n + 1, k - n, "a") for k in range(30) for n in range(3)]
    polls = spark.createDataFrame(polls, "poll_id string, repository string, branch string, collected_at timestamp, fetch_error string, total_count int")
    entries = spark.createDataFrame(entries, "entry_id string, poll_id string, position int, pr_number int, author string")
    for extra in ("enqueued_at", "head_oid", "state", "pr_title", "pr_url", "node_id", "pr_created_at", "commit_url", "rollup_state"):
        entries = entries.selectExpr("*", f"CAST(null AS string) AS {extra}")
    entries = entries.selectExpr("*", "CAST(null AS long) AS estimated_time_to_merge", "false AS rollup_present")
    polls.write.parquet(f"{tmp_out}/queue_polls.parquet")
    entries.write.parquet(f"{tmp_out}/queue_entries.parquet")
    found = wait_time_model(spark, tmp_out)
    assert found.where("wait_minutes is null").count() == 3
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()

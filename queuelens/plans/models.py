"""Model jobs: wait-time prediction, depth forecast and runtime anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import models as M
from queuelens.plans.report import queue_report_archive
from queuelens.plans.stats import sightings
from queuelens.session import table, written


def head_runtime_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Head CI runtimes flagged against their queue's robust baseline at that hour."""
    return M.head_runtime_anomalies(queue_report_archive(spark, root))


def depth_forecast(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Depth forecast per queue for the hours after its last snapshot."""
    return M.depth_forecast(queue_report_archive(spark, root), horizon_hours)


def wait_time_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on earlier sightings, predict the wait of held-out later ones and of all PRs queued now.

    Returns predicted and actual remaining wait in minutes, so accuracy can be
    read straight from the result; the actual wait is null for the PRs of each
    queue's last poll, which are still waiting.  With
    ``model_path`` the fitted pipeline is also saved there (a new folder), for
    scoring new sightings with ``PipelineModel.load``.
    """
    # Training and prediction both read these rows: written once, their joins don't run again for each.
    rows = written(M.wait_sightings(sightings(spark, root), table(spark, root, "queue_polls")), "wait_time_model")
    done = rows.where("wait_minutes is not null").persist()
    train, test = M.time_split(done)
    model = M.fit_wait_model(train)
    done.unpersist()
    if model_path is not None:
        model.write().save(model_path)
    return predict_wait(model, test.union(rows.where("wait_minutes is null")))


def predict_wait(model, sightings_rows: DataFrame) -> DataFrame:
    """Remaining-wait predictions (never below zero) for rows shaped like ``wait_sightings``."""
    pred = model.transform(sightings_rows)
    return pred.select(
        "repository", "branch", "pr_number", "collected_at", "position", "depth", "hour",
        "wait_minutes", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_wait_minutes"),
    )

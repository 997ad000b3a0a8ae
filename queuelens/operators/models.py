"""Forecasts, anomaly flags and a wait-time model over queue history.

All three learn from per-queue aggregates (hour-of-day profiles, robust
spreads) or from Spark ML, so the work is distributed like every other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.times import clock_hour, hour_start, minutes_between
from queuelens.operators.approx import QUANTILE_ACCURACY
from queuelens.session import QUEUE_KEY

PST = "-08:00"
# Robust z-score above which a head runtime is flagged (median and MAD).
ANOMALY_Z = 3.5
# Groups smaller than this have no reliable baseline and are never flagged.
MIN_BASELINE = 8
# Floor on the log-scale spread, so a nearly constant hour does not flag every change.
MIN_LOG_SPREAD = 0.05
# Scale turning a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def head_runtime_anomalies(report: DataFrame) -> DataFrame:
    """Flag head-of-queue CI runtimes far from their queue's usual value at that hour.

    Runtimes are positive and right-skewed, so the baseline is taken on
    ``log1p(minutes)``: per queue and Pacific hour, an approximate median and
    median absolute deviation (two mergeable quantile passes).  A row is
    anomalous when its robust z-score exceeds ``ANOMALY_Z`` and the baseline
    holds at least ``MIN_BASELINE`` values.  ``baseline_minutes`` is the
    median back on the minute scale.
    """
    v = report.where(F.col("top_job_ci_runtime_minutes").isNotNull()).select(
        *QUEUE_KEY,
        "collected_at",
        F.substring("time_pst", 1, 2).cast("int").alias("hour"),
        "top_job_ci_runtime_minutes",
        F.log1p("top_job_ci_runtime_minutes").alias("x"),
    )
    key = [*QUEUE_KEY, "hour"]
    med = v.groupBy(*key).agg(
        F.percentile_approx("x", 0.5, QUANTILE_ACCURACY).alias("center"),
        F.count(F.lit(1)).alias("baseline_n"),
    )
    dev = v.join(med, key).withColumn("absdev", F.abs(F.col("x") - F.col("center")))
    mad = dev.groupBy(*key).agg(F.percentile_approx("absdev", 0.5, QUANTILE_ACCURACY).alias("spread"))
    out = dev.join(mad, key)
    sigma = F.greatest(F.col("spread"), F.lit(MIN_LOG_SPREAD)) * F.lit(MAD_TO_SIGMA)
    z = (F.col("x") - F.col("center")) / sigma
    return out.select(
        *QUEUE_KEY,
        "collected_at",
        "hour",
        "top_job_ci_runtime_minutes",
        F.expm1("center").alias("baseline_minutes"),
        "baseline_n",
        z.alias("robust_z"),
        ((F.abs(z) > ANOMALY_Z) & (F.col("baseline_n") >= MIN_BASELINE)).alias("is_anomaly"),
    )


def depth_forecast(report: DataFrame, horizon_hours: int = 24, recent_days: int = 28, recent_weight: float = 0.7) -> DataFrame:
    """Forecast each queue's depth for the next ``horizon_hours`` whole UTC hours.

    The forecast for an hour is the queue's mean depth at that Pacific hour of
    day, blending the last ``recent_days`` of its history (weight
    ``recent_weight``) with all of it; an hour never sampled forecasts 0.
    """
    last = report.groupBy(*QUEUE_KEY).agg(F.max("collected_at").alias("last_at"))
    r = report.join(last, list(QUEUE_KEY)).withColumn("hour", F.substring("time_pst", 1, 2).cast("int"))
    recent = minutes_between(F.col("last_at"), F.col("collected_at")) <= recent_days * 24 * 60
    prof = r.groupBy(*QUEUE_KEY, "hour").agg(
        F.avg("num_prs").alias("mean_all"),
        F.avg(F.when(recent, F.col("num_prs"))).alias("mean_recent"),
        F.count(F.lit(1)).alias("history_samples"),
    )
    steps = last.select(
        *QUEUE_KEY,
        "last_at",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"),
    )
    start = hour_start(F.col("last_at"))
    target = F.timestamp_micros(F.unix_micros(start) + F.col("step") * F.lit(3_600_000_000))
    steps = steps.withColumn("forecast_for", target).withColumn(
        "hour", clock_hour(F.col("forecast_for"), PST)
    )
    j = steps.join(prof, [*QUEUE_KEY, "hour"], "left")
    blended = F.coalesce(
        F.lit(recent_weight) * F.col("mean_recent") + F.lit(1 - recent_weight) * F.col("mean_all"),
        F.col("mean_all"),
        F.lit(0.0),
    )
    return j.select(
        *QUEUE_KEY,
        F.col("step").cast("int").alias("step"),
        "forecast_for",
        F.col("hour").alias("hour_pst"),
        blended.alias("forecast_num_prs"),
        F.coalesce("history_samples", F.lit(0)).alias("history_samples"),
    )


QUEUE_COLUMNS = 256


def wait_sightings(seen: DataFrame, polls: DataFrame, offset: str = PST) -> DataFrame:
    """One row per sighting of a PR that has left its queue, and per PR queued now.

    Target ``wait_minutes`` is the time from this sighting to the PR's last
    sighting.  It is null for PRs listed at the queue's last successful poll,
    which are still waiting: only that sighting is kept of them.  Features:
    position, queue depth at that poll, Pacific hour and the queue.
    """
    ok = seen.where(F.col("fetch_error").isNull())
    depth = ok.groupBy("poll_id").agg(F.count(F.lit(1)).alias("depth"))
    last_pr = ok.groupBy(*QUEUE_KEY, "pr_number").agg(F.max("collected_at").alias("last_seen"))
    last_q = polls.where("fetch_error is null").groupBy(*QUEUE_KEY).agg(F.max("collected_at").alias("queue_last"))
    rows = ok.join(depth, "poll_id").join(last_pr, [*QUEUE_KEY, "pr_number"]).join(last_q, list(QUEUE_KEY))
    left = F.col("last_seen") < F.col("queue_last")
    rows = rows.where(left | (F.col("collected_at") == F.col("queue_last")))
    return rows.select(
        *QUEUE_KEY,
        F.concat_ws("@", *QUEUE_KEY).alias("queue"),
        "pr_number",
        "collected_at",
        F.coalesce(F.col("position"), F.lit(0)).cast("double").alias("position"),
        F.col("depth").cast("double").alias("depth"),
        clock_hour(F.col("collected_at"), offset).cast("double").alias("hour"),
        F.when(left, minutes_between(F.col("last_seen"), F.col("collected_at"))).alias("wait_minutes"),
    )


def fit_wait_model(train: DataFrame, seed: int = 7):
    """Gradient-boosted trees on position, depth, hour and the queue.

    Queue names are hashed into a fixed number of columns, so the model's size
    doesn't depend on how many queues there are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import FeatureHasher, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    stages = [
        FeatureHasher(inputCols=["queue"], outputCol="queue_vec", numFeatures=QUEUE_COLUMNS),
        VectorAssembler(inputCols=["position", "depth", "hour", "queue_vec"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="wait_minutes", maxDepth=5, maxIter=30, seed=seed),
    ]
    return Pipeline(stages=stages).fit(train)


def time_split(rows: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Train on sightings before the (1 - holdout) time quantile, test on the rest."""
    cut = rows.select(F.unix_micros("collected_at").alias("t")).approxQuantile("t", [1 - holdout], 0.001)[0]
    t = F.unix_micros("collected_at")
    return rows.where(t <= F.lit(int(cut))), rows.where(t > F.lit(int(cut)))

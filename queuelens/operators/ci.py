"""How CI loads machines and holds up merging, from the nested archive.

Each check shows up in every snapshot of its entry, so all three jobs first
reduce the sightings of a run to one small row.  Snapshots stored twice change
nothing, and the order of rows doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.times import MICROS_PER_MINUTE, hour_start, micros_between, parse_instant, utc_date
from queuelens.session import QUEUE_KEY

HOUR = 60 * MICROS_PER_MINUTE


def _minutes(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_MINUTE))


def _status(check: str) -> Column:
    return F.upper(f"{check}.status")


def queue_wait_breakdown(snapshots: DataFrame) -> DataFrame:
    """Each stay of a PR in its queue, split into waiting for CI, CI running and idle time.

    A stay is one enqueue time of a PR; it ends at the last snapshot that lists
    the PR with it.  A completed check ran until its end, a running one until
    the snapshot.  The three times add up to the stay's length, and are 0 where
    the stay ends before it began.
    """
    stay = [*QUEUE_KEY, "pr_number", "enqueued_at"]
    entry = F.arrays_zip(
        F.col("entries.pr_number").alias("pr_number"),
        F.col("entries.enqueued_at").alias("enqueued_text"),
        F.col("entries.ci_status.checks").alias("checks"),
    )
    seen = snapshots.select(*QUEUE_KEY, parse_instant("timestamp").alias("at"), F.inline(entry)).withColumn(
        "enqueued_at", parse_instant("enqueued_text")
    ).where("at is not null and pr_number is not null and enqueued_at is not null")
    checks = seen.select(*stay, "at", F.explode_outer("checks").alias("c"))
    end = F.when(_status("c") == "COMPLETED", parse_instant("c.completed_at")).when(_status("c") == "IN_PROGRESS", F.col("at"))
    runs = checks.select(*stay, "at", parse_instant("c.started_at").alias("start"), end.alias("end"))
    ran = F.col("end") > F.col("start")
    # Of runs with one start, the longest covers the others.
    runs = runs.groupBy(*stay, F.when(ran, F.col("start")).alias("start")).agg(
        F.max(F.when(ran, F.col("end"))).alias("end"), F.max("at").alias("at"))

    whole = Window.partitionBy(*stay)
    earlier = whole.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("last_seen", F.max("at").over(whole)).withColumn("covered_to", F.max("end").over(earlier))
    new = micros_between(F.least("end", "last_seen"), F.greatest("start", "covered_to", "enqueued_at"))
    stays = placed.groupBy(*stay, "last_seen").agg(
        F.min("start").alias("first_start"),
        F.sum(F.when(F.col("start").isNotNull() & (new > 0), new).otherwise(0)).alias("running"),
    )
    none = F.lit(0).cast("long")
    total = F.greatest(none, micros_between(F.col("last_seen"), F.col("enqueued_at")))
    before = F.greatest(none, micros_between(F.coalesce("first_start", "last_seen"), F.col("enqueued_at")))
    stays = stays.withColumn("total", total).withColumn("waiting", F.least("total", before))
    return stays.select(
        *stay, "last_seen",
        _minutes(F.col("waiting")).alias("waiting_minutes"),
        _minutes(F.col("running")).alias("running_minutes"),
        _minutes(F.col("total") - F.col("waiting") - F.col("running")).alias("idle_minutes"),
    )


def _commit_checks(snapshots: DataFrame, *columns: Column) -> DataFrame:
    """One row per sighting of a commit's check ``c``, with its ``place`` in the list."""
    entries = snapshots.select(*QUEUE_KEY, *columns, F.explode("entries").alias("e")).where("e.commit.sha is not null")
    kept = [name for name in entries.columns if name != "e"]
    return entries.select(*kept, F.col("e.commit.sha").alias("sha"), F.posexplode("e.ci_status.checks").alias("place", "c"))


def ci_load_by_hour(snapshots: DataFrame) -> DataFrame:
    """Check runs going on in each hour of a repository: how many, their minutes, and the most at one instant.

    A run is one start of one of a commit's checks.  It lasts to its latest
    completion, or to the last snapshot that shows it running if none shows it
    completed; at the instant it ends it no longer counts.
    """
    sightings = _commit_checks(snapshots, parse_instant("timestamp").alias("at")).where("at is not null")
    status = _status("c")
    runs = sightings.where(status.isin("COMPLETED", "IN_PROGRESS")).groupBy(
        "repository", "sha", "place", parse_instant("c.started_at").alias("start")
    ).agg(
        F.max(F.when(status == "COMPLETED", parse_instant("c.completed_at"))).alias("completed"),
        F.max(F.when(status == "IN_PROGRESS", F.col("at"))).alias("running"),
    )
    runs = runs.select("repository", "start", F.coalesce("completed", "running").alias("end")).where("end > start")

    first, last = F.unix_micros(hour_start(F.col("start"))), F.unix_micros("end") - 1
    hours = runs.select(
        "repository", F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end"),
        F.explode(F.sequence(first, last, F.lit(HOUR))).alias("hour"))
    begin, end = F.greatest("start", "hour"), F.least("end", F.col("hour") + HOUR)
    # A run that goes on beyond the hour has no end in it.
    steps = F.array(
        F.struct(begin.alias("instant"), F.lit(1).alias("started"), F.lit(0).alias("ended"), (end - begin).alias("micros")),
        F.struct(F.when(F.col("end") < F.col("hour") + HOUR, F.col("end")).alias("instant"), F.lit(0).alias("started"),
                 F.lit(1).alias("ended"), F.lit(0).cast("long").alias("micros")),
    )
    changes = hours.select("repository", "hour", F.inline(steps)).where("instant is not null").groupBy("repository", "hour", "instant").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum("micros").alias("micros"))
    so_far = Window.partitionBy("repository", "hour").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    going_on = changes.withColumn("going_on", F.sum(F.col("started") - F.col("ended")).over(so_far))
    return going_on.groupBy("repository", "hour").agg(
        F.sum("started").alias("runs"), F.sum("micros").alias("micros"), F.max("going_on").alias("peak_runs")
    ).select("repository", F.timestamp_micros("hour").alias("window_start"), "runs", _minutes(F.col("micros")).alias("run_minutes"), "peak_runs")


def check_breakages(snapshots: DataFrame) -> DataFrame:
    """Times when a check failed on two or more commits in a row without a success in between.

    Only successes and failures of completed checks matter.  Failures belong
    together when the same success is the next one after each of them; a
    failure at the instant of a success stands alone.
    """
    key = [*QUEUE_KEY, "name"]
    outcome = F.upper("c.conclusion")
    name = F.when(F.col("c.name") != "", F.col("c.name")).otherwise("Unknown")
    results = _commit_checks(snapshots).where((_status("c") == "COMPLETED") & outcome.isin("SUCCESS", "FAILURE")).select(
        *QUEUE_KEY, name.alias("name"), "sha", "place", (outcome == "FAILURE").alias("failed"), parse_instant("c.completed_at").alias("at")
    ).where("at is not null").distinct().withColumn("day", utc_date(F.col("at")))

    # The next success is on the same day, or the first one of a later day: no window holds a check's whole history.
    success = F.when(~F.col("failed"), F.col("at"))
    later = Window.partitionBy(*key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = results.groupBy(*key, "day").agg(F.min(success).alias("first")).select(*key, "day", F.min("first").over(later).alias("later"))
    here = Window.partitionBy(*key, "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    failures = results.withColumn("today", F.min(success).over(here)).where("failed and (today is null or today > at)")
    failures = failures.join(days, [*key, "day"]).withColumn("recovered_at", F.coalesce("today", "later"))
    groups = failures.groupBy(*key, "recovered_at").agg(
        F.min("at").alias("broken_from"), F.max("at").alias("last_failure"), F.count("*").alias("failures"), F.count_distinct("sha").alias("commits"))
    return groups.where("commits > 1").select(*key, "broken_from", "last_failure", "recovered_at", "failures", "commits")

"""What happened to PRs between snapshots: queue changes, returns to the queue, and the checks that held commits up.

All three read the nested archive (``timestamp, repository, branch, entries``)
and reduce it to small rows before any shuffle.  Snapshots stored twice change
nothing, and the order of rows doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.times import MICROS_PER_MINUTE, micros_between, parse_instant, utc_date
from queuelens.session import QUEUE_KEY

AT = (*QUEUE_KEY, "at")


def with_neighbours(instants: DataFrame) -> DataFrame:
    """Add each instant's ``previous_at`` and ``next_at`` within its queue.

    ``instants`` has distinct rows of queue and ``at``.  The windows hold one
    queue's day, not its history; days are linked by their first and last instants.
    """
    dated = instants.withColumn("day", utc_date(F.col("at")))
    queue = Window.partitionBy(*QUEUE_KEY).orderBy("day")
    days = dated.groupBy(*QUEUE_KEY, "day").agg(F.min("at").alias("first"), F.max("at").alias("last")).select(
        *QUEUE_KEY, "day", F.lag("last").over(queue).alias("before"), F.lead("first").over(queue).alias("after")
    )
    day = Window.partitionBy(*QUEUE_KEY, "day").orderBy("at")
    return dated.join(days, [*QUEUE_KEY, "day"]).select(
        *AT,
        F.coalesce(F.lag("at").over(day), F.col("before")).alias("previous_at"),
        F.coalesce(F.lead("at").over(day), F.col("after")).alias("next_at"),
    )


def queue_change_log(snapshots: DataFrame) -> DataFrame:
    """PRs that joined, left or changed place between one snapshot of a queue and the next.

    Snapshots without a valid time or without an entry list count as never
    taken; an empty list makes every PR leave.  A PR's place is its position
    in the list from 1, the smallest if several are given for one instant.
    """
    taken = snapshots.select(
        *QUEUE_KEY, parse_instant("timestamp").alias("at"), F.col("entries.pr_number").alias("prs")
    ).where("at is not null and prs is not null")
    instants = with_neighbours(taken.select(*AT).distinct())
    places = taken.select(*AT, F.posexplode("prs").alias("place", "pr_number")).where("pr_number is not null")
    places = places.groupBy(*AT, "pr_number").agg((F.min("place") + 1).alias("place")).join(instants, list(AT))
    # A place is new at its own instant and old at the next one.
    none = F.lit(None).cast("int")
    sides = F.array(
        F.struct(F.col("at").alias("changed_at"), "previous_at", none.alias("old"), F.col("place").alias("new")),
        F.struct(F.col("next_at").alias("changed_at"), F.col("at").alias("previous_at"), F.col("place").alias("old"), none.alias("new")),
    )
    steps = places.select(*QUEUE_KEY, "pr_number", F.inline(sides)).where("changed_at is not null")
    steps = steps.groupBy(*QUEUE_KEY, "changed_at", "pr_number").agg(
        F.max("previous_at").alias("previous_at"), F.max("old").alias("old_place"), F.max("new").alias("new_place")
    )
    change = F.when(F.col("old_place").isNull(), "joined").when(F.col("new_place").isNull(), "left").otherwise("moved")
    return steps.where("not (old_place <=> new_place)").select(
        *QUEUE_KEY, "changed_at", "pr_number", "previous_at", change.alias("change"), "old_place", "new_place"
    )


def requeued_prs(snapshots: DataFrame) -> DataFrame:
    """PRs with two or more stays in their queue, and the minutes they spent queued and outside.

    A stay is one enqueue time; it ends at the last snapshot that lists the PR
    with it.  Both sums of minutes add up to the time from the first
    enqueueing to the end of the stay that began last.
    """
    entry = F.arrays_zip(
        F.col("entries.pr_number").alias("pr_number"),
        F.col("entries.enqueued_at").alias("enqueued_at"),
        F.col("entries.commit.sha").alias("sha"),
    )
    seen = snapshots.select(*QUEUE_KEY, parse_instant("timestamp").alias("at"), F.inline(entry)).withColumn(
        "begin", parse_instant("enqueued_at")
    ).where("at is not null and pr_number is not null and begin is not null")
    stays = seen.groupBy(*QUEUE_KEY, "pr_number", "begin").agg(F.max("at").alias("end"), F.collect_set("sha").alias("shas"))
    prs = stays.groupBy(*QUEUE_KEY, "pr_number").agg(
        F.count("*").alias("stays"),
        F.size(F.array_distinct(F.flatten(F.collect_list("shas")))).cast("long").alias("commits"),
        F.min("begin").alias("first_enqueued_at"),
        F.max_by("end", "begin").alias("last_seen"),
        F.sum(micros_between(F.col("end"), F.col("begin"))).alias("queued"),
    ).where("stays > 1")
    outside = micros_between(F.col("last_seen"), F.col("first_enqueued_at")) - F.col("queued")
    return prs.select(
        *QUEUE_KEY, "pr_number", "stays", "commits", "first_enqueued_at", "last_seen",
        (F.col("queued") / MICROS_PER_MINUTE).alias("queued_minutes"),
        (outside / MICROS_PER_MINUTE).alias("outside_minutes"),
    )


def ci_bottleneck_checks(snapshots: DataFrame) -> DataFrame:
    """How often each check was the last of its commit to finish, and the minutes it added.

    Counts commits whose CI was seen finished and that have at least two
    checks with an end.  The delay is the time since the next latest check;
    checks that finish last together are all bottlenecks without delay.
    """
    ci = F.col("e.ci_status")
    settled = F.coalesce((ci["running"] == 0) & (ci["queued"] == 0) & (ci["completed"] > 0), F.lit(False))
    entries = snapshots.select("repository", F.explode("entries").alias("e")).where("e.commit.sha is not null")
    runs = entries.select("repository", F.col("e.commit.sha").alias("sha"), settled.alias("settled"), F.explode_outer(ci["checks"]).alias("c"))
    end = F.when(F.upper("c.status") == "COMPLETED", parse_instant("c.completed_at"))
    name = F.when(F.col("c.name") != "", F.col("c.name")).otherwise("Unknown")
    ends = runs.groupBy("repository", "sha", name.alias("name")).agg(F.max(end).alias("end"), F.max("settled").alias("settled"))
    commit = Window.partitionBy("repository", "sha")
    latest = commit.orderBy(F.col("end").desc())
    ranked = ends.withColumn("settled", F.max("settled").over(commit)).where("settled and end is not null").select(
        "repository", "name",
        F.count("*").over(commit).alias("names"),
        F.rank().over(latest).alias("rank"),
        F.when(F.row_number().over(latest) == 1, micros_between(F.col("end"), F.lead("end").over(latest))).alias("delay"),
    )
    return ranked.where("names > 1").groupBy("repository", "name").agg(
        F.count("*").alias("commits"),
        F.count_if(F.col("rank") == 1).alias("bottlenecks"),
        (F.coalesce(F.sum("delay"), F.lit(0)) / MICROS_PER_MINUTE).alias("delay_minutes"),
    )

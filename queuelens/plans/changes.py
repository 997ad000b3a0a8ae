"""Jobs over the archive of closely watched queues, polled every half hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators import changes as C
from queuelens.session import table

WATCHED = "watched_snapshots"


def queue_change_log(spark: SparkSession, root: str) -> DataFrame:
    """PRs that joined, left or changed place from one snapshot to the next."""
    return C.queue_change_log(table(spark, root, WATCHED))


def requeued_prs(spark: SparkSession, root: str) -> DataFrame:
    """PRs that left a queue and came back, with the time spent queued and outside."""
    return C.requeued_prs(table(spark, root, WATCHED))


def ci_bottleneck_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks that finished last on their commits, and the minutes they added."""
    return C.ci_bottleneck_checks(table(spark, root, WATCHED))

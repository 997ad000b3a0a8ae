"""CI jobs over the archive of closely watched queues, and the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators import ci
from queuelens.plans.changes import WATCHED
from queuelens.plans.reference_sql import _instant, _utc
from queuelens.session import table


def queue_wait_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """What PRs spent their time in the queue on: waiting for CI, CI running, or neither."""
    return ci.queue_wait_breakdown(table(spark, root, WATCHED))


def ci_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How many check runs each repository had going on in every hour."""
    return ci.ci_load_by_hour(table(spark, root, WATCHED))


def check_breakages(spark: SparkSession, root: str) -> DataFrame:
    """When a check was broken for everyone, and when it recovered."""
    return ci.check_breakages(table(spark, root, WATCHED))


# Union of intervals by counting how many are open at each of their borders.
QUEUE_WAIT_BREAKDOWN = f"""
WITH s AS (
    SELECT repository, branch, epoch_us({_instant('timestamp')}) AS seen_at, unnest(entries) AS e FROM watched_snapshots
), seen AS (
    SELECT repository, branch, e.pr_number AS pr_number, epoch_us({_instant('e.enqueued_at')}) AS enq, seen_at, e.ci_status.checks AS checks
    FROM s WHERE seen_at IS NOT NULL AND e.pr_number IS NOT NULL
), stays AS (
    SELECT repository, branch, pr_number, enq, max(seen_at) AS seen_to FROM seen WHERE enq IS NOT NULL GROUP BY ALL
), c AS (
    SELECT DISTINCT repository, branch, pr_number, enq, seen_at, unnest(checks) AS c FROM seen WHERE enq IS NOT NULL
), runs AS (
    SELECT DISTINCT repository, branch, pr_number, enq, epoch_us({_instant('c.started_at')}) AS a,
           CASE upper(c.status) WHEN 'COMPLETED' THEN epoch_us({_instant('c.completed_at')}) WHEN 'IN_PROGRESS' THEN seen_at END AS b
    FROM c
), valid AS (
    SELECT * FROM runs WHERE b > a
), firsts AS (
    SELECT repository, branch, pr_number, enq, min(a) AS first_start FROM valid GROUP BY ALL
), clipped AS (
    SELECT repository, branch, pr_number, enq, greatest(a, enq) AS a, least(b, seen_to) AS b
    FROM valid JOIN stays USING (repository, branch, pr_number, enq)
), borders AS (
    SELECT repository, branch, pr_number, enq, a AS t, 1 AS d FROM clipped WHERE b > a
    UNION ALL SELECT repository, branch, pr_number, enq, b, -1 FROM clipped WHERE b > a
), sums AS (
    SELECT repository, branch, pr_number, enq, t, sum(d) AS d FROM borders GROUP BY ALL
), steps AS (
    SELECT repository, branch, pr_number, enq, lead(t) OVER w - t AS span, sum(d) OVER w AS open
    FROM sums WINDOW w AS (PARTITION BY repository, branch, pr_number, enq ORDER BY t)
), running AS (
    SELECT repository, branch, pr_number, enq, sum(span) AS running FROM steps WHERE open > 0 GROUP BY ALL
), parts AS (
    SELECT stays.*, coalesce(running, 0) AS running, greatest(seen_to - enq, 0) AS total,
           CASE WHEN seen_to < enq THEN 0 WHEN first_start IS NULL OR first_start > seen_to THEN seen_to - enq
                ELSE greatest(first_start - enq, 0) END AS waiting
    FROM stays LEFT JOIN firsts USING (repository, branch, pr_number, enq) LEFT JOIN running USING (repository, branch, pr_number, enq)
)
SELECT repository, branch, pr_number, make_timestamp(enq) AS enqueued_at, make_timestamp(seen_to) AS last_seen,
       waiting / 60000000.0::DOUBLE AS waiting_minutes, running / 60000000.0::DOUBLE AS running_minutes,
       (total - waiting - running) / 60000000.0::DOUBLE AS idle_minutes
FROM parts
"""

# The peak is reached where some run starts or the hour begins, so runs are counted at these instants.
CI_LOAD_BY_HOUR = f"""
WITH s AS (
    SELECT repository, epoch_us({_instant('timestamp')}) AS seen_at, unnest(entries) AS e FROM watched_snapshots
), c AS (
    SELECT DISTINCT repository, seen_at, e.commit.sha AS sha, unnest(e.ci_status.checks) AS c, generate_subscripts(e.ci_status.checks, 1) AS place
    FROM s WHERE seen_at IS NOT NULL AND e.commit.sha IS NOT NULL
), sightings AS (
    SELECT repository, sha, place, seen_at, upper(c.status) AS status, epoch_us({_instant('c.started_at')}) AS a, epoch_us({_instant('c.completed_at')}) AS done
    FROM c
), runs AS (
    SELECT repository, sha, place, a, coalesce(max(done) FILTER (WHERE status = 'COMPLETED'), max(seen_at) FILTER (WHERE status = 'IN_PROGRESS')) AS b
    FROM sightings WHERE status IN ('COMPLETED', 'IN_PROGRESS') GROUP BY ALL HAVING b > a
), hours AS (
    SELECT repository, h * 3600000000 AS h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b
    FROM (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM runs)
), instants AS (
    SELECT DISTINCT repository, h, a AS t FROM hours
), open AS (
    SELECT repository, h, t, count(*) AS open FROM instants JOIN hours USING (repository, h) WHERE a <= t AND t < b GROUP BY ALL
), peaks AS (
    SELECT repository, h, max(open) AS peak_runs FROM open GROUP BY ALL
)
SELECT repository, make_timestamp(h) AS window_start, count(*) AS runs, sum(b - a) / 60000000.0::DOUBLE AS run_minutes, any_value(peak_runs) AS peak_runs
FROM hours JOIN peaks USING (repository, h) GROUP BY repository, h
"""

CHECK_BREAKAGES = f"""
WITH s AS (
    SELECT repository, branch, unnest(entries) AS e FROM watched_snapshots
), c AS (
    SELECT repository, branch, e.commit.sha AS sha, unnest(e.ci_status.checks) AS c, generate_subscripts(e.ci_status.checks, 1) AS place
    FROM s WHERE e.commit.sha IS NOT NULL
), results AS (
    SELECT DISTINCT repository, branch, coalesce(nullif(c.name, ''), 'Unknown') AS name, sha, place, upper(c.conclusion) AS outcome,
           {_instant('c.completed_at')} AS seen_at
    FROM c WHERE upper(c.status) = 'COMPLETED' AND upper(c.conclusion) IN ('SUCCESS', 'FAILURE')
), good AS (
    SELECT repository, branch, name, seen_at AS recovered FROM results WHERE outcome = 'SUCCESS' AND seen_at IS NOT NULL
), bad AS (
    SELECT * FROM results WHERE outcome = 'FAILURE' AND seen_at IS NOT NULL
), matched AS (
    SELECT bad.*, recovered FROM bad ASOF LEFT JOIN good
    ON bad.repository = good.repository AND bad.branch = good.branch AND bad.name = good.name AND bad.seen_at <= good.recovered
)
SELECT repository, branch, name, {_utc('min(seen_at)')} AS broken_from, {_utc('max(seen_at)')} AS last_failure, {_utc('recovered')} AS recovered_at,
       count(*) AS failures, count(DISTINCT sha) AS commits
FROM matched WHERE recovered IS NULL OR recovered > seen_at GROUP BY repository, branch, name, recovered HAVING count(DISTINCT sha) > 1
"""

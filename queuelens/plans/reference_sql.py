"""DuckDB SQL stating what each job returns, over the same tables as views.

The tests run these against the Parquet tables and compare the results with
the Spark jobs.  They are written over the tables directly, independent of
the job code: flat tables where they exist, list indexing for the archive,
DuckDB's JSON functions for landed responses.
"""

from __future__ import annotations

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_ZONED = r"(Z|[+-]\d{2}:\d{2})$"


def _instant(x: str) -> str:
    """ISO text to TIMESTAMPTZ: naive means UTC, offsets honoured, other shapes null."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_ISO}') THEN TRY_CAST("
        f"CASE WHEN regexp_matches({x}, '{_ZONED}') THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ) END)"
    )


def _utc(x: str) -> str:
    """TIMESTAMPTZ to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({x}))"


def _pst(x: str, fmt: str) -> str:
    return f"strftime(make_timestamp(epoch_us({x}) - 28800000000), '{fmt}')"


def _minutes(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 60000000.0::DOUBLE)"


# Report rows of the nested archive (shared by the report-derived queries).
_ARCHIVE_REPORT = f"""
ar_parsed AS (
    SELECT repository, branch, total_prs, entries,
           {_instant('timestamp')} AS ts,
           entries[1].ci_status.ci_started_at AS head_start
    FROM queue_snapshots
), ar_started AS (
    SELECT *, {_instant('head_start')} AS start_ts FROM ar_parsed
), report AS (
    SELECT repository, branch,
           {_utc('ts')} AS collected_at,
           {_pst('ts', '%Y-%m-%d')} AS date_pst,
           {_pst('ts', '%H:%M:%S')} AS time_pst,
           CAST(coalesce(total_prs, len(entries), 0) AS BIGINT) AS num_prs,
           entries[-1].estimated_time_to_merge_seconds / 60.0::DOUBLE AS estimated_clear_time_minutes,
           CASE WHEN epoch_us(ts) - epoch_us(start_ts) >= 0 THEN {_minutes('ts', 'start_ts')} END
               AS top_job_ci_runtime_minutes
    FROM ar_started
    WHERE ts IS NOT NULL AND (head_start IS NULL OR head_start = '' OR start_ts IS NOT NULL)
)"""

_CELLS = """
cell_rows AS (
    SELECT repository, branch, CAST(date_pst AS DATE) AS date, CAST(substr(time_pst, 1, 2) AS INTEGER) AS hour,
           num_prs, collected_at
    FROM report
), cell_first AS (
    SELECT *, min(collected_at) OVER (PARTITION BY repository, branch, date, hour) AS first_at FROM cell_rows
), first_depth AS (
    SELECT repository, branch, date, hour,
           min(num_prs) FILTER (WHERE collected_at = first_at) AS num_prs,
           count(*) AS samples
    FROM cell_first
    GROUP BY repository, branch, date, hour
), grid AS (
    SELECT d.repository, d.branch, d.date, CAST(h.hour AS INTEGER) AS hour,
           CAST(coalesce(f.num_prs, 0) AS BIGINT) AS num_prs,
           f.num_prs IS NOT NULL AS observed
    FROM (SELECT DISTINCT repository, branch, date FROM first_depth) d
    CROSS JOIN (SELECT range AS hour FROM range(24)) h
    LEFT JOIN first_depth f
      ON f.repository = d.repository AND f.branch = d.branch AND f.date = d.date AND f.hour = h.hour
), medians AS (
    SELECT repository, branch, hour, count(*) AS n_dates,
           CAST(list_sort(list(num_prs))[count(*) // 2 + 1] AS BIGINT) AS median_prs
    FROM grid
    GROUP BY repository, branch, hour
), profile AS (
    SELECT g.repository, g.branch, g.date, g.hour, g.num_prs, g.observed, m.median_prs,
           (g.num_prs = m.median_prs AND g.num_prs > 0) AS is_median
    FROM grid g JOIN medians m ON m.repository = g.repository AND m.branch = g.branch AND m.hour = g.hour
)"""

QUEUE_REPORT_ARCHIVE = f"""
WITH {_ARCHIVE_REPORT}
SELECT * FROM report
"""

QUEUE_DEPTH = """
SELECT repository, branch, timestamp, CAST(coalesce(total_prs, len(entries), 0) AS BIGINT) AS num_prs
FROM queue_snapshots
"""

CLEAR_TIME = """
SELECT repository, branch, timestamp,
       entries[-1].estimated_time_to_merge_seconds / 60.0::DOUBLE AS estimated_clear_time_minutes
FROM queue_snapshots
"""

HEAD_CI_RUNTIME = f"""
WITH p AS (
    SELECT repository, branch, {_instant('timestamp')} AS ts,
           {_instant('entries[1].ci_status.ci_started_at')} AS start_ts
    FROM queue_snapshots
)
SELECT repository, branch, {_utc('ts')} AS collected_at,
       CASE WHEN epoch_us(ts) - epoch_us(start_ts) >= 0 THEN {_minutes('ts', 'start_ts')} END AS top_job_ci_runtime_minutes
FROM p WHERE ts IS NOT NULL
"""

EVENT_TIME_NORMALISATION = f"""
SELECT repository, branch, timestamp, {_utc(_instant('timestamp'))} AS collected_at FROM queue_snapshots
"""

REPORT_CLOCK = f"""
WITH p AS (SELECT repository, branch, {_instant('timestamp')} AS ts FROM queue_snapshots)
SELECT repository, branch, {_utc('ts')} AS collected_at,
       {_pst('ts', '%Y-%m-%d')} AS date_pst, {_pst('ts', '%H:%M:%S')} AS time_pst
FROM p WHERE ts IS NOT NULL
"""

SELECT_QUEUE = """
SELECT timestamp, repository, branch, total_prs FROM queue_snapshots
WHERE repository = 'northwind-labs/core-platform' AND branch = 'main'
"""

REPORT_SUMMARY = f"""
WITH {_ARCHIVE_REPORT}
SELECT repository, branch, count(*) AS n_rows,
       avg(num_prs) AS avg_num_prs,
       coalesce(avg(estimated_clear_time_minutes), 0.0) AS avg_clear_time_minutes,
       coalesce(avg(top_job_ci_runtime_minutes), 0.0) AS avg_ci_runtime_minutes,
       printf('%.1f', avg(num_prs)) AS avg_num_prs_text,
       printf('%.1f', coalesce(avg(estimated_clear_time_minutes), 0.0)) AS avg_clear_time_text,
       printf('%.1f', coalesce(avg(top_job_ci_runtime_minutes), 0.0)) AS avg_ci_runtime_text
FROM report
GROUP BY repository, branch
"""

METRIC_SERIES = f"""
WITH {_ARCHIVE_REPORT}, r AS (
    SELECT *, CAST(date_pst || ' ' || time_pst AS TIMESTAMP) AS datetime_pst FROM report
)
SELECT repository, branch, datetime_pst, 'num_prs' AS metric, CAST(num_prs AS DOUBLE) AS value FROM r
UNION ALL
SELECT repository, branch, datetime_pst, 'estimated_clear_time_minutes', estimated_clear_time_minutes FROM r
WHERE estimated_clear_time_minutes IS NOT NULL
UNION ALL
SELECT repository, branch, datetime_pst, 'top_job_ci_runtime_minutes', top_job_ci_runtime_minutes FROM r
WHERE top_job_ci_runtime_minutes IS NOT NULL
"""

REPORT_DATES = f"""
WITH {_ARCHIVE_REPORT}, d AS (SELECT DISTINCT repository, branch, CAST(date_pst AS DATE) AS date FROM report)
SELECT repository, branch, date,
       CAST(row_number() OVER (PARTITION BY repository, branch ORDER BY date) AS INTEGER) AS date_no,
       count(*) OVER (PARTITION BY repository, branch) AS n_dates
FROM d
"""

HOURLY_FIRST_DEPTH = f"""
WITH {_ARCHIVE_REPORT}, {_CELLS}
SELECT repository, branch, date, hour, num_prs, samples FROM first_depth
"""

HOURLY_DENSE_GRID = f"""
WITH {_ARCHIVE_REPORT}, {_CELLS}
SELECT repository, branch, date, hour, num_prs, observed FROM grid
"""

HOURLY_MEDIAN_DEPTH = f"""
WITH {_ARCHIVE_REPORT}, {_CELLS}
SELECT repository, branch, hour, n_dates, median_prs FROM medians
"""

HOURLY_DEPTH_PROFILE = f"""
WITH {_ARCHIVE_REPORT}, {_CELLS}
SELECT repository, branch, date, hour, num_prs, observed, median_prs, is_median FROM profile
"""

MEDIAN_CELLS = f"""
WITH {_ARCHIVE_REPORT}, {_CELLS}
SELECT repository, branch, date, hour, num_prs FROM profile WHERE is_median
"""

DAILY_DEPTH_STATS = f"""
WITH {_ARCHIVE_REPORT}
SELECT repository, branch, CAST(date_pst AS DATE) AS date, count(*) AS samples,
       count(*) FILTER (WHERE num_prs = 0) AS empty_samples,
       avg(num_prs) AS avg_num_prs, max(num_prs) AS max_num_prs
FROM report
GROUP BY repository, branch, CAST(date_pst AS DATE)
"""

TOP_HEAD_RUNTIMES = f"""
WITH {_ARCHIVE_REPORT}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY repository, branch
        ORDER BY top_job_ci_runtime_minutes DESC, collected_at ASC, num_prs ASC) AS rn
    FROM report WHERE top_job_ci_runtime_minutes IS NOT NULL
)
SELECT repository, branch, CAST(rn AS INTEGER) AS rank, collected_at, top_job_ci_runtime_minutes, num_prs
FROM ranked WHERE rn <= 10
"""

FLATTEN_ENTRIES = """
WITH x AS (
    SELECT repository, branch, timestamp, entries, generate_subscripts(entries, 1) AS entry_no FROM queue_snapshots
)
SELECT repository, branch, timestamp, CAST(entry_no AS INTEGER) AS entry_no,
       entries[entry_no].position AS position,
       entries[entry_no].pr_number AS pr_number,
       entries[entry_no].state AS state,
       entries[entry_no].author AS author,
       entries[entry_no].estimated_time_to_merge_seconds AS estimated_time_to_merge_seconds,
       entries[entry_no].commit IS NOT NULL AS has_commit
FROM x
"""

FLATTEN_CHECKS = """
WITH x AS (
    SELECT repository, branch, timestamp, entries, generate_subscripts(entries, 1) AS entry_no FROM queue_snapshots
), e AS (
    SELECT repository, branch, timestamp, entry_no, entries[entry_no].pr_number AS pr_number,
           entries[entry_no].ci_status.checks AS checks
    FROM x
), c AS (
    SELECT *, generate_subscripts(checks, 1) AS check_no FROM e
)
SELECT repository, branch, timestamp, CAST(entry_no AS INTEGER) AS entry_no, CAST(check_no AS INTEGER) AS check_no,
       pr_number, checks[check_no].name AS name, checks[check_no].status AS status,
       checks[check_no].conclusion AS conclusion, checks[check_no].started_at AS started_at
FROM c
"""

ENTRY_NUMBERING = """
SELECT entry_id, poll_id, position,
       CAST(row_number() OVER (PARTITION BY poll_id ORDER BY position NULLS FIRST, entry_id) AS INTEGER) AS entry_no
FROM queue_entries
"""

_CLASSIFIED = """
classified AS (
    SELECT entry_id, check_no,
           coalesce(nullif(name, ''), context, 'Unknown') AS name,
           CASE WHEN s = 'COMPLETED' AND c = 'SUCCESS' THEN '✓'
                WHEN s = 'COMPLETED' AND c = 'FAILURE' THEN '✗'
                WHEN s = 'COMPLETED' AND c = 'CANCELLED' THEN '⊘'
                WHEN s = 'IN_PROGRESS' THEN '▶'
                WHEN s = 'QUEUED' THEN '⏸'
                ELSE '?' END AS symbol,
           coalesce(nullif(c, ''), s) AS label
    FROM (SELECT DISTINCT *, upper(coalesce(status, state, 'UNKNOWN')) AS s, upper(conclusion) AS c FROM entry_checks)
)"""

CHECK_CLASSIFICATION = f"""
WITH {_CLASSIFIED}
SELECT entry_id, check_no, name, symbol, label FROM classified
"""

CHECK_PREVIEW = f"""
WITH {_CLASSIFIED}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY check_no) AS rn,
           count(*) OVER (PARTITION BY entry_id) AS total
    FROM classified
)
SELECT entry_id, check_no, name, symbol, label, CAST(greatest(total - 10, 0) AS BIGINT) AS more_checks
FROM ranked WHERE rn <= 10
"""

CHECK_ROLLUP_FLAT = """
WITH c AS (SELECT DISTINCT * FROM entry_checks),
k AS (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY check_no) AS rn FROM c),
agg AS (
    SELECT entry_id, count(*) AS total_checks,
           count(*) FILTER (WHERE upper(status) = 'IN_PROGRESS') AS running,
           count(*) FILTER (WHERE upper(status) = 'COMPLETED') AS completed,
           count(*) FILTER (WHERE upper(status) = 'QUEUED') AS queued,
           min(nullif(started_at, '')) AS ci_started_at
    FROM k WHERE rn <= 100 GROUP BY entry_id
)
SELECT e.entry_id,
       CASE WHEN coalesce(e.rollup_present, false) THEN coalesce(e.rollup_state, 'UNKNOWN') END AS overall_state,
       CASE WHEN coalesce(e.rollup_present, false) THEN coalesce(a.total_checks, 0) ELSE 0 END::BIGINT AS total_checks,
       CASE WHEN coalesce(e.rollup_present, false) THEN coalesce(a.running, 0) ELSE 0 END::BIGINT AS running,
       CASE WHEN coalesce(e.rollup_present, false) THEN coalesce(a.completed, 0) ELSE 0 END::BIGINT AS completed,
       CASE WHEN coalesce(e.rollup_present, false) THEN coalesce(a.queued, 0) ELSE 0 END::BIGINT AS queued,
       CASE WHEN coalesce(e.rollup_present, false) THEN a.ci_started_at END AS ci_started_at
FROM queue_entries e LEFT JOIN agg a ON a.entry_id = e.entry_id
WHERE e.head_oid IS NOT NULL
"""

FETCH_FAILURE_RATE = """
SELECT repository, branch, CAST(make_timestamp(epoch_us(collected_at) - 28800000000) AS DATE) AS date,
       count(*) AS polls, count(*) FILTER (WHERE fetch_error IS NOT NULL) AS failed_polls,
       (count(*) FILTER (WHERE fetch_error IS NOT NULL)) / count(*)::DOUBLE AS failure_rate
FROM queue_polls
GROUP BY 1, 2, 3
"""

PR_QUEUE_LIFETIME = f"""
SELECT p.repository, p.branch, e.pr_number,
       {_utc('min(p.collected_at)')} AS first_seen, {_utc('max(p.collected_at)')} AS last_seen,
       count(DISTINCT e.poll_id) AS polls_seen, min(e.position) AS best_position,
       {_minutes('max(p.collected_at)', 'min(p.collected_at)')} AS seen_minutes
FROM queue_entries e JOIN queue_polls p ON p.poll_id = e.poll_id
GROUP BY p.repository, p.branch, e.pr_number
"""

AUTHOR_QUEUE_LOAD = f"""
SELECT p.repository, e.author, count(DISTINCT e.pr_number) AS distinct_prs, count(*) AS sightings,
       {_utc('min(p.collected_at)')} AS first_seen, {_utc('max(p.collected_at)')} AS last_seen
FROM queue_entries e JOIN queue_polls p ON p.poll_id = e.poll_id
WHERE e.author IS NOT NULL
GROUP BY p.repository, e.author
"""

ETA_ACCURACY = f"""
WITH s AS (
    SELECT p.repository, p.branch, e.pr_number, e.entry_id, p.collected_at, e.estimated_time_to_merge AS eta,
           row_number() OVER (PARTITION BY p.repository, p.branch, e.pr_number ORDER BY p.collected_at, e.entry_id) AS rn,
           max(p.collected_at) OVER (PARTITION BY p.repository, p.branch, e.pr_number) AS last_at
    FROM queue_entries e JOIN queue_polls p ON p.poll_id = e.poll_id
)
SELECT repository, branch, pr_number, {_utc('collected_at')} AS first_seen, eta AS eta_seconds,
       {_utc('last_at')} AS last_seen,
       ((epoch_us(last_at) - epoch_us(collected_at)) / 1e6 - eta) / 60.0::DOUBLE AS error_minutes
FROM s WHERE rn = 1 AND eta IS NOT NULL
"""

CHECK_OUTCOME_STATS = """
WITH c AS (SELECT DISTINCT * FROM entry_checks),
j AS (
    SELECT p.repository, coalesce(nullif(c.name, ''), c.context, 'Unknown') AS name,
           upper(c.status) AS s, upper(c.conclusion) AS cc
    FROM c JOIN queue_entries e ON e.entry_id = c.entry_id JOIN queue_polls p ON p.poll_id = e.poll_id
)
SELECT repository, name, count(*) AS checks,
       count(*) FILTER (WHERE s = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE s = 'COMPLETED' AND cc = 'SUCCESS') AS success,
       count(*) FILTER (WHERE s = 'COMPLETED' AND cc = 'FAILURE') AS failure,
       count(*) FILTER (WHERE s = 'COMPLETED' AND cc = 'CANCELLED') AS cancelled
FROM j GROUP BY repository, name
"""

CHECK_DURATION_STATS = f"""
WITH c AS (SELECT DISTINCT * FROM entry_checks),
d AS (
    SELECT name, (epoch_us({_instant('completed_at')}) - epoch_us({_instant('started_at')})) / 1e6 AS duration
    FROM c WHERE kind = 'CheckRun' AND upper(status) = 'COMPLETED' AND name <> ''
)
SELECT name, count(*) AS runs, avg(duration) AS avg_seconds, max(duration) AS max_seconds
FROM d WHERE duration IS NOT NULL AND duration >= 0
GROUP BY name
"""

QUEUE_BUSY_SESSIONS = f"""
WITH depth AS (SELECT poll_id, count(*) AS depth FROM queue_entries GROUP BY poll_id),
ok AS (
    SELECT p.repository, p.branch, p.poll_id, p.collected_at, coalesce(d.depth, 0) AS depth
    FROM queue_polls p LEFT JOIN depth d ON d.poll_id = p.poll_id
    WHERE p.fetch_error IS NULL
),
runs AS (
    SELECT *, sum(CASE WHEN depth = 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY repository, branch ORDER BY collected_at, poll_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM ok
)
SELECT repository, branch, {_utc('min(collected_at)')} AS session_start, {_utc('max(collected_at)')} AS session_end,
       count(*) AS polls, CAST(max(depth) AS BIGINT) AS max_depth
FROM runs WHERE depth > 0
GROUP BY repository, branch, run
"""

_REPORT_LINES = """
lines AS (
    SELECT file_name, line_no, string_split(line, ',') AS cells FROM report_lines WHERE line_no > 1
), loaded AS (
    SELECT file_name, line_no, cells[1] AS date_pst, cells[2] AS time_pst,
           TRY_CAST(cells[1] || ' ' || cells[2] AS TIMESTAMP) AS datetime_pst,
           TRY_CAST(nullif(trim(cells[3]), '') AS BIGINT) AS num_prs,
           TRY_CAST(nullif(trim(cells[4]), '') AS DOUBLE) AS estimated_clear_time_minutes,
           TRY_CAST(nullif(trim(cells[5]), '') AS DOUBLE) AS top_job_ci_runtime_minutes
    FROM lines
    WHERE len(cells) = 5
      AND regexp_full_match(cells[1], '\\d{4}-\\d{2}-\\d{2}')
      AND regexp_full_match(cells[2], '\\d{2}:\\d{2}:\\d{2}')
      AND TRY_CAST(cells[1] || ' ' || cells[2] AS TIMESTAMP) IS NOT NULL
)"""

REPORT_CSV_LOAD = f"""
WITH {_REPORT_LINES}
SELECT * FROM loaded
"""

DATE_HOUR_BUCKETS = f"""
WITH {_REPORT_LINES}
SELECT file_name, line_no, CAST(datetime_pst AS DATE) AS date, CAST(hour(datetime_pst) AS INTEGER) AS hour,
       lpad(CAST(hour(datetime_pst) AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM loaded
"""

HOURLY_PROFILE_FROM_REPORTS = f"""
WITH {_REPORT_LINES}, q AS (
    SELECT regexp_extract(file_name, '^reports/([^/]+/[^/]+)/(.+)/[^/]+$', 1) AS repository,
           regexp_extract(file_name, '^reports/([^/]+/[^/]+)/(.+)/[^/]+$', 2) AS branch,
           CAST(datetime_pst AS DATE) AS date, CAST(hour(datetime_pst) AS INTEGER) AS hour,
           coalesce(num_prs, 0) AS num_prs,
           row_number() OVER (
               PARTITION BY regexp_extract(file_name, '^reports/([^/]+/[^/]+)/(.+)/[^/]+$', 1),
                            regexp_extract(file_name, '^reports/([^/]+/[^/]+)/(.+)/[^/]+$', 2),
                            CAST(datetime_pst AS DATE), hour(datetime_pst)
               ORDER BY file_name, line_no) AS rn
    FROM loaded
), first_depth AS (
    SELECT repository, branch, date, hour, num_prs FROM q WHERE rn = 1
), grid AS (
    SELECT d.repository, d.branch, d.date, CAST(h.hour AS INTEGER) AS hour,
           CAST(coalesce(f.num_prs, 0) AS BIGINT) AS num_prs, f.num_prs IS NOT NULL AS observed
    FROM (SELECT DISTINCT repository, branch, date FROM first_depth) d
    CROSS JOIN (SELECT range AS hour FROM range(24)) h
    LEFT JOIN first_depth f
      ON f.repository = d.repository AND f.branch = d.branch AND f.date = d.date AND f.hour = h.hour
), medians AS (
    SELECT repository, branch, hour, CAST(list_sort(list(num_prs))[count(*) // 2 + 1] AS BIGINT) AS median_prs
    FROM grid GROUP BY repository, branch, hour
)
SELECT g.repository, g.branch, g.date, g.hour, g.num_prs, g.observed, m.median_prs,
       (g.num_prs = m.median_prs AND g.num_prs > 0) AS is_median
FROM grid g JOIN medians m ON m.repository = g.repository AND m.branch = g.branch AND m.hour = g.hour
"""

# Kept entries of every distinct successful response: first 100 nodes, each
# with its first 100 context nodes and its roll-up.
_KEPT = f"""
distinct_responses AS (SELECT DISTINCT * FROM landed_responses),
decoded AS (
    SELECT response_id, repository, branch, {_instant('collected_at')} AS ts,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS body_ok,
           body
    FROM distinct_responses
), outcome AS (
    SELECT response_id, repository, branch, ts,
           CASE WHEN body_ok THEN json_extract(body, '$.data.repository.mergeQueue.entries.nodes') END AS nodes_json,
           CASE WHEN body_ok THEN
               NOT list_contains(json_keys(body), 'errors')
               AND coalesce(json_type(json_extract(body, '$.data.repository.mergeQueue.entries.nodes')) = 'ARRAY', false)
           ELSE false END AS fetch_ok
    FROM decoded
), kept AS (
    SELECT *,
           CASE WHEN fetch_ok THEN CAST(json_extract(nodes_json, '$[*]') AS JSON[])[1:100] ELSE [] END AS nodes
    FROM outcome
), numbered AS (
    SELECT response_id, repository, branch, ts, nodes, generate_subscripts(nodes, 1) AS i FROM kept
), entries AS (
    SELECT response_id, repository, branch, ts, len(nodes) AS queue_size, CAST(i AS INTEGER) AS entry_no, nodes[i] AS n,
           coalesce(json_type(nodes[i] -> 'headCommit') = 'OBJECT', false) AS has_commit,
           coalesce(json_type(nodes[i] -> 'headCommit' -> 'statusCheckRollup') = 'OBJECT', false) AS has_roll,
           coalesce(CAST(json_extract(nodes[i], '$.headCommit.statusCheckRollup.contexts.nodes[*]') AS JSON[]), [])[1:100]
               AS ctx
    FROM numbered
), rolled AS (
    SELECT *,
           CASE WHEN has_roll THEN coalesce(n -> 'headCommit' -> 'statusCheckRollup' ->> 'state', 'UNKNOWN') END AS overall_state,
           CASE WHEN has_roll THEN len(ctx) ELSE 0 END::BIGINT AS total_checks,
           CASE WHEN has_roll THEN len(list_filter(ctx, lambda c: upper(c ->> 'status') = 'IN_PROGRESS')) ELSE 0 END::BIGINT AS running,
           CASE WHEN has_roll THEN len(list_filter(ctx, lambda c: upper(c ->> 'status') = 'COMPLETED')) ELSE 0 END::BIGINT AS completed,
           CASE WHEN has_roll THEN len(list_filter(ctx, lambda c: upper(c ->> 'status') = 'QUEUED')) ELSE 0 END::BIGINT AS queued,
           CASE WHEN has_roll THEN list_min(list_filter(list_transform(ctx, lambda c: c ->> 'startedAt'),
                                                        lambda s: s IS NOT NULL AND s <> '')) END AS ci_started_at,
           (epoch_us(ts) - epoch_us({_instant("n ->> 'enqueuedAt'")})) / 1e6 AS age
    FROM entries
), listed AS (
    SELECT *,
           CASE WHEN age IS NULL THEN NULL
                WHEN age < 3600 THEN CAST(CAST(trunc(age / 60) AS BIGINT) AS VARCHAR) || ' minutes'
                WHEN age / 3600 < 24 THEN printf('%.1f', age / 3600) || ' hours'
                ELSE printf('%.1f', age / 86400) || ' days' END AS time_in_queue,
           nullif(TRY_CAST(n ->> 'estimatedTimeToMerge' AS BIGINT), 0) AS eta
    FROM rolled
)"""

_SNAPSHOT_ROWS = """
snapshot_rows AS (
    SELECT k.response_id, k.repository, k.branch, k.ts, k.fetch_ok, CAST(len(k.nodes) AS BIGINT) AS total_prs,
           TRY_CAST(k.nodes[-1] ->> 'estimatedTimeToMerge' AS BIGINT) AS last_eta,
           h.ci_started_at AS head_start
    FROM kept k LEFT JOIN rolled h ON h.response_id = k.response_id AND h.entry_no = 1 AND h.has_commit
)"""

COLLECT_SNAPSHOTS = f"""
WITH {_KEPT}, {_SNAPSHOT_ROWS}
SELECT response_id, repository, branch, {_utc('ts')} AS collected_at, fetch_ok, total_prs FROM snapshot_rows
"""

STREAM_SNAPSHOTS = COLLECT_SNAPSHOTS

REPORT_STREAM = f"""
WITH {_KEPT}, {_SNAPSHOT_ROWS}, timed AS (SELECT *, {_instant('head_start')} AS start_ts FROM snapshot_rows)
SELECT response_id, repository, branch, {_utc('ts')} AS collected_at,
       {_pst('ts', '%Y-%m-%d')} AS date_pst, {_pst('ts', '%H:%M:%S')} AS time_pst,
       total_prs AS num_prs,
       last_eta / 60.0::DOUBLE AS estimated_clear_time_minutes,
       CASE WHEN epoch_us(ts) - epoch_us(start_ts) >= 0 THEN {_minutes('ts', 'start_ts')} END AS top_job_ci_runtime_minutes
FROM timed
"""

LATEST_QUEUE_DEPTH_STREAM = f"""
WITH {_KEPT}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repository, branch ORDER BY ts DESC NULLS LAST, response_id DESC) AS rn
    FROM kept
)
SELECT repository, branch, response_id, {_utc('ts')} AS collected_at, fetch_ok, CAST(len(nodes) AS BIGINT) AS num_prs
FROM ranked WHERE rn = 1
"""

DEPTH_BY_HOUR_STREAM = f"""
WITH {_KEPT}
SELECT repository, branch, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       count(*) AS polls, count(*) FILTER (WHERE fetch_ok) AS ok_polls,
       CAST(max(len(nodes)) AS BIGINT) AS max_depth, CAST(sum(len(nodes)) AS BIGINT) AS sum_depth
FROM kept
GROUP BY 1, 2, 3
"""

CAP_PAGE = f"""
WITH {_KEPT}, lengths AS (
    SELECT response_id, nodes_json, nodes,
           list_transform(nodes, lambda x: CASE WHEN json_type(json_extract(x, '$.headCommit.statusCheckRollup.contexts.nodes')) = 'ARRAY'
                                                THEN json_array_length(json_extract(x, '$.headCommit.statusCheckRollup.contexts.nodes'))
                                                ELSE 0 END) AS lens
    FROM kept WHERE fetch_ok
)
SELECT response_id, CAST(json_array_length(nodes_json) AS BIGINT) AS nodes_returned, CAST(len(nodes) AS BIGINT) AS entries_kept,
       CAST(coalesce(list_sum(lens), 0) AS BIGINT) AS checks_returned,
       CAST(coalesce(list_sum(list_transform(lens, lambda x: least(x, 100))), 0) AS BIGINT) AS checks_kept
FROM lengths
"""

NORMALIZE_ENTRIES = f"""
WITH {_KEPT}
SELECT response_id, entry_no,
       TRY_CAST(n ->> 'position' AS BIGINT) AS position,
       n ->> 'state' AS state,
       TRY_CAST(n -> 'pullRequest' ->> 'number' AS BIGINT) AS pr_number,
       n -> 'pullRequest' ->> 'title' AS pr_title,
       n -> 'pullRequest' ->> 'url' AS pr_url,
       n -> 'pullRequest' -> 'author' ->> 'login' AS author,
       n ->> 'enqueuedAt' AS enqueued_at,
       TRY_CAST(n ->> 'estimatedTimeToMerge' AS BIGINT) AS estimated_time_to_merge_seconds,
       n -> 'headCommit' ->> 'oid' AS commit_sha,
       n -> 'headCommit' ->> 'commitUrl' AS commit_url
FROM entries
"""

NORMALIZE_CHECKS = f"""
WITH {_KEPT}, c AS (SELECT response_id, entry_no, ctx, generate_subscripts(ctx, 1) AS j FROM entries)
SELECT response_id, entry_no, CAST(j AS INTEGER) AS check_no,
       coalesce(nullif(ctx[j] ->> 'name', ''), ctx[j] ->> 'context', 'Unknown') AS name,
       coalesce(ctx[j] ->> 'status', ctx[j] ->> 'state', 'UNKNOWN') AS status,
       ctx[j] ->> 'conclusion' AS conclusion,
       ctx[j] ->> 'startedAt' AS started_at,
       ctx[j] ->> 'completedAt' AS completed_at,
       coalesce(nullif(ctx[j] ->> 'detailsUrl', ''), ctx[j] ->> 'targetUrl') AS details_url
FROM c
"""

CHECK_ROLLUP = f"""
WITH {_KEPT}
SELECT response_id, entry_no, overall_state, total_checks, running, completed, queued FROM rolled WHERE has_commit
"""

CI_START_TIME = f"""
WITH {_KEPT}
SELECT response_id, entry_no, ci_started_at FROM rolled WHERE has_commit
"""

TIME_IN_QUEUE = f"""
WITH {_KEPT}
SELECT response_id, entry_no, age AS age_seconds, time_in_queue FROM listed WHERE age IS NOT NULL
"""

_LISTING = f"""
listing AS (
    SELECT response_id, repository, branch, {_utc('ts')} AS collected_at, CAST(queue_size AS BIGINT) AS queue_size, entry_no,
           TRY_CAST(n -> 'pullRequest' ->> 'number' AS BIGINT) AS pr_number,
           coalesce(n -> 'pullRequest' ->> 'title', 'N/A') AS pr_title,
           coalesce(n -> 'pullRequest' -> 'author' ->> 'login', 'N/A') AS author,
           TRY_CAST(n ->> 'position' AS BIGINT) AS position,
           coalesce(n ->> 'state', 'N/A') AS state,
           coalesce(n -> 'pullRequest' ->> 'url', 'N/A') AS pr_url,
           time_in_queue,
           eta AS eta_seconds,
           CAST(floor(eta / 60.0) AS BIGINT) AS eta_minutes,
           substr(n -> 'headCommit' ->> 'oid', 1, 7) AS short_sha,
           CASE WHEN has_commit THEN coalesce(overall_state, 'UNKNOWN') END AS ci_overall_state,
           CASE WHEN has_commit THEN ci_started_at END AS ci_started_at,
           CASE WHEN has_commit THEN total_checks END AS total_checks,
           CASE WHEN has_commit THEN running END AS running,
           CASE WHEN has_commit THEN completed END AS completed,
           CASE WHEN has_commit THEN queued END AS queued
    FROM listed
)"""

QUEUE_STATUS_LISTING = f"""
WITH {_KEPT}, {_LISTING}
SELECT * FROM listing
"""

CURRENT_QUEUE_LISTING = f"""
WITH {_KEPT}, {_LISTING}, latest AS (
    SELECT response_id, row_number() OVER (PARTITION BY repository, branch ORDER BY ts DESC NULLS LAST, response_id DESC) AS rn
    FROM kept
)
SELECT repository, branch, response_id, collected_at, entry_no, pr_number, pr_title, author, position, state,
       time_in_queue, eta_seconds, short_sha, ci_overall_state, total_checks, running, completed, queued
FROM listing WHERE response_id IN (SELECT response_id FROM latest WHERE rn = 1)
"""

FLAT_SNAPSHOT_ASSEMBLY = f"""
WITH depth AS (SELECT poll_id, count(*) AS n FROM queue_entries GROUP BY poll_id)
SELECT p.poll_id, p.repository, p.branch, {_utc('p.collected_at')} AS collected_at, p.fetch_error IS NULL AS fetch_ok,
       CAST(CASE WHEN p.fetch_error IS NULL THEN least(coalesce(d.n, 0), 100) ELSE 0 END AS BIGINT) AS total_prs
FROM queue_polls p LEFT JOIN depth d ON d.poll_id = p.poll_id
"""

# Legacy snapshot files: validity, reasons and report rows.
_FILES = f"""
files AS (
    SELECT file_path AS source_file, content,
           CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS is_json
    FROM snapshot_files
    WHERE regexp_full_match(regexp_extract(file_path, '([^/]*)$', 1), 'merge_queue_.*\\.json')
), fields AS (
    SELECT source_file, content, is_json,
           CASE WHEN is_json THEN content ->> 'timestamp' END AS ts_text,
           CASE WHEN is_json THEN json_extract_string(content, '$.entries[0].ci_status.ci_started_at') END AS head_start
    FROM files
), judged AS (
    SELECT *, {_instant('ts_text')} AS ts, {_instant('head_start')} AS start_ts,
           CASE WHEN NOT is_json THEN 'not_json'
                WHEN ts_text IS NULL OR ts_text = '' THEN 'no_timestamp'
                WHEN {_instant('ts_text')} IS NULL THEN 'bad_timestamp'
                WHEN head_start IS NOT NULL AND head_start <> '' AND {_instant('head_start')} IS NULL THEN 'bad_ci_start'
           END AS reject_reason
    FROM fields
), legacy_report AS (
    SELECT source_file, content ->> 'repository' AS repository, content ->> 'branch' AS branch,
           {_utc('ts')} AS collected_at,
           {_pst('ts', '%Y-%m-%d')} AS date_pst, {_pst('ts', '%H:%M:%S')} AS time_pst,
           CAST(coalesce(TRY_CAST(content ->> 'total_prs' AS BIGINT),
                         CASE WHEN json_type(content -> 'entries') = 'ARRAY' THEN json_array_length(content -> 'entries') END,
                         0) AS BIGINT) AS num_prs,
           TRY_CAST(json_extract(content, '$.entries[#-1].estimated_time_to_merge_seconds') AS BIGINT) / 60.0::DOUBLE
               AS estimated_clear_time_minutes,
           CASE WHEN epoch_us(ts) - epoch_us(start_ts) >= 0 THEN {_minutes('ts', 'start_ts')} END AS top_job_ci_runtime_minutes
    FROM judged WHERE reject_reason IS NULL
)"""

VALIDATE_SNAPSHOTS = f"""
WITH {_FILES}
SELECT source_file, reject_reason IS NULL AS valid, reject_reason FROM judged
"""

INGEST_COUNTS = f"""
WITH {_FILES}
SELECT count(*) AS files_found, count(*) FILTER (WHERE reject_reason IS NULL) AS rows_produced,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS files_rejected
FROM judged
"""

QUEUE_REPORT = f"""
WITH {_FILES}
SELECT * FROM legacy_report
"""

REPORT_INCREMENTAL_UPSERT = QUEUE_REPORT

REPORT_ORDER = f"""
WITH {_FILES}
SELECT source_file, repository, branch, collected_at,
       CAST(row_number() OVER (PARTITION BY repository, branch
                               ORDER BY regexp_extract(source_file, '([^/]*)$', 1), source_file, collected_at) AS INTEGER)
           AS row_no
FROM legacy_report
"""

SNAPSHOT_ARCHIVE_MIGRATION = f"""
WITH {_FILES}
SELECT source_file, {_utc('ts')} AS collected_at, CAST({_utc('ts')} AS DATE) AS snapshot_date,
       content ->> 'repository' AS repository, content ->> 'branch' AS branch,
       TRY_CAST(content ->> 'total_prs' AS BIGINT) AS total_prs
FROM judged WHERE reject_reason IS NULL
"""

WRITE_REPORT_CSV = f"""
WITH {_ARCHIVE_REPORT}
SELECT repository, branch, date_pst, time_pst, num_prs, estimated_clear_time_minutes, top_job_ci_runtime_minutes
FROM report
"""

WRITE_SNAPSHOT_ARCHIVE = f"""
WITH p AS (SELECT repository, branch, {_instant('timestamp')} AS ts FROM queue_snapshots)
SELECT repository, branch, CAST({_utc('ts')} AS DATE) AS snapshot_date, count(*) AS snapshots
FROM p WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

HOURLY_PROFILE_BACKFILL = HOURLY_DEPTH_PROFILE

LANDED_LATENCY = f"""
WITH d AS (
    SELECT DISTINCT response_id, repository, branch, {_instant('collected_at')} AS ts, landed_at FROM landed_responses
), l AS (
    SELECT repository, branch, CAST(make_timestamp(epoch_us(ts) - 28800000000) AS DATE) AS date,
           (epoch_us(landed_at) - epoch_us(ts)) / 1e6 AS latency
    FROM d WHERE ts IS NOT NULL
)
SELECT repository, branch, date, count(*) AS responses, count(*) FILTER (WHERE latency > 3600) AS late_responses,
       avg(latency) AS avg_latency_seconds, max(latency) AS max_latency_seconds
FROM l GROUP BY 1, 2, 3
"""

QUEUE_THROUGHPUT = f"""
WITH ok AS (
    SELECT p.repository, p.branch, e.pr_number, p.collected_at
    FROM queue_entries e JOIN queue_polls p ON p.poll_id = e.poll_id WHERE p.fetch_error IS NULL
), prs AS (
    SELECT repository, branch, pr_number, min(collected_at) AS first_seen, max(collected_at) AS last_seen FROM ok GROUP BY 1, 2, 3
), last_poll AS (
    SELECT repository, branch, max(collected_at) AS queue_last FROM queue_polls WHERE fetch_error IS NULL GROUP BY 1, 2
)
SELECT p.repository, p.branch, CAST(make_timestamp(epoch_us(p.last_seen) - 28800000000) AS DATE) AS date,
       count(*) AS prs_left,
       avg({_minutes('p.last_seen', 'p.first_seen')}) AS avg_minutes_queued,
       max({_minutes('p.last_seen', 'p.first_seen')}) AS max_minutes_queued
FROM prs p JOIN last_poll q ON q.repository = p.repository AND q.branch = p.branch
WHERE p.last_seen < q.queue_last
GROUP BY 1, 2, 3
"""

CHECK_FLAKINESS = f"""
WITH c AS (SELECT DISTINCT * FROM entry_checks),
j AS (
    SELECT p.repository, e.head_oid, coalesce(nullif(c.name, ''), c.context, 'Unknown') AS name, c.started_at, c.completed_at,
           upper(c.status) = 'COMPLETED' AS done, upper(c.conclusion) AS cc
    FROM c JOIN queue_entries e ON e.entry_id = c.entry_id JOIN queue_polls p ON p.poll_id = e.poll_id
    WHERE e.head_oid IS NOT NULL
), per_commit AS (
    SELECT repository, head_oid, name,
           count(*) FILTER (WHERE done AND cc = 'FAILURE') AS failures,
           min({_instant('completed_at')}) FILTER (WHERE done AND cc = 'FAILURE') AS failure_end,
           max({_instant('started_at')}) FILTER (WHERE done AND cc = 'SUCCESS') AS success_start
    FROM j GROUP BY 1, 2, 3
)
SELECT repository, name, count(*) AS commits,
       count(*) FILTER (WHERE failures > 0) AS failed_commits,
       count(*) FILTER (WHERE coalesce(success_start > failure_end, false)) AS flaky_commits,
       (count(*) FILTER (WHERE coalesce(success_start > failure_end, false))) / count(*)::DOUBLE AS flaky_rate
FROM per_commit GROUP BY 1, 2
"""

EXTRACT_ENTRIES = f"""
WITH {_KEPT}
SELECT response_id, repository, branch, {_utc('ts')} AS collected_at, fetch_ok,
       CAST(CASE WHEN fetch_ok THEN json_array_length(nodes_json) ELSE 0 END AS BIGINT) AS entry_count
FROM outcome
"""

DECODE_RESPONSES = f"""
WITH p AS (
    SELECT response_id, repository, branch, {_instant('collected_at')} AS ts, landed_at,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS body_ok, body
    FROM landed_responses
), q AS (
    SELECT *,
           CASE WHEN body_ok THEN json_extract(body, '$.data.repository.mergeQueue.entries') END AS page
    FROM p
)
SELECT response_id, repository, branch, {_utc('ts')} AS collected_at, {_utc('landed_at')} AS landed_at, body_ok,
       CASE WHEN body_ok THEN list_contains(json_keys(body), 'errors') ELSE false END AS has_errors,
       TRY_CAST(page ->> 'totalCount' AS BIGINT) AS total_count,
       CASE WHEN json_type(page -> 'nodes') = 'ARRAY' THEN CAST(json_array_length(page -> 'nodes') AS INTEGER) END AS node_count
FROM q
"""

# Exact counts per check name meet the heavy-hitter error bounds, so the SQL
# states them exactly.
HEAVY_HITTER_CHECKS = """
WITH c AS (SELECT DISTINCT * FROM entry_checks),
n AS (SELECT coalesce(nullif(name, ''), context, 'Unknown') AS name, count(*) AS cnt FROM c GROUP BY 1)
SELECT name, CAST(cnt AS DOUBLE) AS est_count FROM n WHERE cnt >= 0.01 * (SELECT count(*) FROM c)
"""

QUEUE_CHANGE_LOG = f"""
WITH s AS (
    SELECT repository, branch, {_instant('timestamp')} AS ts, entries FROM watched_snapshots
), ok AS (
    SELECT * FROM s WHERE ts IS NOT NULL AND entries IS NOT NULL
), steps AS (
    SELECT repository, branch, ts, lag(ts) OVER (PARTITION BY repository, branch ORDER BY ts) AS prev
    FROM (SELECT DISTINCT repository, branch, ts FROM ok)
), listed AS (
    SELECT repository, branch, ts, unnest(entries).pr_number AS pr, generate_subscripts(entries, 1) AS place FROM ok
), places AS (
    SELECT repository, branch, ts, pr, min(place) AS place FROM listed WHERE pr IS NOT NULL GROUP BY ALL
), now AS (
    SELECT st.*, p.pr, p.place FROM steps st JOIN places p USING (repository, branch, ts)
), before AS (
    SELECT st.*, p.pr, p.place FROM steps st
    JOIN places p ON p.repository = st.repository AND p.branch = st.branch AND p.ts = st.prev
)
SELECT repository, branch, {_utc('ts')} AS changed_at, pr AS pr_number, {_utc('prev')} AS previous_at,
       CASE WHEN b.place IS NULL THEN 'joined' WHEN n.place IS NULL THEN 'left' ELSE 'moved' END AS change,
       CAST(b.place AS INTEGER) AS old_place, CAST(n.place AS INTEGER) AS new_place
FROM (SELECT repository, branch, ts, prev, pr, place FROM now) n
FULL JOIN (SELECT repository, branch, ts, prev AS b_prev, pr, place FROM before) b USING (repository, branch, ts, pr)
JOIN (SELECT repository, branch, ts, prev AS p2 FROM steps) USING (repository, branch, ts)
WHERE b.place IS DISTINCT FROM n.place
""".replace("epoch_us(prev)", "epoch_us(p2)")

REQUEUED_PRS = f"""
WITH l AS (
    SELECT repository, branch, {_instant('timestamp')} AS ts, unnest(entries) AS e FROM watched_snapshots
), s AS (
    SELECT repository, branch, ts, e.pr_number AS pr_number, e.enqueued_at AS enq, e.commit.sha AS sha FROM l
), seen AS (
    SELECT *, {_instant('enq')} AS began FROM s
), ok AS (
    SELECT * FROM seen WHERE ts IS NOT NULL AND began IS NOT NULL AND pr_number IS NOT NULL
), stays AS (
    SELECT repository, branch, pr_number, began, max(ts) AS ended FROM ok GROUP BY ALL
), gaps AS (
    SELECT *, lag(ended) OVER (PARTITION BY repository, branch, pr_number ORDER BY began) AS before FROM stays
), commits AS (
    SELECT repository, branch, pr_number, count(DISTINCT sha) AS commits FROM ok GROUP BY ALL
)
SELECT repository, branch, pr_number, count(*) AS stays, any_value(commits) AS commits,
       {_utc('min(began)')} AS first_enqueued_at, {_utc('max_by(ended, began)')} AS last_seen,
       sum(epoch_us(ended) - epoch_us(began)) / 60000000.0::DOUBLE AS queued_minutes,
       sum(epoch_us(began) - epoch_us(before)) / 60000000.0::DOUBLE AS outside_minutes
FROM gaps JOIN commits USING (repository, branch, pr_number)
GROUP BY repository, branch, pr_number HAVING count(*) > 1
"""

CI_BOTTLENECK_CHECKS = f"""
WITH e AS (
    SELECT repository, unnest(entries) AS e FROM watched_snapshots
), finished AS (
    SELECT DISTINCT repository, e.commit.sha AS sha FROM e
    WHERE e.ci_status.running = 0 AND e.ci_status.queued = 0 AND e.ci_status.completed > 0
), c AS (
    SELECT repository, e.commit.sha AS sha, unnest(e.ci_status.checks) AS c FROM e WHERE e.commit.sha IS NOT NULL
), t AS (
    SELECT repository, sha, coalesce(nullif(c.name, ''), 'Unknown') AS name, c.completed_at AS done_text
    FROM c WHERE upper(c.status) = 'COMPLETED'
), ends AS (
    SELECT repository, sha, name, max(epoch_us({_instant('done_text')})) AS ended
    FROM t JOIN finished USING (repository, sha) GROUP BY ALL HAVING ended IS NOT NULL
), tops AS (
    SELECT repository, sha, list(ended ORDER BY ended DESC) AS ranked FROM ends GROUP BY ALL HAVING count(*) > 1
)
SELECT repository, name, count(*) AS commits, count(*) FILTER (WHERE ended = ranked[1]) AS bottlenecks,
       sum(CASE WHEN ended = ranked[1] THEN ranked[1] - ranked[2] ELSE 0 END) / 60000000.0::DOUBLE AS delay_minutes
FROM ends JOIN tops USING (repository, sha) GROUP BY repository, name
"""

"""Declared schemas.  Every field is nullable and nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

CHECK = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("conclusion", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("completed_at", T.StringType()),
    T.StructField("details_url", T.StringType()),
])

CI_STATUS = T.StructType([
    T.StructField("overall_state", T.StringType()),
    T.StructField("ci_started_at", T.StringType()),
    T.StructField("total_checks", T.LongType()),
    T.StructField("running", T.LongType()),
    T.StructField("completed", T.LongType()),
    T.StructField("queued", T.LongType()),
    T.StructField("checks", T.ArrayType(CHECK)),
])

ENTRY = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("pr_number", T.LongType()),
    T.StructField("pr_title", T.StringType()),
    T.StructField("pr_url", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("enqueued_at", T.StringType()),
    T.StructField("estimated_time_to_merge_seconds", T.LongType()),
    T.StructField("time_in_queue", T.StringType()),
    T.StructField("commit", T.StructType([
        T.StructField("sha", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
    T.StructField("ci_status", CI_STATUS),
])

# One archived snapshot: the queue at one instant, entries in queue order.
SNAPSHOT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("repository", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("total_prs", T.LongType()),
    T.StructField("entries", T.ArrayType(ENTRY)),
])

# What validation and the report read from a snapshot: the reader skips the rest.
SNAPSHOT_REPORT_SHAPE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("repository", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("total_prs", T.LongType()),
    T.StructField("entries", T.ArrayType(T.StructType([
        T.StructField("estimated_time_to_merge_seconds", T.LongType()),
        T.StructField("ci_status", T.StructType([T.StructField("ci_started_at", T.StringType())])),
    ]))),
])

# A context node of a check roll-up: a check run fills the first six fields,
# a status context the last three.
CONTEXT_NODE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("conclusion", T.StringType()),
    T.StructField("startedAt", T.StringType()),
    T.StructField("completedAt", T.StringType()),
    T.StructField("detailsUrl", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("targetUrl", T.StringType()),
])

QUEUE_NODE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("estimatedTimeToMerge", T.LongType()),
    T.StructField("enqueuedAt", T.StringType()),
    T.StructField("headCommit", T.StructType([
        T.StructField("oid", T.StringType()),
        T.StructField("commitUrl", T.StringType()),
        T.StructField("statusCheckRollup", T.StructType([
            T.StructField("state", T.StringType()),
            T.StructField("contexts", T.StructType([
                T.StructField("nodes", T.ArrayType(CONTEXT_NODE)),
            ])),
        ])),
    ])),
    T.StructField("pullRequest", T.StructType([
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StructType([T.StructField("login", T.StringType())])),
        T.StructField("createdAt", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
])

# The GraphQL response body of one merge-queue poll.
RESPONSE = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("repository", T.StructType([
            T.StructField("mergeQueue", T.StructType([
                T.StructField("entries", T.StructType([
                    T.StructField("totalCount", T.LongType()),
                    T.StructField("nodes", T.ArrayType(QUEUE_NODE)),
                ])),
            ])),
        ])),
    ])),
])

# Only what counting entries and checks needs: the reader skips every other field.
RESPONSE_SHAPE = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("repository", T.StructType([
            T.StructField("mergeQueue", T.StructType([
                T.StructField("entries", T.StructType([
                    T.StructField("totalCount", T.LongType()),
                    T.StructField("nodes", T.ArrayType(T.StructType([
                        T.StructField("headCommit", T.StructType([
                            T.StructField("statusCheckRollup", T.StructType([
                                T.StructField("contexts", T.StructType([
                                    T.StructField("nodes", T.ArrayType(T.StructType([
                                        T.StructField("status", T.StringType()),
                                    ]))),
                                ])),
                            ])),
                        ])),
                    ]))),
                ])),
            ])),
        ])),
    ])),
])

# Envelope of one landed response, as the collector records it.
LANDED = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("collected_at", T.StringType()),
    T.StructField("repository", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The five columns of a report CSV file, in their fixed order.
REPORT_COLUMNS = (
    "date_pst",
    "time_pst",
    "num_prs",
    "estimated_clear_time_minutes",
    "top_job_ci_runtime_minutes",
)

REPORT_CSV = T.StructType([
    T.StructField("date_pst", T.StringType()),
    T.StructField("time_pst", T.StringType()),
    T.StructField("num_prs", T.LongType()),
    T.StructField("estimated_clear_time_minutes", T.DoubleType()),
    T.StructField("top_job_ci_runtime_minutes", T.DoubleType()),
])

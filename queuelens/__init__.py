"""queuelens: merge-queue analytics on Spark.

Pull-request merge queues are polled every half hour; each poll lands as a raw
API response.  This package turns landed responses into nested queue snapshots,
rolls up CI checks per queued change, and builds the queue report (depth,
estimated clear time, head-of-queue CI runtime), its summaries and the
hour-of-day depth profile, in batch and as Structured Streaming jobs.

Layout:
    sources/    readers and writers: landed responses, snapshot archives,
                legacy snapshot folders, report CSV files
    functions/  column expressions: time parsing, check fallbacks, text format
    operators/  DataFrame -> DataFrame transformations
    plans/      jobs: one function per query, taking (spark, tables_root)
    streaming/  continuous collection and incremental maintenance
"""

__version__ = "0.1.0"

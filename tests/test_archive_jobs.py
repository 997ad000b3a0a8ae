"""Archive merge, queue selection and sampling: checked against plain recomputation."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from queuelens.plans import archive, report


def test_select_queue_keeps_rows_whole(spark, odd):
    got = report.select_queue_rows(spark, odd, "northwind-labs/core-platform", "main")
    src = report.archive(spark, odd).where("repository = 'northwind-labs/core-platform' AND branch = 'main'")
    as_json = lambda df: Counter(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())
    assert as_json(got) == as_json(src)
    assert report.select_queue_rows(spark, odd, "northwind-labs/core-platform", "Main").count() == 0
    assert report.select_queue(spark, odd).count() == src.count()

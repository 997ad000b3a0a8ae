"""Written intermediate tables: computed once, kept where every executor can read them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from queuelens.session import run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write a table under the cluster's shared folder and read it back.

    This cuts the lineage: later steps reread files instead of repeating the
    work, also after an executor is lost.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

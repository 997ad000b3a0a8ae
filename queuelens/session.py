"""Session helpers shared by every job: time zone, work folders and table reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUEUE_KEY = ("repository", "branch")


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so that instants format the same everywhere.

    Snapshot times mean UTC when they carry no zone, and the report clock is a
    fixed offset from UTC, so every job formats instants in a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        jdir = sc._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="queuelens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "queuelens", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a new folder and read it back: its size is known from then on."""
    path = os.path.join(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``read_table`` in a UTC session: the usual first step of a job."""
    prepare(spark)
    return read_table(spark, root, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def path_below(spark: SparkSession, folder: str, path: Column) -> Column:
    """The part of a file's full path below ``folder``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return F.when(F.startswith(path, F.lit(full + "/")), F.substr(path, F.lit(len(full) + 2))).otherwise(path)

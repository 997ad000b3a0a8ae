"""The corpus pipeline: from raw documents to a clean mix for training.

Each stage takes the session, the documents so far and the folder of tables,
and works on all documents that its predecessor kept.  ``run`` writes every
stage's result to the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from queuelens.llm.staging import staged
from queuelens.session import run_dir, table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    train = ~toxicity.holdout(F.col("doc_id"))
    model = toxicity.fit(docs.where(train), table(spark, sf_dir, "labels").where(train))
    return docs.where(model.score() < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; repeated rows are duplicates, too."""
    # Rows are told apart by number, as a doc_id can be missing or occur twice.
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicates.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    surplus = groups.where("not kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(surplus.hint("shuffle_hash"), "_row", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact(docs, run_dir(spark, "secret_ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight into output shards."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs

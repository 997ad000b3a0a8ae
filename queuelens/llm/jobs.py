"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.llm import decontamination, fertility, licenses, mixing, near_duplicates, paragraphs, search, secrets, substrings, toxicity, whitening
from queuelens.session import run_dir, table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.mixing_plan(table(spark, root, "documents"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each to keep."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the hold-out."""
    return toxicity.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Plain text counts and the verdict on each document's fit to a public vocabulary."""
    return fertility.fertility_rules(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    return secrets.secret_findings(table(spark, root, "documents"), run_dir(spark, "secret_ledger"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.license_labels(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that documents share, and which copies to remove."""
    return paragraphs.repeated_passages(table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the byte strings that occur earlier."""
    return substrings.remove_repeats(table(spark, root, "documents"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    return search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its table's leading components, each with variance 1."""
    return whitening.whitened(table(spark, root, "embeddings"))

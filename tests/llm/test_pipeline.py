"""Stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, shard string, place string, words string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture()
def docs(spark):
    def rows(*pairs):
        return spark.createDataFrame([(k, t, "en", "web", "s", "p", "w") for k, t in pairs], SCHEMA)

    return rows


def test_one_of_each_group_stays(spark, docs):
    base, other = prose(1, 200), prose(2, 50)
    near = base.replace(base.split()[9], "changed", 1)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs((1, base), (1, base), (None, base), (2, near), (3, other), (None, None), (4, "")), "")
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    texts = sorted(r.text or "" for r in kept.collect())
    assert len(texts) == 4 and texts[:2] == ["", ""] and other in texts


def test_leaks_are_dropped(spark, docs, tmp_path):
    item = prose(5, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_leaks(spark, docs((1, prose(6, 90) + " " + item + " " + prose(7, 30)), (2, prose(8, 200)), (3, None)), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_mix_keeps_all_columns(spark, docs):
    rows = docs(*[(k, prose(k, 30)) for k in range(40)])
    mixed = corpus_pipeline.mix_sources(spark, rows, "")
    assert mixed.columns[:7] == rows.columns
    used = mixed.collect()
    assert {(r.shard, r.place, r.words) for r in used} == {("s", "p", "w")}
    # One source gives 150% of its words.
    assert sum(len(r.text.split()) for r in used) == sum(r.mix_words for r in used) == 40 * 30 * 3 // 2

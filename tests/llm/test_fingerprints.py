"""Document fingerprints against full shingle sets, on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from queuelens.llm import fingerprints as P


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


LONG = prose(1, 3000)
TEXTS = [None, "", " \n\t", "one", "One", "one two three four", "one two three four five", "a b c d e " * 50, prose(2, 100), LONG, LONG[:9000] + prose(3, 1200), prose(4, 20_000)]


@pytest.fixture(scope="module")
def prints(spark):
    rows = [(k, t, k % 3 if k else None, "x") for k, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, part long, _hash string")
    return table.withColumn("fingerprint", P.fingerprint(F.col("text"))).cache()


def test_estimates_against_full_sets(prints):
    a = prints.select(F.col("doc_id").alias("a"), F.col("fingerprint").alias("left"))
    b = prints.select(F.col("doc_id").alias("b"), F.col("fingerprint").alias("right"))
    pairs = a.crossJoin(b).select(
        "a", "b", F.size("left").alias("size"), P.resemblance(F.col("left"), F.col("right")).alias("alike"),
        P.containment(F.col("left"), F.col("right")).alias("within"), P.distinct_shingles(F.col("left")).alias("count"))
    for r in pairs.collect():
        x, y = shingles(TEXTS[r.a]), shingles(TEXTS[r.b])
        assert r.size == min(len(x), P.SIZE)
        alike = len(x & y) / len(x | y) if x | y else 1.0
        within = len(x & y) / len(x) if x else 1.0
        if len(x | y) <= P.SIZE:
            assert (r.alike, r.within, r["count"]) == (pytest.approx(alike), pytest.approx(within), len(x))
        else:
            assert r.alike == pytest.approx(alike, abs=0.2) and r.within == pytest.approx(within, abs=0.3)
            assert r["count"] == pytest.approx(len(x), rel=0.4)


def test_merged_parts_equal_the_whole(spark, prints):
    got = {r.part: r.fingerprint for r in P.merged(prints, "part").collect()}
    single = {r.doc_id: r.fingerprint for r in prints.collect()}
    want = {part: sorted({h for k in range(len(TEXTS)) if (k % 3 if k else None) == part for h in single[k]})[: P.SIZE] for part in (None, 0, 1, 2)}
    assert got == want
    two = prints.where("doc_id = 8").crossJoin(prints.where("doc_id = 9").select(F.col("fingerprint").alias("other")))
    assert two.select(P.merge(F.col("fingerprint"), F.col("other"))).first()[0] == sorted({*single[8], *single[9]})[: P.SIZE]
    assert P.merged(prints.where("false"), "part").count() == 0


def test_text_form(prints):
    texts = {r.doc_id: r.t for r in prints.select("doc_id", P.as_text(F.col("fingerprint")).alias("t")).collect()}
    assert texts[0] == texts[1] == texts[2] == "" and texts[3] == texts[4] != ""
    assert len(texts[9].split(",")) == P.SIZE

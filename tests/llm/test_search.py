"""Ranked search against scores computed one by one.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from queuelens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SCHEMA = "doc_id long, text string, query string, bound string, queries string"


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def plain_search(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for item_id, text in set(items):
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in terms(text)}
        scored = []
        for doc_id, c in counted:
            length = 10 + (90 * sum(c.values()) * n_docs) // n_terms
            score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 8 * length)) for t, w in weights.items() if t in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        yield from ((item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scored)[: search.TOP]))


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeÄß9") for _ in range(rng.randint(1, 4))) for _ in range(300)]

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choice(words[: rng.choice([20, 300])]).upper() for _ in range(n))

    docs = [(k, text(rng.choice([1, 5, 40, 200]))) for k in range(300)]
    docs += [(300 + k, docs[7][1]) for k in range(30)] + [(400, None), (401, ""), (402, " .,_"), (403, "only" * 2000), (404, text(20_000)), (None, docs[8][1])]
    items = [(k, text(rng.choice([1, 6, 30]))) for k in range(25)]
    return docs, [*items, items[0], (50, docs[7][1]), (51, "unseenword"), (52, None), (53, "onlyonly " + "only" * 2000), (None, words[3])]


def test_search_matches_plain_scores(spark):
    docs, items = made_up_rows()
    table = spark.createDataFrame([(*d, "a", "b", "c") for d in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in search.search(table, asked).collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(plain_search(docs, items))


def test_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_TERMS", 150)
    docs, items = made_up_rows()
    got = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items[:12], "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == set(plain_search(docs, items[:12]))


def test_bounds_are_never_below_scores(spark):
    docs, items = made_up_rows()
    table = spark.createDataFrame(docs[:300], "doc_id long, text string")
    index = search.signature_index(table)
    sizes = [len(terms(t)) for _, t in docs[:300]]
    asked = spark.createDataFrame(items[:25], "item_id long, text string").mapInArrow(search._query_terms, "query long, terms array<long>")
    queries = search.Queries(asked.collect(), len(sizes), sum(sizes))
    queries.weigh(table)
    bounds = {(r.query, r.doc_id): r.bound for r in queries.promising(index, np.zeros(25)).collect()}
    every = table.crossJoin(spark.range(25).withColumnRenamed("id", "query")).select("query", "doc_id")
    scores = queries.scores(table, every).collect()
    assert len(scores) > 500
    assert all(bounds[r.query, r.doc_id] >= r.score for r in scores)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
    assert search.search(docs.withColumn("text", docs.text.substr(1, 0)), items).count() == 0

"""Passages that repeat across documents, by MinHash banding of paragraphs.

A paragraph here is a run of sentences or clauses that ends with one of eight words or
more.  Its borders depend on its own sentences only, so a passage that was
pasted into another text falls into the same paragraphs there, but for the
first.  Where no stop comes for long, the words themselves set the borders: where
a pair of words has the smallest hash in its neighbourhood, and around a word
that is said over and over.  Bands of a single row find nearly all pairs that are 75% similar;
as different paragraphs seldom share any five words, few others meet.
Every link is confirmed by the exact Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm import tokens
from queuelens.llm.components import components
from queuelens.llm.near_duplicates import PERCENT, candidate_pairs, confirmed_links, groups_across, set_keys, shared_buckets, shingle_lists
from queuelens.llm.staging import staged

SENTENCE_WORDS = 8
#: Paragraphs of more words are cut by their words, with this many on either side of a border.
UNBROKEN_WORDS, NEIGHBOURS = 64, 8
#: Repeated paragraphs count from this many words in a row on.
RUN_WORDS = 20
#: Part of the similar pairs that the bands may miss.
MISSED = 0.005
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
CLAUSE_END = np.isin(np.arange(256), list(b".!?,;:"))


def bands_needed(similarity: float = PERCENT / 100, missed: float = MISSED) -> int:
    """Bands of one row that let at most a share ``missed`` of pairs of this similarity slip."""
    return int(np.ceil(np.log(missed) / np.log(1 - similarity)))


def _word_borders(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether a border set by the words follows each word; it depends on the words close by in its row only."""
    pairs = tokens.mix(np.r_[words[:1], words[:-1]] * np.uint64(3) + words)
    # A row's first word makes no pair.
    pairs[np.r_[True, row[1:] != row[:-1]]] = ~np.uint64(0)
    padded = np.r_[np.full(NEIGHBOURS, ~np.uint64(0)), pairs, np.full(NEIGHBOURS, ~np.uint64(0))]
    least = padded[: len(padded) - NEIGHBOURS + 1].copy()
    for k in range(1, NEIGHBOURS):
        np.minimum(least, padded[k : k + len(least)], out=least)
    return (pairs <= least[: len(words)]) & (pairs < least[NEIGHBOURS + 1 :])


def _repeated_word_borders(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether a border follows each word because a long run of one word ends there or begins next."""
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (row[1:] != row[:-1])])
    after = np.r_[first[1:], len(words)]
    long = after - first >= SENTENCE_WORDS
    out = np.zeros(len(words), bool)
    out[after[long] - 1] = True
    out[np.maximum(first[long] - 1, 0)] |= first[long] > 0
    return out


def _paragraphs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes with their paragraph, and each paragraph's row, first word (in the row) and number of words."""
    start, end, row = tokens.word_spans(data, borders)
    n = len(start)
    if not n:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none, none
    lines = np.r_[0, np.cumsum(data == 10)]
    last = np.r_[row[1:] != row[:-1], True]
    lined = last | np.r_[lines[start[1:]] > lines[end[:-1]], True]
    closes = last.copy()
    for signs in (SENTENCE_END, CLAUSE_END):
        # Quotes, brackets and other signs may follow the stop.
        stops = np.flatnonzero(lined | np.logical_or.reduce([signs[data[np.maximum(end - k, start)]] for k in (1, 2, 3, 4)]))
        closes[stops[np.diff(np.r_[-1, stops]) >= SENTENCE_WORDS]] = True
    words = tokens.span_hash(tokens.prefix_hash(data), start, end)
    closes |= _repeated_word_borders(words, row)
    closing = np.flatnonzero(closes)
    size = np.diff(np.r_[-1, closing])
    done, left = (np.arange(n) - np.repeat(closing - size, size)), np.repeat(closing, size) - np.arange(n)
    closes |= _word_borders(words, row) & (done >= SENTENCE_WORDS) & (left >= SENTENCE_WORDS) & (done + left > UNBROKEN_WORDS)
    closing = np.flatnonzero(closes)
    first = np.r_[0, closing[:-1] + 1]
    count = closing - first + 1
    row_first = np.searchsorted(row, row[first])
    return words, np.repeat(np.arange(len(first)), count), row[first], first - row_first, count


def _distinct(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each owner's values once, in text order; few repeat, so only those that may are compared in full."""
    keys = tokens.mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    again = np.flatnonzero(np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]]))
    again = again[np.lexsort((again, values[again], owner[again]))]
    keep = np.ones(len(values), bool)
    keep[again[1:]] = (values[again[1:]] != values[again[:-1]]) | (owner[again[1:]] != owner[again[:-1]])
    return values[keep], owner[keep]


def _sets(column: pa.Array) -> Iterator[tuple]:
    """Per slice: the paragraphs of eight words or more, their places and their distinct shingles."""
    done = 0
    for _, data, borders in tokens.text_slices(column):
        words, owner, row, first, count = _paragraphs(data, borders)
        long = count >= SENTENCE_WORDS
        words, owner = words[long[owner]], (np.cumsum(long) - 1)[owner[long[owner]]]
        values, owner = _distinct(*tokens.shingles(words, owner))
        yield values, np.searchsorted(owner, np.arange(long.sum() + 1)), row[long] + done, first[long], count[long]
        done += len(borders) - 1


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every paragraph's place, name and buckets; of copies in one slice only the first has buckets."""
    salts = tokens.mix(np.arange(1, bands_needed() + 1, dtype=np.uint64))
    for batch in batches:
        for values, at, row, first, count in _sets(batch.column("text")):
            nodes = set_keys(values, at)
            buckets = np.zeros((len(nodes), len(salts)), np.uint64)
            for band, salt in enumerate(salts if len(nodes) else ()):
                buckets[:, band] = tokens.mix(np.minimum.reduceat(tokens.mix(values ^ salt), at[:-1]) + salt)
            new = np.zeros(len(nodes), bool)
            new[np.unique(nodes, return_index=True)[1]] = True
            lists = shingle_lists(buckets[new].ravel(), np.r_[0, np.cumsum(new * len(salts))])
            columns = [*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "home")), pa.array(first), pa.array(count), pa.array(nodes), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "home", "first_word", "n_words", "node", "buckets"])


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows of buckets with several nodes; rows come sorted by bucket and node."""
    bucket = node = np.zeros(0, np.int64)
    # The last row waits for the next batch, as its bucket may go on there.
    met = False
    for batch in batches:
        if batch.num_rows:
            bucket, node = np.r_[bucket, batch.column("bucket").to_numpy()], np.r_[node, batch.column("node").to_numpy()]
            new = np.r_[True, (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1])]
            bucket, node = bucket[new], node[new]
            same = bucket[1:] == bucket[:-1]
            before = np.r_[met, same]
            found = before[:-1] | same
            yield pa.RecordBatch.from_arrays([pa.array(bucket[:-1][found]), pa.array(node[:-1][found])], names=["bucket", "node"])
            bucket, node, met = bucket[-1:], node[-1:], before[-1]
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(node)], names=["bucket", "node"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the paragraphs that are asked for in ``nodes``."""
    for batch in batches:
        wanted = batch.column("nodes").flatten().to_numpy()
        for values, at, *_ in _sets(batch.column("text")):
            nodes, place = np.unique(set_keys(values, at), return_index=True)
            asked = np.isin(nodes, wanted)
            lists = shingle_lists(values, at).take(pa.array(place[asked]))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[asked]), lists], names=["node", "items"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Paragraphs that occur more than once, word for word or nearly so.

    Reads ``doc_id`` and ``text``.  Returns a row for every such paragraph:
    ``doc_id``, ``first_word`` (counted from 0) and ``n_words``, ``passage`` (name
    of its group), ``copies`` (paragraphs in the group) and ``kept``: true
    for the group's first in order of doc_id and place, false for those to remove.
    Repeats of fewer than twenty words, with gaps of at most eight, don't count, nor do texts
    that are null or without a doc_id.  Documents without repeats have no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    # Names a row also where many rows have the same doc_id.
    docs = docs.withColumn("home", F.xxhash64("doc_id", "text"))
    placed = "doc_id long, home long, first_word long, n_words long, node long, buckets array<long>"
    placed = staged(docs.mapInArrow(_placed, placed), "paragraphs")

    members = placed.select("node", F.explode("buckets").alias("bucket")).repartition("bucket").sortWithinPartitions("bucket", "node")
    shared = shared_buckets(staged(members.mapInArrow(_mixed, "bucket long, node long"), "paragraphs"))
    pairs = staged(candidate_pairs(shared), "paragraphs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # One text for each set, which is told what to list.
    homes = placed.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("home").alias("home"))
    homes = homes.groupBy("home").agg(F.collect_list("node").alias("nodes"))
    texts = docs.select("home", "text").join(homes.hint("shuffle_hash"), "home").select("text", "nodes")
    sets = staged(texts.mapInArrow(_listed, "node long, items array<long>").dropDuplicates(["node"]), "paragraphs")
    near = groups_across(shared, components(confirmed_links(pairs, sets), "paragraphs"), sets, "paragraphs")

    # A group's name is one of its nodes, which has no row of its own.
    near = near.union(near.select("component", "component")).distinct()
    nodes = placed.groupBy("node").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first_word")).alias("first"))
    named = nodes.join(near, "node", "left").where("n > 1 or component is not null")
    named = staged(named.select("node", "n", "first", F.coalesce("component", "node").alias("passage")), "paragraphs")
    groups = named.groupBy("passage").agg(F.sum("n").alias("copies"), F.min("first").alias("first"))
    repeats = placed.drop("home", "buckets").join(named.select("node", "passage").join(groups, "passage"), "node")

    order = Window.partitionBy("doc_id").orderBy("first_word")
    apart = F.coalesce(F.col("first_word") - F.lag(F.col("first_word") + F.col("n_words")).over(order) > SENTENCE_WORDS, F.lit(True))
    runs = repeats.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    long = runs.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "run"))).where(F.col("run_words") >= RUN_WORDS)
    kept = F.struct("doc_id", "first_word") == F.col("first")
    return long.select("doc_id", "first_word", "n_words", "passage", "copies", kept.alias("kept"))

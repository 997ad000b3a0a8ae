"""Ranked lexical search with bit-sliced Bloom signatures.

Documents are indexed in blocks.  A block's signature is a bit matrix with a
column for each document: a term sets some rows of its document's column, and
more rows where it occurs more often.  The rows of a query's terms,
combined, tell which documents may hold each term and how often at most, so
their weighted sums are upper bounds of all scores in the block.  No document that holds a term is
ever missed; some seem to hold terms that they don't.

A search takes the documents of the highest bounds, scores them exactly and so
learns what a document has to reach.  All documents whose bound reaches it are
then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm import tokens
from queuelens.llm.staging import staged

TOP = 10
#: Documents of the highest bounds that set what others have to reach.
PROBES = 4 * TOP
#: Query terms searched for in one pass over the index; more queries take more passes.
PASS_TERMS = 1 << 15
#: Signature: documents a block, bits a key, rows a key sets, and most rows.
BLOCK_DOCS, KEY_BITS, KEY_ROWS, MOST_ROWS = 256, 16, 3, 1 << 21
#: A term has a key for each of these numbers of occurrences that it reaches.
LEVELS = (1, 2, 3, 4, 6)

_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not chr(b).isalnum() for b in range(128)]


def term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of a text column, some rows at a time.

    Yields the first row, the number of terms of each row, and the row,
    hash and count of each different term, by row.
    """
    for first, data, borders in tokens.text_slices(column):
        start, end, row = tokens.word_spans(data, borders, _BETWEEN)
        term = tokens.span_hash(tokens.prefix_hash(data), start, end) if len(start) else np.zeros(0, np.uint64)
        order = np.lexsort((term, row))
        term, row = term[order], row[order]
        new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (row[1:] != row[:-1])]) if len(term) else np.zeros(0, np.int64)
        yield first, np.bincount(row, minlength=len(borders) - 1), row[new], term[new], np.diff(np.r_[new, len(term)])


def _key_rows(terms: np.ndarray, level: int, rows: int) -> np.ndarray:
    """The signature rows of each term's key for a level, one column for each."""
    keys = tokens.mix(terms + np.uint64(level))
    return np.stack([(keys >> np.uint64((64 // KEY_ROWS) * k)) & np.uint64(rows - 1) for k in range(KEY_ROWS)], axis=1).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index blocks: documents with about as many keys each, so that their columns are filled alike."""
    for batch in batches:
        for first, sizes, row, term, count in term_counts(batch.column("text")):
            keys = np.bincount(row, sum((count >= level).astype(int) for level in LEVELS), len(sizes))
            rows = np.minimum(MOST_ROWS, KEY_BITS << np.ceil(np.log2(np.maximum(keys, 1))).astype(np.int64))
            ends = np.searchsorted(row, np.arange(len(sizes) + 1))
            for height in np.unique(rows[sizes > 0]):
                alike = np.flatnonzero((rows == height) & (sizes > 0))
                for at in range(0, len(alike), BLOCK_DOCS):
                    block = alike[at : at + BLOCK_DOCS]
                    bits = np.zeros((height, len(block)), bool)
                    for column, doc in enumerate(block):
                        own = slice(ends[doc], ends[doc + 1])
                        for level in LEVELS:
                            bits[_key_rows(term[own][count[own] >= level], level, height), column] = True
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column("doc_id").take(pa.array(first + block)).to_pylist()], pa.list_(pa.int64())),
                            pa.array([sizes[block]]),
                            pa.array([int(height)]),
                            pa.array([np.packbits(bits, axis=1).tobytes()]),
                        ],
                        names=["doc_ids", "sizes", "height", "bits"],
                    )


def signature_index(docs: DataFrame) -> DataFrame:
    """Signatures of all documents with terms (``doc_id``, ``text``), a row for each block of them."""
    return docs.select("doc_id", "text").mapInArrow(_signatures, "doc_ids array<long>, sizes array<long>, height long, bits binary")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sizes, row, term, _ in term_counts(batch.column("text")):
            ends = np.searchsorted(row, np.arange(len(sizes) + 1))
            terms = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(term.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(first, len(sizes)), terms], names=["item_id", "terms"])


class Queries:
    """The queries of one pass: their different terms, and what each is worth."""

    def __init__(self, rows: list, n_docs: int, n_terms: int):
        self.numbers = [r.query for r in rows]
        self.terms, self.places = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in rows]).view(np.uint64), return_inverse=True)
        self.starts = np.cumsum([0] + [len(r.terms) for r in rows])
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weights = np.zeros(len(self.terms), np.int64)

    def found(self, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms are asked for, and their places among the queries' terms."""
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[place] == term)
        return hit, place[hit]

    def weigh(self, docs: DataFrame) -> None:
        """Set the weights from the number of documents that hold each term."""

        def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(self.terms), np.int64)
            for batch in batches:
                for _, _, row, term, _ in term_counts(batch.column(0)):
                    total += np.bincount(self.found(row, term)[1], minlength=len(total))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "docs"])

        for r in docs.select("text").mapInArrow(holding, "place long, docs long").groupBy("place").agg(F.sum("docs").alias("docs")).collect():
            self.weights[r.place] = np.floor(1000 * np.log((2 * self.n_docs + 2) / (2 * r.docs + 1)))

    def part(self, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences in a document of ``size`` terms make of a term's weight."""
        length = 10 + (90 * size * self.n_docs) // self.n_terms
        return (1_000_000_000 * count) // (1000 * count + 8 * length)

    def bounds(self, height: int, bits: bytes, sizes: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores of a block's documents: a row for each query."""
        matrix = np.frombuffer(bits, np.uint8).reshape(height, -1)
        total, before = np.zeros((len(self.numbers), len(sizes))), 0
        for level, most in zip(LEVELS, [*(n - 1 for n in LEVELS[1:]), sizes]):
            held = np.bitwise_and.reduce(matrix[_key_rows(self.terms, level, height)], axis=1)
            held = np.unpackbits(held, axis=1, count=len(sizes)) * self.weights[:, None].astype(float)
            part = self.part(np.maximum(most, 1), sizes)
            total += np.add.reduceat(held[self.places], self.starts[:-1], axis=0) * np.maximum(part - before, 0)
            before = part
        return total

    def promising(self, index: DataFrame, least: np.ndarray, most: int | None = None) -> DataFrame:
        """Documents (``query``, ``doc_id``, ``bound``) whose bound is above 0 and at least ``least`` for its query.

        With ``most``, each task gives only so many of the highest a query.
        """
        numbers = np.array(self.numbers)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_ids, sizes, height, bits in zip(*(batch.column(k) for k in range(4))):
                    total = self.bounds(height.as_py(), bits.as_py(), sizes.values.to_numpy())
                    chosen = (total > 0) & (total >= least[:, None])
                    if most and total.shape[1] > most:
                        chosen &= total >= np.partition(total, -most, axis=1)[:, [-most]]
                    query, doc = np.nonzero(chosen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[query]), doc_ids.values.take(pa.array(doc)), pa.array(total[query, doc])], names=["query", "doc_id", "bound"]
                    )

        return index.mapInArrow(search, "query long, doc_id long, bound double")

    def scores(self, docs: DataFrame, pairs: DataFrame) -> DataFrame:
        """Exact scores (``query``, ``doc_id``, ``score``) above 0 of the given pairs of query and document."""
        own = {number: self.places[a:b] for number, a, b in zip(self.numbers, self.starts, self.starts[1:])}

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                ids, queries = batch.column("doc_id").to_pylist(), batch.column("queries")
                for first, sizes, row, term, count in term_counts(batch.column("text")):
                    hit, place = self.found(row, term)
                    value = self.weights[place] * self.part(count[hit], sizes[row[hit]])
                    ends = np.searchsorted(row[hit], np.arange(len(sizes) + 1))
                    worth = np.zeros(len(self.terms), np.int64)
                    for doc in range(len(sizes)):
                        here = slice(ends[doc], ends[doc + 1])
                        worth[place[here]] = value[here]
                        out += [(q, ids[first + doc], int(worth[own[q]].sum())) for q in queries[first + doc].as_py()]
                        worth[place[here]] = 0
                query, doc_id, total = zip(*(x for x in out if x[2] > 0)) if any(x[2] for x in out) else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (query, doc_id, total)], names=["query", "doc_id", "score"])

        wanted = staged(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "search")
        return docs.join(wanted, "doc_id").select("doc_id", "text", "queries").mapInArrow(score, "query long, doc_id long, score long")


def _first(rows: DataFrame, order: list, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` best documents (``doc_id``, ``text``) for each query text (``item_id``, ``text``).

    A term is a run of ASCII letters, digits and characters beyond ASCII;
    only A-Z are lower-cased.  Rare terms, frequent use and short documents
    score higher.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; equal scores rank by ``doc_id``.  Documents without any of the
    terms don't rank, so an item can have fewer rows, or none.  Repeated items
    count once; different texts under one id are ranked apart.  Null texts
    have no terms.  Documents without ``doc_id`` count towards the rarity of
    terms but don't rank; repeated ones rank each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = staged(signature_index(docs), "search")
    sums = index.select(F.explode("sizes").alias("size")).agg(F.count("*").alias("docs"), F.sum("size").alias("terms")).first()
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_query_terms, "item_id long, terms array<long>")
    asked = staged(asked.where(F.size("terms") > 0).distinct().withColumn("query", F.monotonically_increasing_id()), "search")
    passes = ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS) if sums.docs else 0
    found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long, rank int")
    for k in range(passes):
        queries = Queries(asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == k).collect(), sums.docs, sums.terms)
        queries.weigh(docs)
        least = np.zeros(len(queries.numbers))
        probes = _first(queries.promising(index, least, PROBES), [F.desc("bound"), "doc_id"], PROBES)
        reached = _first(queries.scores(docs, probes), [F.desc("score")], TOP).where(F.col("rank") == TOP)
        reached = {r.query: r.score for r in reached.collect()}
        least = np.array([reached.get(number, 0) for number in queries.numbers], float)
        ranked = _first(queries.scores(docs, queries.promising(index, least)), [F.desc("score"), "doc_id"], TOP)
        found = found.union(staged(ranked.select("query", "doc_id", "score", "rank"), "search"))
    return found.join(asked, "query").select("item_id", "rank", "doc_id", "score")

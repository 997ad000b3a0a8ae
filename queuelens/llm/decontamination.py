"""Benchmark items inside documents, found by CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) walks along a word
sequence and, at every step, notes the word it stands on and moves on or stays
by a random bit of that word and step.  Two walks over similar sequences soon
fall in step again after an edit, so a small edit distance becomes a small
Hamming distance between their notes.  Keys made of a few sampled notes then
meet, unless each of them hits an edit.

Every item is embedded from several of its words on, every document from each
word on.  Where keys meet, the item-sized window they point to is compared by
exact edit distance.  Short items take shorter walks from each of their words,
as few of their words in a row are free of edits.  Items too short for any walk
are cut into one piece more than they may have edits, so that one is unedited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm import tokens
from queuelens.llm.staging import staged


class Walk(NamedTuple):
    """Walks for items of ``least`` words or more.  A walk covers about half as many words as it has steps."""

    least: int
    steps: int
    #: Notes in a key, and keys for each start.
    sampled: int
    keys: int
    #: An item is embedded from every ``stride``-th word on.
    stride: int


WALKS = [Walk(30, 14, 7, 3, 3), Walk(12, 8, 4, 6, 1)]
#: Words that a key must reach across; fewer are too common.
REACH = 3
#: Edits a leak may have, per hundred words of the item.
PERCENT = 25
#: Items that are searched for in one pass over the documents.
BLOCK = 50_000

NOT_WORD = np.ones(256, bool)
NOT_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

SCHEMA = "array<struct<item_id:long, edits:int, first_word:int, n_words:int>>"


def _words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of runs of letters and digits; case is folded, for Latin-1 letters too."""
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    if len(capital):
        data = data.copy()
        data[capital] += 0x20
    start, end, row = tokens.word_spans(data, borders, NOT_WORD)
    return tokens.span_hash(tokens.prefix_hash(data), start, end), row


def _keys(words: np.ndarray, start: np.ndarray, walk: Walk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sampled keys of the walks from each start, with the last word that each notes."""
    choice = np.random.default_rng(7)
    picked = [{0, *choice.choice(np.arange(1, walk.steps), walk.sampled - 1, replace=False).tolist()} for _ in range(walk.keys)]
    words = np.r_[words, np.zeros(walk.steps, np.uint64)]
    out = [(np.full(len(start), k + 1, np.uint64), start.copy()) for k in range(walk.keys)]
    at = start.copy()
    for step in range(walk.steps):
        word = words[at]
        for (key, last), steps in zip(out, picked):
            if step in steps:
                key *= np.uint64(0x9E3779B97F4A7C15)
                key ^= word
                last[:] = at
        at += ((word >> np.uint64(step + 17)) & np.uint64(1)).astype(at.dtype)
    yield from out


def _fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Edits between the item and the best stretch of the text, with its start and end."""
    n = len(text)
    cost, origin, column = np.zeros(n + 1, np.int64), np.arange(n + 1), np.arange(n + 1)
    for k, word in enumerate(item):
        swap = cost[:-1] + (text != word)
        skip = cost + 1
        best = np.r_[k + 1, np.minimum(swap, skip[1:])]
        came = np.r_[0, np.where(swap <= skip[1:], origin[:-1], origin[1:])]
        # Words of the text that the item lacks: the cheapest earlier column plus its distance.
        source = np.maximum.accumulate(np.where(best - column == np.minimum.accumulate(best - column), column, 0))
        cost, origin = best[source] + column - source, came[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


def _finder(items: list[tuple[int, str]]) -> Column:
    """Column with the leaks of some items in the column ``text``."""

    @F.arrow_udf(SCHEMA)
    def leaks(column: pa.Array) -> pa.Array:
        index = _index(items)
        found: list[list[dict]] = []
        for _, data, borders in tokens.text_slices(column):
            words, row = _words(data, borders)
            found += _leaks(index, words, row, len(borders) - 1)
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32())])))

    return leaks(F.col("text"))


def _index(items: list[tuple[int, str]]) -> tuple[dict[int, tuple[int, np.ndarray]], dict[int | Walk, tuple[np.ndarray, ...]]]:
    """The items' words; and sorted keys with item and start, by the kind of walk or the number of words in a piece."""
    sequences: dict[int, tuple[int, np.ndarray]] = {}
    found = defaultdict(list)
    for place, (item_id, text) in enumerate(items):
        data = np.frombuffer((text or "").encode(), np.uint8)
        words, row = _words(data, np.array([0, len(data)]))
        n = len(words)
        if not n:
            continue
        sequences[place] = item_id, words
        walk = next((w for w in WALKS if n >= w.least), None)
        if walk:
            start = np.arange(0, n, walk.stride)
            for key, last in _keys(words, start, walk):
                inside = (last < n) & (last - start >= REACH - 1)
                found[walk].append((key[inside], np.full(inside.sum(), place), start[inside]))
            continue
        cuts = np.linspace(0, n, n * PERCENT // 100 + 2).astype(np.int64)
        for start, size in zip(cuts[:-1], np.diff(cuts).tolist()):
            key, _ = tokens.windows(words[start : start + size], row[start : start + size], size)
            found[size].append((key, np.array([place]), np.array([start])))
    tables = {}
    for kind, parts in found.items():
        keys, owners, starts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        tables[kind] = keys[order], owners[order], starts[order]
    return sequences, tables


def _leaks(index: tuple, words: np.ndarray, row: np.ndarray, n: int) -> list[list[dict]]:
    sequences, tables = index
    out: list[list[dict]] = [[] for _ in range(n)]
    if not len(words):
        return out
    spots = defaultdict(set)
    for kind, (keys, owners, starts) in tables.items():
        # Keys whose high bits no item has are passed over without a search.
        table = np.zeros(1 << 20, bool)
        table[(keys >> np.uint64(44)).astype(np.int64)] = True
        if isinstance(kind, Walk):
            places = np.arange(len(words))
            own = [(key, places) for key, _ in _keys(words, places, kind)]
        else:
            own = [tokens.windows(words, row, kind)]
        for key, place in own:
            maybe = np.flatnonzero(table[(key >> np.uint64(44)).astype(np.int64)])
            low, high = np.searchsorted(keys, key[maybe], "left"), np.searchsorted(keys, key[maybe], "right")
            for at, a, b in zip(place[maybe[high > low]], low[high > low], high[high > low]):
                for k in range(a, b):
                    spots[int(row[at]), int(owners[k])].add(int(at - starts[k]))
    first = np.searchsorted(row, np.arange(n + 1))
    for (at, owner), begins in sorted(spots.items()):
        item_id, item = sequences[owner]
        room, best = len(item) * PERCENT // 100, None
        done = -1
        for begin in sorted(begins):
            # Windows reach beyond the item's length by the edits allowed; begins within one window share it.
            if begin <= done:
                continue
            done = begin + room
            a, b = max(first[at], begin - room), min(first[at + 1], begin + len(item) + 2 * room)
            if np.isin(item, words[a:b]).sum() < len(item) - room:
                continue  # each word that the window lacks takes an edit
            edits, start, end = _fewest_edits(item, words[a:b])
            if edits <= room and (best is None or edits < best["edits"]):
                best = {"item_id": item_id, "edits": edits, "first_word": int(a - first[at] + start), "n_words": end - start}
        if best:
            out[at].append(best)
    return out


def _finders(benchmark: DataFrame, block: int) -> list[Callable[[], Column]]:
    """For each ``block`` of benchmark items, a function that makes the column of its leaks."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    n = -(-items.count() // block) or 1
    part = lambda k: items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k)
    return [lambda k=k: _finder(sorted((r.item_id, r.text) for r in part(k).collect())) for k in range(n)]


def contaminated(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """The benchmark items that documents contain, a row for each item in each document.

    An item counts as contained if a stretch of the text is at most a quarter
    of the item's words away in edits.  Its best stretch is listed: ``doc_id``,
    ``item_id``, ``edits``, ``first_word`` and ``n_words``, in words of letters
    and digits.  Items without a word, or without an id, are never found; null
    text has no leaks.

    The items are held in memory ``block`` at a time; each block is one more
    search of the same texts.
    """
    finders = _finders(benchmark, block)
    search = lambda finder: docs.select("doc_id", F.explode(finder()).alias("leak")).select("doc_id", "leak.*")
    return search(finders[0]) if len(finders) == 1 else reduce(DataFrame.union, [staged(search(f), "leaks") for f in finders])


def without_leaks(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; see ``contaminated``."""
    finders = _finders(benchmark, block)
    for finder in finders:
        docs = docs.where(F.size(finder()) == 0)
        docs = staged(docs, "leaks") if len(finders) > 1 else docs
    return docs

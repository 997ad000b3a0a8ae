"""Repeated byte strings across documents, by a run-length index over the repetitive part of the corpus.

A string of LENGTH bytes is named by the smallest hash among its GRAM-byte
substrings, its anchor.  Equal strings have equal anchors, so only strings whose anchor
occurs again can repeat; most of a corpus is done with at that point.  Stretches
that are equal as a whole need no search either: all but the first are repeats.

The others meet in groups with the same anchor, where stretches differ by
small edits.  Where a frequent phrase stands in ever new surroundings, its group
would outgrow an index; such a group is split into its single strings, which meet by
their own hashes.  In each group, a Burrows-Wheeler transform is built and cut into
runs.  Inside a run, each suffix matches its neighbour for one byte less than the
suffix that starts a byte earlier, so matches are measured at the runs'
ends only and streamed through the text from there.  Neighbours that match over
LENGTH bytes are places of the same string, and the earliest of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm import tokens
from queuelens.llm.staging import staged

LENGTH, GRAM = 100, 32
SPAN = LENGTH - GRAM + 1
#: Bytes of text in one index.
INDEX_BYTES = 1 << 19
#: Different stretches with one anchor that an index holds; larger groups are split.
INDEX_STRETCHES = INDEX_BYTES // (LENGTH + SPAN)
#: Single strings of a split group that are passed on at once.
STRINGS = 10_000
_PLACE = np.uint64((1 << 28) - 1)


def _anchors(prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of LENGTH bytes, the place of its anchor; and the substrings' hashes."""
    n = len(prefix) - GRAM
    at = np.arange(n)
    grams = tokens.span_hash(prefix, at, at + GRAM)
    packed = (grams & ~_PLACE) | at.astype(np.uint64)
    # Smallest of each SPAN neighbours: the least of a block's tail and the next block's head.
    blocks = -(-n // SPAN) * SPAN
    padded = np.full(blocks, ~np.uint64(0))
    padded[:n] = packed
    padded = padded.reshape(-1, SPAN)
    head = np.minimum.accumulate(padded, axis=1).ravel()
    tail = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - SPAN + 1
    return (np.minimum(tail[:count], head[SPAN - 1 : SPAN - 1 + count]) & _PLACE).astype(np.int64), grams


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text's strings into stretches with one anchor.

    A stretch that stands earlier in the same slice is a repeat (``known``).  It needs
    nobody with its anchor, and takes a key of its own, so that a stretch
    that many documents share isn't sent to one task over and over.
    """
    for batch in batches:
        done = 0
        for _, data, borders in tokens.text_slices(batch.column("text")):
            n = len(borders) - 1
            if len(data) >= LENGTH:
                prefix = tokens.prefix_hash(data, fold_case=False)
                place, grams = _anchors(prefix)
                start = np.arange(len(place))
                row = np.searchsorted(borders, start, "right") - 1
                inside = start + LENGTH <= borders[row + 1]
                start, place, row = start[inside], place[inside], row[inside]
                new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])][: len(start)])
                count = np.diff(np.r_[new, len(start)])
                first, row = start[new], row[new]
                whole = tokens.span_hash(prefix, first, first + count - 1 + LENGTH)
                anchor, at = grams[place[new]], (first - borders[row]) * 128 + count
                doc_id = batch.column("doc_id").to_numpy()[row + done]
                order = np.lexsort((at, doc_id, whole, anchor))
                anchor, whole, doc_id, at = anchor[order], whole[order], doc_id[order], at[order]
                known = np.r_[False, (anchor[1:] == anchor[:-1]) & (whole[1:] == whole[:-1])][: len(at)]
                # Repeated rows of a document bring the same stretch again.
                new = ~known | np.r_[True, (doc_id[1:] != doc_id[:-1]) | (at[1:] != at[:-1])][: len(at)]
                anchor = np.where(known, tokens.mix(whole + tokens.mix(doc_id.astype(np.uint64)) + at.astype(np.uint64)), anchor)
                columns = [pa.array(x[new]) for x in (anchor.view(np.int64), whole.view(np.int64), doc_id, at, known)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "whole", "doc_id", "place", "known"])
            done += n


def suffix_order(text: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes in order; each ends at ``end`` of its place, and equal ones stand in text order."""
    n, at = len(text), np.arange(len(text))
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64) + np.uint64(1)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key << np.uint64(9) | np.where(at + k < end, padded[k : n + k], np.uint64(0))
    depth = 7
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]]).astype(np.uint64)
        if depth >= longest or rank[order[-1]] == n:
            return order
        later = np.minimum(at + depth, n - 1)
        key = rank << np.uint64(32) | np.where(at + depth < end, rank[later], np.uint64(0))
        depth *= 2


def later_places(text: np.ndarray, borders: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether a string of ``length`` bytes from each place on also starts earlier; strings don't cross borders."""
    n, longest = len(text), int(np.diff(borders).max())
    unit = np.searchsorted(borders, np.arange(n), "right") - 1
    end = borders[unit + 1]
    order = suffix_order(text, end, longest)
    # The transform: what stands before each suffix; nothing does at a border.
    before = np.where(order == borders[unit[order]], -1 - unit[order], text[order - 1].astype(np.int64))
    ends = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    match = np.zeros(n, np.int64)
    sampled = np.zeros(n, bool)
    padded = np.r_[text, np.zeros(longest, np.uint8)]
    for part in np.array_split(ends[1:], len(ends) // 20_000 + 1):
        a, b = order[part], order[part - 1]
        same = np.ones((len(part), longest + 1), bool)
        same[:, :longest] = padded[a[:, None] + np.arange(longest)] == padded[b[:, None] + np.arange(longest)]
        same[:, longest] = False
        match[a] = np.minimum(same.argmin(axis=1), np.minimum(end[a] - a, end[b] - b))
    sampled[order[ends]] = True
    last = np.maximum.accumulate(np.where(sampled, np.arange(n), 0))
    match = match[last] - (np.arange(n) - last)
    group = np.flatnonzero(match[order] < length)
    first = np.minimum.reduceat(order, group)
    earliest = np.empty(n, np.int64)
    earliest[order] = np.repeat(first, np.diff(np.r_[group, n]))
    return earliest < np.arange(n)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among stretches of the same anchor; batches come sorted by anchor, doc_id and place."""
    held: list[pa.Table] = []

    def search(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        doc_id, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
        # Repeated rows of a document bring the same stretch again.
        table = table.filter(pa.array(np.r_[True, (doc_id[1:] != doc_id[:-1]) | (place[1:] != place[:-1])]))
        parts = table["bytes"].to_pylist()
        borders = np.r_[0, np.cumsum([len(x) for x in parts])]
        later = later_places(np.frombuffer(b"".join(parts), np.uint8), borders)
        change = np.diff(np.r_[0, later.astype(np.int8), 0])
        unit = np.searchsorted(borders, np.arange(len(later)), "right") - 1
        edge = np.flatnonzero(np.r_[change[:-1] != 0, True] | np.r_[np.diff(np.r_[-1, unit]) != 0, True])
        run = edge[:-1][later[edge[:-1]]]
        size = np.diff(edge)[later[edge[:-1]]]
        place = table["place"].to_numpy()[unit[run]] // 128 + run - borders[unit[run]]
        doc_id = table["doc_id"].to_numpy()[unit[run]]
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(place * 128 + size)], names=["doc_id", "place"])

    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        table = pa.concat_tables(held)
        if table["bytes"].nbytes >= INDEX_BYTES:
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            for part in _pieces(table.slice(0, cut), anchor[:cut]):
                yield search(part)
            rest = table.slice(cut)
            if rest["bytes"].nbytes >= INDEX_BYTES:
                repeats, rest = _equal_stretches(rest)
                yield repeats
            held = [rest]
    if held and (table := pa.concat_tables(held)).num_rows:
        for part in _pieces(table, table["anchor"].to_numpy()):
            yield search(part)


def _equal_stretches(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """Split one anchor's sorted stretches into whole repeats and the first of each kind."""
    doc_id, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
    table = table.filter(pa.array(np.r_[True, (doc_id[1:] != doc_id[:-1]) | (place[1:] != place[:-1])]))
    kind = table["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    first = np.zeros(len(kind), bool)
    first[np.unique(kind, return_index=True)[1]] = True
    repeats = table.select(["doc_id", "place"]).filter(pa.array(~first)).combine_chunks()
    columns = [pa.array(repeats[name].to_numpy()) for name in repeats.column_names]
    return pa.RecordBatch.from_arrays(columns, names=repeats.column_names), table.filter(pa.array(first))


def _pieces(table: pa.Table, anchor: np.ndarray) -> Iterator[pa.Table]:
    """Cut a table between anchors into parts of about INDEX_BYTES, without anchors of a single row."""
    # What stands alone after a split repeats nothing.
    edge = np.r_[True, anchor[1:] != anchor[:-1], True][: len(anchor) + 1]
    shared = ~(edge[:-1] & edge[1:])
    table, anchor = table.filter(pa.array(shared)), anchor[shared]
    step = max(1, INDEX_BYTES // (LENGTH + SPAN))
    first = 0
    while first < len(anchor):
        last = min(first + step, len(anchor))
        last = len(anchor) if last == len(anchor) else max(int(np.searchsorted(anchor, anchor[last])), int(np.searchsorted(anchor, anchor[first], "right")))
        yield table.slice(first, last - first)
        first = last


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of listed stretches; those of crowded anchors string by string, with the string's hash as anchor."""
    for batch in batches:
        for text, doc_id, stretches in zip(*(batch.column(c) for c in ("text", "doc_id", "stretches"))):
            if not stretches.is_valid:
                continue
            raw = text.as_py().encode()
            crowded = stretches.values.field("crowded").to_numpy(zero_copy_only=False)
            anchor = stretches.values.field("anchor").to_numpy()
            place = stretches.values.field("place").to_numpy()
            groups = [(anchor[~crowded], place[~crowded])]
            if crowded.any():
                prefix = tokens.prefix_hash(np.frombuffer(raw, np.uint8), fold_case=False)
                first, count = place[crowded] // 128, place[crowded] % 128
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                for at in np.array_split(start, len(start) // STRINGS + 1):
                    groups.append((tokens.span_hash(prefix, at, at + LENGTH).view(np.int64), at * 128 + 1))
            for anchor, place in groups:
                parts = [raw[p // 128 : p // 128 + p % 128 - 1 + LENGTH] for p in place.tolist()]
                columns = [pa.array(anchor), pa.array(np.full(len(parts), doc_id.as_py(), np.int64)), pa.array(place), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "place", "bytes"])


OUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeats out of each text."""
    import hashlib

    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places"))):
            raw = (text.as_py() or "").encode()
            if places.as_py() is None:
                rows.append((doc_id.as_py(), len(raw), 0, 0, hashlib.sha256(raw).hexdigest()))
                continue
            place = places.values.to_numpy()
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, place // 128, 1)
            np.add.at(depth, place // 128 + place % 128 - 1 + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            spans = int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum())
            rows.append((doc_id.as_py(), len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        names = [x.split()[0] for x in OUT.split(", ")]
        types = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[k]) for k in range(5)], names=names)


def remove_repeats(docs: DataFrame, index_stretches: int = INDEX_STRETCHES) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier is in a document with a smaller ``doc_id``, or before in the same
    text.  Strings are judged on the texts as given, and never cross them.
    Returns one row per input row: ``doc_id``, ``n_bytes`` (of the text in UTF-8;
    null counts as empty), ``n_removed``, ``n_spans`` (stretches removed) and
    ``kept_sha256`` of the rest.  A row without doc_id keeps its text and makes none repeat.
    Rows that repeat a doc_id are one document, and lose the same bytes.
    Anchors with more than ``index_stretches`` different stretches are split, which changes no result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null and text is not null")
    cut = named.mapInArrow(_stretches, "anchor long, whole long, doc_id long, place long, known boolean")
    group = Window.partitionBy("anchor")
    last = F.lag(F.struct("whole", "doc_id", "place")).over(group.orderBy("whole", "doc_id", "place"))
    equal = (last.whole == F.col("whole")) & ~((last.doc_id == F.col("doc_id")) & (last.place == F.col("place")))
    met = cut.repartition("anchor").select(
        "anchor",
        "doc_id",
        "place",
        (F.col("known") | F.coalesce(equal, F.lit(False))).alias("again"),
        (F.min("whole").over(group) != F.max("whole").over(group)).alias("varied"),
    )
    met = staged(met.where("again or varied"), "substrings")
    kinds = met.where("not again").withColumn("crowded", F.count("*").over(group) > index_stretches)
    stretches = kinds.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "place", "crowded")).alias("stretches"))
    # Both joins below keep every document, so that they share one shuffle of the texts.
    texts = docs.join(stretches.hint("shuffle_hash"), "doc_id", "left")
    pieces = texts.mapInArrow(_cut_out, "anchor long, doc_id long, place long, bytes binary")
    varied = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place").mapInArrow(_indexed, "doc_id long, place long")
    places = met.where("again").select("doc_id", "place").union(varied).groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return docs.join(places.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_removed, OUT)

"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

A document's shingles are its distinct runs of five words.  SuperMinHash gives
every shingle a permutation of the signature's slots: the rank at which it
reaches a slot, plus a random fraction, competes for the slot's minimum.  As
the ranks of one shingle are all different, the slots vary less together than
with independent hashes, and ranks above a signature's largest value need not
be looked at.  Documents that agree in all rows of a band are candidates.

Candidates are first compared with the most central member of each bucket,
which joins most groups of near copies at the cost of one comparison a member.
Where a bucket still holds several groups, all pairs across them are tested on
sketches: a few bits for every shingle, which bound from above how much two
sets can share.  Whoever passes is compared in full, so no similar pair of a
bucket is left out, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm import tokens
from queuelens.llm.components import components
from queuelens.llm.staging import staged

SLOTS = 128
BAND_ROWS = 4
PERCENT = 75
#: Sets of up to this many shingles also meet by their first shingles, as few values fill the slots unevenly.
SHORT = 10
#: Bits of a sketch: so many a shingle, within these limits.
SKETCH_BITS, LEAST_BITS, MOST_BITS = 8, 128, 1 << 16
#: Buckets of more members are compared in several parts.
PART_MEMBERS = 8192


def super_minhash(values: np.ndarray, group: np.ndarray, n_groups: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures (one row of ``slots`` per group) of groups of distinct 64-bit values.

    ``slots`` is a power of two: rank k of a value falls in slot
    ``offset + k * step`` with an odd step, which visits every slot once.
    """
    out = np.full((n_groups, slots), slots << 32, np.uint64)
    flat, step = out.ravel(), (values >> np.uint64(32)) | np.uint64(1)
    for rank in range(slots):
        if not len(values):
            break
        k = np.uint64(rank)
        slot = ((values + step * k) & np.uint64(slots - 1)).astype(np.int64)
        salt = np.uint64(rank * 0xD1B54A32D192ED03 & (1 << 64) - 1)
        np.minimum.at(flat, group * slots + slot, (k << np.uint64(32)) | (tokens.mix(values + salt) >> np.uint64(32)))
        still = (out.max(axis=1) >= np.uint64((rank + 1) << 32))[group]
        if not still.all():
            values, group, step = values[still], group[still], step[still]
    return out


def _document_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct shingles and their row within the slice, with the slice's number of rows."""
    for _, data, borders in tokens.text_slices(column):
        yield *tokens.distinct(*tokens.shingles(*tokens.word_hashes(data, borders))), len(borders) - 1


def set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(tokens.mix(values ^ np.uint64(0xA0761D6478BD642F)))]
    return tokens.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def shingle_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def leading_shingles(values: np.ndarray, group: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of short sets, with their groups: two similar sets share one of their smallest shingles.

    Of n shingles at most a quarter can be missing from a set that is 75% similar.
    """
    size = np.diff(first)[group]
    leads = (size <= SHORT) & (np.arange(len(values)) - first[group] <= size * (100 - PERCENT) // 100)
    return tokens.mix(values[leads] ^ np.uint64(0xE7037ED1A0B428DB)), group[leads]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = np.uint64(2) * np.arange(SLOTS, dtype=np.uint64) + np.uint64(3)
    for batch in batches:
        done = 0
        for values, group, n in _document_sets(batch.column("text")):
            first = np.searchsorted(group, np.arange(n + 1))
            bands = (super_minhash(values, group, n) * rows).reshape(n, -1, BAND_ROWS).sum(axis=2, dtype=np.uint64)
            bands = tokens.mix(bands + np.arange(bands.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            leading, owner = leading_shingles(values, group, first)
            owner = np.r_[np.repeat(np.arange(n), bands.shape[1]), owner]
            order = np.argsort(owner, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, n),
                    pa.array(np.diff(first)),
                    pa.array(set_keys(values, first)),
                    shingle_lists(np.r_[bands.ravel(), leading][order], np.searchsorted(owner[order], np.arange(n + 1))),
                ],
                names=["doc_id", "n_shingles", "node", "bands"],
            )
            done += n


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values, group, n in _document_sets(batch.column("text")):
            first = np.searchsorted(group, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(values, first)), shingle_lists(values, first)], names=["node", "items"])


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("left"), batch.column("right")):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            common = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= PERCENT * max(len(a), len(b)) else 0
            keep.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (``bucket``, ``node``) of buckets with several members, with the bucket's ``size``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return staged(members.join(sizes, "bucket"), "near_duplicates")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's members with its most central one.

    ``shared`` comes from ``shared_buckets``.  Central is who meets the most
    others over all buckets; in a group of edited copies that is the text the
    copies come from.
    """
    degree = shared.groupBy("node").agg(F.sum("size").alias("degree"))
    centre = shared.join(degree, "node").groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("top")).select("bucket", F.col("top.node").alias("centre"))
    return (
        shared.join(centre, "bucket")
        .where("node <> centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets (``node``, ``items``) are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("left")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("items").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(confirmed, "a long, b long")


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size and sketch: a bit is 1 where an odd number of shingles falls."""
    for batch in batches:
        items = batch.column("items")
        size = items.value_lengths().to_numpy().astype(np.int64)
        width = 1 << np.ceil(np.log2(np.clip(size * SKETCH_BITS, LEAST_BITS, MOST_BITS))).astype(np.int64)
        first = np.r_[0, np.cumsum(width)]
        place = tokens.mix(items.flatten().to_numpy().view(np.uint64)).view(np.int64) & np.repeat(width - 1, size)
        words = np.zeros(first[-1] // 64, np.uint64)
        np.bitwise_xor.at(words, (np.repeat(first[:-1], size) + place) // 64, np.uint64(1) << (place % 64).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(size), shingle_lists(words, first // 64)], names=["node", "n", "sketch"]
        )


def _whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of a ``place`` together; the rows come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            place = batch.column("place").to_numpy()
            last = int(np.searchsorted(place, place[-1]))
            if held and (last or held[-1].column("place")[-1].as_py() != place[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield pa.Table.from_batches([batch.slice(0, last)])
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _likely_pairs(members: pa.Table, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of members of one place, but of different groups, whose sketches allow a link.

    Members come sorted by place and size, and each is compared with those
    that follow it at the same distance, all places at once.  With ``nearest``
    a member is paired with the likeliest of its followers only.
    """
    place, own, size, part, parts = (members.column(c).to_numpy() for c in ("place", "own", "n", "part", "parts"))
    sketch = members.column("sketch").combine_chunks()
    words, width = sketch.flatten().to_numpy().view(np.uint64), sketch.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(width) - width
    for least in np.unique(width):
        # Similar sets have sketches of the same width or twice that; the wider ones are folded.
        rows = np.flatnonzero((width == least) | (width == 2 * least))
        bits = words[first[rows, None] + np.arange(least)]
        wide = np.flatnonzero(width[rows] > least)
        bits[wide] ^= words[first[rows[wide], None] + least + np.arange(least)]
        best, partner = np.zeros(len(rows)), np.full(len(rows), -1)
        live, step = np.flatnonzero(width[rows] == least), 0
        while len(live):
            step += 1
            live = live[live + step < len(rows)]
            a, b = rows[live], rows[live + step]
            alike = (place[a] == place[b]) & (PERCENT * size[b] <= 100 * size[a])
            live, a, b = live[alike], a[alike], b[alike]
            tested = np.flatnonzero((own[a] != own[b]) & (step % parts[a] == part[a]))
            at, a, b = live[tested], a[tested], b[tested]
            differ = np.bitwise_count(bits[at] ^ bits[at + step]).sum(axis=1, dtype=np.int64)
            common = (size[a] + size[b] - differ) // 2
            union = size[a] + size[b] - common
            near = 100 * common >= PERCENT * union
            if nearest:
                near &= common > best[at] * union
                best[at[near]], partner[at[near]] = common[near] / union[near], b[near]
            elif near.any():
                yield a[near], b[near]
        if nearest:
            yield rows[partner >= 0], partner[partner >= 0]


def pairs_across(shared: DataFrame, grouped: DataFrame, sketches: DataFrame, nearest: bool) -> DataFrame:
    """Pairs (a, b) of a bucket's members in different groups that may be similar enough."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _whole_places(batches):
            node = members.column("node").to_numpy()
            for a, b in _likely_pairs(members, nearest):
                ends = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    # The two members of a small bucket have been compared already.
    placed = shared.where("size > 2").join(grouped, "node", "left").select("bucket", "size", "node", F.coalesce("component", "node").alias("own"))
    mixed = placed.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low <> high").select("bucket")
    parts = F.ceil(F.col("size") / PART_MEMBERS)
    split = placed.join(mixed, "bucket").withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    members = split.join(sketches, "node").select(F.xxhash64("bucket", "part").alias("place"), "part", "parts", "node", "own", "n", "sketch")
    return members.repartition("place").sortWithinPartitions("place", "n").mapInArrow(paired, "a long, b long").distinct()


def groups_across(shared: DataFrame, grouped: DataFrame, sets: DataFrame, job: str) -> DataFrame:
    """Join the groups of ``grouped`` that have similar members in one bucket.

    The first pass compares every member with the likeliest one of another
    group only, which joins nearly all groups that belong together; the second
    one takes all pairs that are left.
    """
    sketches = staged(sets.select("node", "items").mapInArrow(_sketches, "node long, n long, sketch array<long>"), job)
    for nearest in (True, False):
        links = staged(confirmed_links(pairs_across(shared, grouped, sketches, nearest), sets), job)
        if not links.isEmpty():
            grouped = components(grouped.union(links), job)
    return grouped


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 75% similar.

    Reads ``doc_id`` and ``text`` only, so other columns may have any name.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id of its group) and ``kept`` (it is that
    document).  Null or wordless text has an empty set and is its own group;
    a text of fewer than five words has its whole word sequence as its one
    shingle.  Repeated rows are copies of each other.  A row without doc_id
    counts towards its group, and is kept only where nobody in it has one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, node long, bands array<long>"), "near_duplicates"
    )
    # Documents with equal sets are one node of the graph from here on.
    classes = staged(
        signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands")),
        "near_duplicates",
    )
    shared = shared_buckets(classes.select("node", F.explode("bands").alias("bucket")))
    pairs = staged(candidate_pairs(shared), "near_duplicates")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = classes.join(wanted, "node", "left_semi").select("doc_id")
    sets = docs.join(ids.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(_sets, "node long, items array<long>")
    sets = staged(sets.dropDuplicates(["node"]), "near_duplicates")
    grouped = components(confirmed_links(pairs, sets), "near_duplicates")
    grouped = groups_across(shared, grouped, sets, "near_duplicates")
    named = classes.select("node", "doc_id").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )

"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z
lower-cased.  Everything works on slices of the column's UTF-8 buffer, a few
megabytes at a time, so a task's memory doesn't grow with its batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    x = np.atleast_1d(np.asarray(x, np.uint64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _BYTE[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES * 2)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def prefix_hash(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running polynomial hash, from which ``span_hash`` takes any span's hash."""
    power, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * power[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, bytes, row borders within the bytes); null text is empty.
    """
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    n = len(column)
    borders = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    raw = column.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + limit, "right")) - 1)
        yield first, data[borders[first] : borders[last]], borders[first : last + 1] - borders[first]
        first = last


def word_spans(data: np.ndarray, borders: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross row borders.

    ``space`` tells for each byte value whether it separates words.
    """
    filled = np.zeros(len(data) + 2, bool)
    filled[1:-1] = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    start = np.flatnonzero(filled[1:] & (~filled[:-1] | edge))
    end = np.flatnonzero(filled[:-1] & (~filled[1:] | edge))
    return start, end, np.searchsorted(borders, start, "right") - 1


def word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, in text order."""
    start, end, row = word_spans(data, borders)
    return span_hash(prefix_hash(data), start, end), row


def windows(words: np.ndarray, group: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every run of ``size`` words within one group."""
    n = len(words)
    first = np.flatnonzero(group[size - 1 :] == group[: n - size + 1]) if n >= size else np.zeros(0, np.int64)
    step = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total += words[first + k] * step[k]
    return mix(total), first


def shingles(words: np.ndarray, group: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each group, with their group.

    ``group`` ascends.  A group with fewer words gives its whole sequence as one.
    """
    total, at = windows(words, group, size)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(words)])
    first, count = first[count < size], count[count < size]
    if len(first):
        short = mix(count.astype(np.uint64))
        for k in range(size - 1):
            word = words[np.minimum(first + k, len(words) - 1)]
            short = mix(short + np.where(k < count, word, np.uint64(0)))
        total, at = np.r_[total, short], np.r_[at, first]
        order = np.argsort(at, kind="stable")
        total, at = total[order], at[order]
    return total, group[at]


def distinct(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs, sorted by group and value."""
    order = np.lexsort((values, group))
    values, group = values[order], group[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (group[1:] != group[:-1])
    return values[new], group[new]

"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint is a sorted array of the ``SIZE`` smallest distinct hashes of all
runs of five words.  The smallest hashes of two texts together follow from
their fingerprints alone, so fingerprints merge across parts, files or sources
without going back to the text, and tell how much texts have in common and
how many different shingles they hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SPACES = r"[\x20\x09-\x0D]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it's used."""
    return F.transform(F.array(value), use)[0]


def _pairs(left: Column, right: Column, apart: int) -> Column:
    """Hashes of each element of one array with the other's element ``apart`` places on."""
    return F.zip_with(left, F.slice(right, F.lit(apart + 1), F.size(right)), lambda a, b: F.xxhash64(a, b))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; fewer words are one shingle, none are none."""
    five = _bound(_pairs(words, words, 1), lambda two: _pairs(_pairs(two, two, 2), words, 4))
    runs = F.slice(five, F.lit(1), F.greatest(F.size(words) - 4, F.lit(0)))
    return F.when(F.size(words) >= 5, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; null, empty and blank text have an empty one.

    Words end at ASCII white space, and case doesn't matter.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), lambda w: w != "")
    return smallest(_bound(F.transform(words, lambda w: F.xxhash64(w)), _shingles))


def as_text(hashes: Column) -> Column:
    """A fingerprint as comma-joined hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")


def merge(a: Column, b: Column) -> Column:
    """Fingerprint of two texts taken together, up to shingles across their border."""
    return smallest(F.array_union(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, of all their shingles; 1 for two empty ones."""
    both = merge(a, b)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(hashes: Column) -> Column:
    """Estimated number of different shingles, exact below ``SIZE``."""
    largest = (F.try_element_at(hashes, F.lit(SIZE)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(hashes) < SIZE, F.size(hashes).cast("double")).otherwise((SIZE - 1) / largest)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, too; 1 for an empty first text."""
    common = resemblance(a, b) * distinct_shingles(merge(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def merged(prints: DataFrame, by: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint for all rows that share ``by``: columns ``by`` and ``column``.

    A group of any size keeps at most ``SIZE`` hashes a task before the
    shuffle.  Null is a group like any other; groups whose fingerprints are
    all empty or null have an empty one.
    """
    hashes = prints.select(F.col(by).alias("_by"), F.explode(column).alias("_hash")).distinct()
    first = hashes.withColumn("_place", F.row_number().over(Window.partitionBy("_by").orderBy("_hash"))).where(F.col("_place") <= SIZE)
    gathered = first.groupBy("_by").agg(F.sort_array(F.collect_list("_hash")).alias("_hashes"))
    groups = prints.select(F.col(by).alias("_group")).distinct()
    joined = groups.join(gathered, F.col("_group").eqNullSafe(F.col("_by")), "left")
    return joined.select(F.col("_group").alias(by), F.coalesce("_hashes", F.array().cast("array<bigint>")).alias(column))

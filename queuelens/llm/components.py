"""Connected components of a link table, by union-find within batches and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.staging import staged


def _local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by links from every node to its smallest relative in the batch."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = np.array([x for x in parent if root(x) != x], np.int64)
        roots = np.array([root(int(x)) for x in nodes], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["u", "v"])


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """The component of every linked node: columns ``node``, ``component`` (its smallest node).

    ``links`` has two long columns without nulls; direction, repeats and
    self-links don't matter.  Nodes whose only links are to themselves are left
    out.  Each pass points all neighbours of a node at the smallest of them
    (first the larger neighbours, then the smaller), so a component of any
    size shrinks to a star in a few passes, and no node's neighbours are ever
    gathered in one place.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = staged(edges.mapInArrow(_local_groups, "u long, v long").distinct(), job)
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = staged(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(least.select("u", "m")).distinct(), job
        )

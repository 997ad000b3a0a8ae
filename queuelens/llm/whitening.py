"""Embedding whitening: project vectors on their leading components, each with variance 1.

Sums and covariance are computed by Spark, a partial matrix a task; only one
matrix of the vectors' dimension reaches the session, which finds the leading
components (see ``eigen``) and sends them to the tasks that project.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm import eigen
from queuelens.llm.staging import staged

COMPONENTS = 4
#: Vector entries are rounded down to this many steps a unit.
STEPS = 256
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _steps(vector: Column) -> Column:
    """A vector's entries as whole steps; null if any entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension, exact for whole numbers."""
    kind = vectors.schema["x"].dataType.simpleString()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _matrix(batch.column(0), width).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([sums.tolist()], pa.list_(pa.from_numpy_dtype(sums.dtype)))], names=["n", "x"])

    parts = vectors.mapInArrow(partial, f"n long, x {kind}").select("n", F.posexplode("x").alias("place", "value"))
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("value").alias("total")).orderBy("place").collect()
    return rows[0].n if rows else 0, np.array([r.total for r in rows])


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of all vectors, centred before they are multiplied; divisor ``n``."""
    width = len(sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column(0), width) - sums / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], names=["place", "products"])

    def added(table: pa.Table) -> pa.Table:
        total = _matrix(table.column("products").combine_chunks(), width).sum(axis=0)
        return pa.table({"place": table.column("place")[:1], "products": pa.array([total])})

    schema = "place long, products array<double>"
    rows = vectors.mapInArrow(partial, schema).groupBy("place").applyInArrow(added, schema).orderBy("place").collect()
    return np.array([r.products for r in rows]) / n


def whitened(vectors: DataFrame) -> DataFrame:
    """Project every vector on the leading components of all different vectors.

    Reads ``vec_id`` and ``embedding``.  Rows whose vector is null or empty or holds a null,
    NaN or infinite entry are dropped, and so are vectors of another length
    than most have.  Entries are rounded down to steps of 1/256; each
    different vector then counts once towards mean and covariance, however
    often it occurs.  Returns a row for each remaining row and component:
    ``n`` (different vectors), ``deviation`` (squared distance from the mean
    times n squared; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity).  Fewer components
    come back where the vectors don't spread in as many directions, and none
    where all are equal.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), _steps(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("width")).count()
    usual = lengths.agg(F.max(F.struct("count", "width")).alias("most")).first().most
    if usual is None:
        return spark.createDataFrame([], RESULT)
    width = usual.width
    rows = rows.where(F.size("x") == width)
    different = staged(rows.select("x").distinct(), "whitening")
    n, sums = _totals(different, width)
    covariance = _covariance(different, n, sums)
    variances, directions = eigen.leading(covariance, COMPONENTS)
    real = variances > LEAST_SHARE * variances[0]
    variances, directions = variances[real], directions[real]
    if not len(variances):
        return spark.createDataFrame([], RESULT)
    scaled = (directions / np.sqrt(variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column(0), width) - sums / n) @ scaled
            yield pa.RecordBatch.from_arrays([pa.array(list(values), pa.list_(pa.float64()))], names=["x"])

    result = different.mapInArrow(project, "x array<double>")
    identity_error = float(np.abs(_covariance(result, n, _totals(result, len(variances))[1]) - np.eye(len(variances))).max())
    explained = variances / np.trace(covariance)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array(((x - sums / n) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), identity_error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(describe, RESULT)

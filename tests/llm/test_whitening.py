"""Whitened embeddings against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from queuelens.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def symmetric(kind: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(n)
    if kind == "spread":
        rows = rng.normal(size=(3 * n, n)) * np.geomspace(1, 1e-3, n)
        return rows.T @ rows
    return {"equal": np.eye(n) * 2, "ties": np.diag(rng.integers(0, 3, n)).astype(float), "zero": np.zeros((n, n))}[kind]


@pytest.mark.parametrize("kind", ["spread", "equal", "ties", "zero"])
@pytest.mark.parametrize("n", [1, 2, 3, 17, 64])
def test_leading_eigenvectors(kind, n):
    matrix = symmetric(kind, n)
    diagonal, off, q = eigen.tridiagonal(matrix)
    size = np.abs(matrix).max() + 1
    assert np.allclose(q @ (np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)) @ q.T, matrix, rtol=0, atol=1e-13 * n * size)
    values, vectors = eigen.leading(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=0, atol=1e-13 * n * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), rtol=0, atol=1e-12)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, rtol=0, atol=1e-12 * n * size)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(k, v.tolist(), "a", "b") for k, v in enumerate(vectors)]
    rows += [rows[0]] * 3 + [(500 + k, rows[5][1], None, None) for k in range(400)] + [(None, rows[6][1], None, None)]
    dropped = [(900, None), (901, [None] + [1.0] * 5), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame(rows + [(*d, None, None) for d in dropped], SCHEMA).repartition(5)
    got = whitening.whitened(table).toPandas()

    steps = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows) and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9
    for c in range(4):
        mine = got[(got.component == c + 1) & (got.vec_id < 200)].drop_duplicates().set_index("vec_id").loc[range(200)]
        want = (steps - sums / n) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        assert min(np.abs(mine.whitened - want).max(), np.abs(mine.whitened + want).max()) < 1e-9
        assert (mine.deviation == ((n * steps - sums) ** 2).sum(axis=1)).all()
        assert np.allclose(mine.explained, values[-1 - c] / values.sum())


def test_whitening_of_few_or_equal_vectors(spark):
    def components(rows):
        return whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()

    assert components([]) == [] and components([(1, None)]) == []
    assert components([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    two = components([(1, [1.0, 2.0]), (2, [1.0, 3.0])])
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in two] == [(1, 1, 2, 65536, -1.0), (2, 1, 2, 65536, 1.0)]

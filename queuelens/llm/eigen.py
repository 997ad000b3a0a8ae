"""Leading eigenvectors of a small symmetric matrix.

Householder reflections make the matrix tridiagonal, counting sign changes
(Sturm) brackets each wanted eigenvalue, and inverse iteration finds its vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix's size are one cluster, whose vectors are made orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal matrix q with ``matrix = q @ t @ q.T``."""
    a = np.array(matrix, float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(length, v[0])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    reach = np.r_[np.abs(off), 0] + np.r_[0, np.abs(off)]
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = n - np.arange(count)  # eigenvalues at or below the one looked for
    tiny = EPS * max(np.abs(diagonal).max() + reach.max(), np.finfo(float).tiny)
    squares = np.r_[0, off**2]
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= tiny * EPS)):
            return middle
        below = np.zeros(count, int)
        d = np.ones(count)
        for alpha, square in zip(diagonal, squares):
            d = alpha - middle - square / d
            d = np.where(np.abs(d) < tiny * EPS, -tiny * EPS, d)
            below += d < 0
        up = below >= wanted
        high, low = np.where(up, middle, high), np.where(up, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (t - shift) x = b by elimination with row exchanges; a zero pivot becomes ``tiny``."""
    n = len(diagonal)
    d, up, far, x = diagonal - shift, np.r_[off, 0.0], np.zeros(n), b.copy()
    for k in range(n - 1):
        below = off[k]
        if abs(below) > abs(d[k]):
            ratio = d[k] / below
            d[k], up[k], far[k], d[k + 1], up[k + 1] = below, d[k + 1], up[k + 1], up[k] - ratio * d[k + 1], -ratio * up[k + 1]
            x[k], x[k + 1] = x[k + 1], x[k] - ratio * x[k + 1]
        else:
            d[k] = d[k] if abs(d[k]) > tiny else tiny
            ratio = below / d[k]
            d[k + 1] -= ratio * up[k]
            x[k + 1] -= ratio * x[k]
    for k in range(n - 1, -1, -1):
        rest = x[k] - (up[k] * x[k + 1] if k + 1 < n else 0) - (far[k] * x[k + 2] if k + 2 < n else 0)
        x[k] = rest / (d[k] if abs(d[k]) > tiny else tiny)
        if abs(x[k]) > 1e100:
            x /= abs(x[k])
    return x


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues (at most ``count``), falling, and their unit vectors as rows.

    Each vector's largest entry is positive, so reruns agree on signs.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = eigenvalues(diagonal, off, min(count, len(diagonal)))
    size = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0) or 1.0
    start = np.random.default_rng(7)
    vectors = np.zeros((len(values), len(diagonal)))
    for k, value in enumerate(values):
        near = vectors[:k][values[:k] - value <= CLUSTER * size]
        x = start.uniform(0.5, 1.5, len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), EPS * size)
            for _ in range(2):
                x -= near.T @ (near @ x)
            x /= np.linalg.norm(x)
        vectors[k] = x
    vectors = vectors @ q.T
    top = np.abs(vectors).argmax(axis=1)
    return values, vectors * np.sign(vectors[np.arange(len(values)), top])[:, None]

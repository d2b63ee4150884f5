"""Exact products of integer matrices by Strassen's method."""

from __future__ import annotations

import numpy as np

LEAF = 32  # a matrix with a side this short is multiplied directly
EXACT = 2.0**53  # integers below it are exact as doubles


def _largest(x: np.ndarray) -> float:
    return max(float(x.max()), -float(x.min()))


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The plain product; in doubles, which are faster, where no sum can lose a digit."""
    if not (a.size and b.size):
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    if _largest(a) * _largest(b) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _padded(x: np.ndarray, rows: int, columns: int) -> np.ndarray:
    if x.shape == (rows, columns):
        return x
    out = np.zeros((rows, columns), np.int64)
    out[: x.shape[0], : x.shape[1]] = x
    return out


def product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` for int64 matrices, with seven products of quarters instead of eight.

    Zeros fill up odd sides, and the shorter of two inner sides. Sums and differences of
    quarters may pass 64 bits; they wrap around, and so the result is exact whenever it
    fits itself.
    """
    inner = max(a.shape[1], b.shape[0])
    m, n = a.shape[0], b.shape[1]
    a, b = _padded(a, m, inner), _padded(b, inner, n)
    if min(m, inner, n) <= leaf:
        return _direct(a, b)
    r, k, c = (-(-side // 2) for side in (m, inner, n))
    a, b = _padded(a, 2 * r, 2 * k), _padded(b, 2 * k, 2 * c)
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    p1 = product(a11 + a22, b11 + b22, leaf)
    p2 = product(a21 + a22, b11, leaf)
    p3 = product(a11, b12 - b22, leaf)
    p4 = product(a22, b21 - b11, leaf)
    p5 = product(a11 + a12, b22, leaf)
    p6 = product(a21 - a11, b11 + b12, leaf)
    p7 = product(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = p1 + p4 - p5 + p7
    out[:r, c:] = p3 + p5
    out[r:, :c] = p2 + p4
    out[r:, c:] = p1 - p2 + p3 + p6
    return out[:m, :n]

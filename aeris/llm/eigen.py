"""Leading eigenvectors of a symmetric matrix: tridiagonalise, bisect for eigenvalues, iterate inversely for vectors."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
ITERATIONS = 6
CLUSTER = 1e-3
"""Eigenvalues closer than this share of the matrix's norm form a cluster, whose vectors are kept orthogonal."""


def tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections that lead there."""
    a, mirrors = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        if mirror[1:].any():
            mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
            mirror /= np.linalg.norm(mirror)
            rest = a[k + 1 :, k:]
            rest -= 2 * np.outer(mirror, mirror @ rest)
            rest = a[k:, k + 1 :]
            rest -= 2 * np.outer(rest @ mirror, mirror)
        else:
            mirror[:] = 0
        mirrors.append(mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def counts_below(diagonal: np.ndarray, squares: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues lie below each point of `at`: the negative pivots of the shifted matrix (Sturm's count)."""
    pivot, found = np.ones(len(at)), np.zeros(len(at), np.int64)
    for d, square in zip(diagonal, [0.0, *squares], strict=True):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, in falling order, by bisection."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    norm = max(abs(low[0]), abs(high[0]))
    low, high = low - 4 * EPS * norm, high + 4 * EPS * norm
    wanted = len(diagonal) - 1 - np.arange(count)  # how many eigenvalues are smaller
    while (high - low > 2 * EPS * np.maximum(np.abs(low), np.abs(high)) + EPS * EPS * norm).any():
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = counts_below(diagonal, off**2, middle, EPS * EPS * norm) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of (T - shift) x = right for each shift and its column of `right`, with row exchanges."""
    n, zero = len(diagonal), np.zeros(len(shifts))
    rows = []  # per step: the pivot, the next two coefficients, the right side
    here = (diagonal[0] - shifts, np.full(len(shifts), off[0]) if n > 1 else zero, zero, right[0])
    for i in range(1, n):
        below = (np.full(len(shifts), off[i - 1]), diagonal[i] - shifts, np.full(len(shifts), off[i]) if i < n - 1 else zero, right[i])
        swap = np.abs(below[0]) > np.abs(here[0])
        top = [np.where(swap, b, h) for b, h in zip(below, here, strict=True)]
        low = [np.where(swap, h, b) for b, h in zip(below, here, strict=True)]
        top[0] = np.where(np.abs(top[0]) < least, least, top[0])
        factor = low[0] / top[0]
        here = (low[1] - factor * top[1], low[2] - factor * top[2], zero, low[3] - factor * top[3])
        rows.append(top)
    rows.append([np.where(np.abs(here[0]) < least, least, here[0]), *here[1:]])
    found, after, later = np.empty((n, len(shifts))), zero, zero
    for i in range(n - 1, -1, -1):
        pivot, next_, second, side = rows[i]
        after, later = (side - next_ * after - second * later) / pivot, after
        found[i] = after
    return found


def leading_eigen(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, in falling order, and their unit vectors as columns."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off, mirrors = tridiagonalize(matrix / scale)
    values = leading_values(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    vectors = np.random.default_rng(0).standard_normal((len(diagonal), count))
    shifts = values - np.arange(count) * 2 * EPS * norm  # equal eigenvalues need different shifts
    starts = np.maximum.accumulate(np.where(np.diff(values, prepend=np.inf) < -CLUSTER * norm, np.arange(count), 0))
    for _ in range(ITERATIONS):
        vectors = solve_shifted(diagonal, off, shifts, vectors / np.abs(vectors).max(axis=0), EPS * norm)
        vectors /= np.abs(vectors).max(axis=0)
        for k, first in enumerate(starts):
            for _twice in range(2):
                vectors[:, k] -= vectors[:, first:k] @ (vectors[:, first:k].T @ vectors[:, k])
            vectors[:, k] /= np.linalg.norm(vectors[:, k])
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values * scale, vectors

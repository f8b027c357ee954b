"""The leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, Sturm counts bisect for the largest eigenvalues, and
inverse iteration finds their vectors. Vectors of close eigenvalues are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal, the entries beside it, and the unit vectors of the reflections, in order."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        mirrors.append(mirror)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1 :, k] -= 2 * mirror * (mirror @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each number of ``at`` (Sturm's count)."""
    least = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) * _EPS**2 + np.finfo(float).tiny
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - at - b * b / pivot
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, number: int) -> np.ndarray:
    """The ``number`` largest eigenvalues, falling, bisected until no double lies between the bounds."""
    reach = np.abs(np.concatenate((beside, [0]))) + np.abs(np.concatenate(([0], beside)))
    low = np.full(number, (diagonal - reach).min())
    high = np.full(number, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(number)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a symmetric tridiagonal system; pivots below ``least`` count as that, so there is one."""
    rows = []  # pivot, the two entries right of it, and the right-hand side
    pivot, after, value = float(diagonal[0]), float(beside[0]) if len(beside) else 0.0, float(right[0])
    for i, below in enumerate(beside.tolist()):
        following = float(diagonal[i + 1]), float(beside[i + 1]) if i + 1 < len(beside) else 0.0, float(right[i + 1])
        if abs(below) > abs(pivot):
            factor = pivot / below
            rows.append((below, following[0], following[1], following[2]))
            pivot, after, value = after - factor * following[0], -factor * following[1], value - factor * following[2]
        else:
            pivot = pivot if abs(pivot) > least else least
            factor = below / pivot
            rows.append((pivot, after, 0.0, value))
            pivot, after, value = following[0] - factor * after, following[1], following[2] - factor * value
    rows.append((pivot if abs(pivot) > least else least, 0.0, 0.0, value))
    found = [0.0, 0.0]
    for pivot, after, second, value in reversed(rows):
        found.append((value - after * found[-1] - second * found[-2]) / pivot)
    return np.array(found[:1:-1])


def leading_eigenvectors(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues of ``matrix``, falling, and unit eigenvectors as columns.

    The entry of each vector that is largest in size is positive.
    """
    diagonal, beside, mirrors = tridiagonal(matrix)
    size = len(diagonal)
    values = largest_eigenvalues(diagonal, beside, min(number, size))
    scale = max(np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0), np.finfo(float).tiny)
    vectors = np.random.default_rng(1).standard_normal((size, len(values)))
    for i, value in enumerate(values):
        near = vectors[:, [j for j in range(i) if values[j] - value < 1e-3 * scale]]
        for _ in range(4):
            found = _solved(diagonal - value, beside, vectors[:, i], _EPS * scale)
            found /= np.linalg.norm(found)
            for _ in range(2):
                found -= near @ (near.T @ found)
            vectors[:, i] = found / np.linalg.norm(found)
    for k, mirror in reversed(list(enumerate(mirrors))):
        vectors[k + 1 :] -= 2 * np.outer(mirror, mirror @ vectors[k + 1 :])
    largest = np.abs(vectors).argmax(0)
    return values, vectors * np.where(vectors[largest, range(len(values))] < 0, -1, 1)

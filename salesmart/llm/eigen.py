"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. Sturm counts say how many
eigenvalues lie below a number, so bisection finds each of the leading ones by itself.
Inverse iteration gives their vectors; where eigenvalues lie close together, each vector
is kept at right angles to those before it.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest one belong to a cluster.
CLOSE = 1e-3
SOLVES = 4


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal, and the unit vectors of the reflections."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.sqrt(mirror @ mirror), mirror[0])
        if length := np.sqrt(mirror @ mirror):
            mirror /= length
            rest = a[k + 1 :, k + 1 :]
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
            a[k + 1 :, k] -= 2 * (mirror @ a[k + 1 :, k]) * mirror
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each number: the negative pivots of the shifted matrix."""
    least = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0) + np.finfo(float).tiny)
    pivots, below = np.inf, np.zeros(len(numbers), int)
    for d, e in zip(diagonal, np.concatenate([[0], off])):
        pivots = d - numbers - e * e / pivots
        pivots = np.where(np.abs(pivots) < least, -least, pivots)
        below += pivots < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The largest eigenvalues in falling order, by halving intervals until they hold no other number."""
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    place = len(diagonal) - 1 - np.arange(min(most, len(diagonal)))
    low = np.full(len(place), (diagonal - reach).min() - EPS)
    high = np.full(len(place), (diagonal + reach).max() + EPS)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve the tridiagonal system by elimination with row exchanges; pivots are at least ``least``."""
    d, e, x = diagonal.tolist(), off.tolist(), right.tolist()
    u, far = [*e, 0.0], [0.0] * len(d)
    for i in range(len(e)):
        below = e[i]
        if abs(below) > abs(d[i]):
            d[i], below = below, d[i]
            u[i], d[i + 1] = d[i + 1], u[i]
            far[i], u[i + 1] = u[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        elif abs(d[i]) < least:
            d[i] = least
        factor = below / d[i]
        d[i + 1] -= factor * u[i]
        u[i + 1] -= factor * far[i]
        x[i + 1] -= factor * x[i]
    if abs(d[-1]) < least:
        d[-1] = least
    for i in reversed(range(len(d))):
        x[i] -= u[i] * x[i + 1] if i + 1 < len(d) else 0.0
        x[i] = (x[i] - (far[i] * x[i + 2] if i + 2 < len(d) else 0.0)) / d[i]
    return np.array(x)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues in falling order, and their unit eigenvectors as rows."""
    scale = np.abs(matrix).max() or 1.0
    diagonal, off, mirrors = tridiagonalise(matrix / scale)
    values = leading_values(diagonal, off, most)
    size = np.abs(diagonal).max() + np.abs(off).max(initial=0) or 1.0
    rng = np.random.default_rng(5)
    vectors, cluster = np.zeros((len(values), len(diagonal))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * size:
            cluster = k
        vector = rng.normal(size=len(diagonal))
        for _ in range(SOLVES):
            vector = solve(diagonal - value, off, vector / np.sqrt(vector @ vector), EPS * size)
            vector /= np.abs(vector).max()
            for _ in range(2):  # once more, as the first pass leaves a rounding error
                vector -= vectors[cluster:k].T @ (vectors[cluster:k] @ vector)
        vectors[k] = vector / np.sqrt(vector @ vector)
    for k in reversed(range(len(mirrors))):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirrors[k], mirrors[k])
    return values * scale, vectors

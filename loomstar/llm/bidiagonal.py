"""Singular values and vectors of a small square matrix by way of a bidiagonal one.

Householder reflections leave a diagonal and the one above it. The qd algorithm with
differences and shifts (dqds) takes the singular values from these without ever
subtracting two large numbers, so small ones keep their digits. A twisted
factorisation then gives the vector of each value directly.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v x) has only its first entry left (zeros if x already has)."""
    v = x.astype(np.float64)
    v[0] += np.copysign(np.sqrt(x @ x), x[0])
    size = np.sqrt(v @ v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of the bidiagonal form of a square matrix."""
    a, n = matrix.astype(np.float64), len(matrix)
    right = np.eye(n)
    for k in range(n - 1):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _pass(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """One dqds step: the new arrays, the last difference, and whether only that one is negative at most."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return new_q, new_e, d, False
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return new_q, new_e, d, True


def _shift(q: np.ndarray, e: np.ndarray) -> float:
    """The smaller eigenvalue of the last two rows, at or just above the smallest of all."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    half = (a - b) / 2
    return max(0.0, b - c / (half + np.copysign(np.sqrt(half * half + c), half))) if c else min(a, b)


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All singular values of a bidiagonal matrix, the largest first."""
    q, e = diagonal.astype(np.float64) ** 2, above.astype(np.float64) ** 2
    most = max(q.max(initial=0.0), e.max(initial=0.0))
    if not most:
        return np.zeros(len(q))
    q = np.maximum(q / most, EPS**4)  # no division by zero
    found, open_parts = [], [(q, e / most, 0.0)]
    while open_parts:
        q, e, moved = open_parts.pop()
        if len(q) == 1:
            found.append(q[0] + moved)
            continue
        negligible = np.flatnonzero(e <= EPS**2 * (np.minimum(q[1:], q[:-1]) + moved))
        if len(negligible):
            cut = int(negligible[-1]) + 1
            open_parts += [(q[:cut], e[: cut - 1], moved), (q[cut:], e[cut:], moved)]
            continue
        shift = _shift(q, e)
        while True:
            new_q, new_e, last, nearly = _pass(q, e, shift)
            if nearly and last >= 0:
                break
            closer = shift + last if nearly else shift / 4
            shift = closer if 0 < closer < shift and shift > EPS * q[-1] else 0.0
        new_q[-1] = max(new_q[-1], EPS**4)
        open_parts.append((new_q, new_e, moved + shift))
    return np.sqrt(np.sort(np.array(found))[::-1] * most)


def _twisted(diagonal: np.ndarray, beside: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of a tridiagonal matrix less ``value``, from the top and from the bottom, and what is left at each twist."""
    n, tiny = len(diagonal), EPS * EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0))
    down, up, above, below = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    shifted = diagonal - value
    for i in range(n - 1):
        pivot = shifted[i] - above[i]
        down[i] = beside[i] / (pivot if abs(pivot) > tiny else tiny)
        above[i + 1] = down[i] * beside[i]
    for i in range(n - 1, 0, -1):
        pivot = shifted[i] - below[i]
        up[i] = beside[i - 1] / (pivot if abs(pivot) > tiny else tiny)
        below[i - 1] = up[i] * beside[i - 1]
    return down, up, np.abs(shifted - above - below)


def leading_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) of a bidiagonal matrix for its largest singular ``values``.

    Where values are so close that their vectors coincide, another twist gives the next one.
    """
    tri = diagonal**2
    tri[1:] += above**2
    beside = diagonal[:-1] * above
    found = np.zeros((len(tri), 0))
    for value in values:
        down, up, left = _twisted(tri, beside, value * value)
        best, best_size = None, 0.0
        for twist in np.argsort(left, kind="stable"):
            z = np.zeros(len(tri))
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist + 1, len(z)):
                z[i] = -up[i] * z[i - 1]
            z /= np.sqrt(z @ z)
            z -= found @ (found.T @ z)
            size = np.sqrt(z @ z)
            if size > best_size:
                best, best_size = z / size, size
            if size > 0.5:
                break
        best -= found @ (found.T @ best)
        found = np.column_stack([found, best / np.sqrt(best @ best)])
    return found

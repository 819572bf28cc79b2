"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The signs in an LDLᵀ factorisation of ``a - s * I`` tell how many eigenvalues of ``a`` lie below ``s``
(Sylvester's law of inertia). Bisection with these counts isolates each wanted eigenvalue, Rayleigh
quotient iteration then converges cubically, and two more counts certify that it has the right number.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17**0.5) / 8
_EPS = float(np.finfo(float).eps)


def below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are smaller than ``shift``.

    Factorises with symmetric pivoting: by single entries or, where the diagonal is too small, by
    two-by-two blocks. Such a block has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    negative = 0
    while len(a):
        beside = np.abs(a[0])
        corner, beside[0] = beside[0], 0.0
        far = int(beside.argmax())
        size = 1
        if corner < _PIVOT * beside[far]:
            around = np.abs(a[far])
            diagonal, around[far] = around[far], 0.0
            if corner * around.max() < _PIVOT * beside[far] ** 2:
                size = 1 if diagonal >= _PIVOT * around.max() else 2
                # The chosen entry, or the second of the block, moves to the front.
                swap = [size - 1, far]
                a[swap] = a[swap[::-1]]
                a[:, swap] = a[:, swap[::-1]]
        negative += 1 if size == 2 or a[0, 0] < 0 else 0
        if beside[far]:
            side = a[size:, :size]
            a[size:, size:] -= side @ np.linalg.solve(a[:size, :size], side.T)
        a = a[size:, size:]
    return negative


def _isolated(matrix: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """Bounds around the ``number``-th smallest eigenvalue (from 0) that hold no other one, or are closer
    than ``width`` if it has neighbours as close as that.

    No other one lies within their distance outside them either, so their middle is clearly nearest to the
    wanted one.
    """
    under, upto = below(matrix, low), below(matrix, high)
    while high - low > width and (
        upto - under > 1 or below(matrix, 2 * high - low) - below(matrix, 2 * low - high) > 1
    ):
        middle = (low + high) / 2
        count = below(matrix, middle)
        if count > number:
            high, upto = middle, count
        else:
            low, under = middle, count
    return low, high


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue and its unit vector, from between the bounds and at right angles to ``found``."""

    def clean(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        return vector / np.linalg.norm(vector)

    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        # A shift that hits the eigenvalue makes the matrix singular; a hair beside it works as well.
        hair = _EPS * max(abs(low), abs(high))
        for beside in (0.0, hair, 8 * hair):
            try:
                image = np.linalg.solve(matrix - (shift + beside) * np.eye(len(matrix)), vector)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(image).all():
                return clean(image)
        return vector

    vector = clean(np.random.default_rng(5).standard_normal(len(matrix)))
    shift = (low + high) / 2
    for _ in range(3):
        vector = solved(shift, vector)
    for _ in range(12):
        value = float(vector @ matrix @ vector)
        # While the quotient is still outside the bounds, their middle pulls the vector in.
        following = solved(value if low <= value <= high else shift, vector)
        change = min(np.linalg.norm(following - vector), np.linalg.norm(following + vector))
        vector = following
        if change < 8 * _EPS * len(matrix) ** 0.5:
            break
    return float(vector @ matrix @ vector), vector


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues above 0, falling, and their unit eigenvectors as rows.

    Values that rounding can't tell from 0 are left out. Equal eigenvalues get vectors at right angles.
    """
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    tolerance = 16 * size * _EPS * reach
    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(size - 1, max(-1, size - 1 - k), -1):
        if reach == 0 or below(matrix, tolerance) > number:
            break
        low, high = _isolated(matrix, number, 0.0, reach * (1 + _EPS * size), tolerance)
        value, vector = _refined(matrix, low, high, vectors)
        if not below(matrix, value - tolerance) <= number < below(matrix, value + tolerance):
            raise ArithmeticError(f"eigenvalue {value} is not number {number + 1} of {size}")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors

"""Leading eigenpairs of a symmetric matrix, each with a proof of its number.

The signs of D in an LDLᵀ factorisation of A - sI say how many eigenvalues of A lie
above s. Halving the range by these counts isolates an eigenvalue, Rayleigh quotient
iteration finds it from there, and two more counts show which one it is.
"""

from __future__ import annotations

import numpy as np

#: Where a single pivot grows the remaining entries no more than a pair does.
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``.

    Pivots are the largest entries, one on the diagonal or a pair off it, which keeps
    the factorisation stable wherever the shift lies.
    """
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        size = np.abs(rest)
        single = int(size.diagonal().argmax())
        np.fill_diagonal(size, size.diagonal() * PIVOT_RATIO ** -1)
        pair = np.unravel_index(size.argmax(), size.shape)
        pivots = [single] if pair[0] == pair[1] else list(pair)
        block = rest[np.ix_(pivots, pivots)]
        if not block.any():
            break   # everything left is zero: eigenvalues equal to the shift
        # A pair has a small diagonal, hence one positive and one negative eigenvalue.
        count += 1 if len(pivots) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        column = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - column @ np.linalg.solve(block, column.T)
        rest = (rest + rest.T) / 2
    return count


def _iterate(matrix: np.ndarray, shift: float, earlier: np.ndarray, tolerance: float
             ) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvector nearest to ``shift``."""
    # A start of its own for each eigenvalue: equal ones need different vectors.
    vector = np.random.default_rng(earlier.shape[1]).normal(size=len(matrix))
    quotient = shift
    for step in range(60):
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - earlier @ (earlier.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= tolerance / 4:
            break
        # The first steps keep the shift, to lean towards the isolated eigenvalue.
        at = shift if step < 3 else quotient
        try:
            vector = np.linalg.solve(matrix - at * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:   # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (at + tolerance) * np.eye(len(matrix)), vector)
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Equal eigenvalues get vectors at right angles. A matrix with fewer rows has fewer.
    """
    count = min(count, len(matrix))
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    tolerance = 8 * np.finfo(float).eps * len(matrix) * norm
    values, vectors = np.empty(count), np.zeros((len(matrix), count))
    for k in range(count):
        if norm == 0:
            values[k], vectors[k, k] = 0.0, 1.0
            continue
        low, high = -norm - tolerance, norm + tolerance
        below, beyond = len(matrix), 0
        while True:
            middle = (low + high) / 2
            found = above(matrix, middle)
            if found > k:
                low, below = middle, found
            else:
                high, beyond = middle, found
            narrow = high - low <= tolerance
            if not narrow and (below, beyond) != (k + 1, k):
                continue
            value, vector = _iterate(matrix, (low + high) / 2, vectors[:, :k], tolerance)
            inside = low - tolerance <= value <= high + tolerance
            if inside and above(matrix, value + tolerance) <= k < above(matrix, value - tolerance):
                values[k], vectors[:, k] = value, vector
                break
            if narrow:
                raise ArithmeticError(f"eigenvalue {k + 1} near {value} can't be certified")
    return values, vectors

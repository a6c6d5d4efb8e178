"""Leading eigenpairs of a symmetric matrix by slicing its spectrum."""

from __future__ import annotations

import numpy as np


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``.

    By Sylvester's law of inertia these are the positive pivots of the LDL' factors of the shifted
    matrix. Pivots are single entries or pairs, whichever keeps the factors small; a pair has one
    eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.diag(rest)
        single = int(np.abs(diagonal).argmax())
        others = np.abs(rest - np.diag(diagonal))
        pair = np.unravel_index(int(others.argmax()), others.shape)
        if abs(diagonal[single]) >= 0.64 * others[pair]:
            if diagonal[single] == 0:
                break
            pivot = [single]
            above += int(diagonal[single] > 0)
        else:
            pivot = list(pair)
            above += 1
        kept = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
        rest = (rest + rest.T) / 2
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each eigenvalue is isolated by bisection with :func:`eigenvalues_above`. Rayleigh quotient iteration
    then finds the pair, and two more counts certify its number. Where it ran to a neighbour, the
    interval is halved again. Equal eigenvalues get vectors at right angles.
    """
    size = len(matrix)
    radius = np.abs(matrix).sum(axis=1).max() if size else 0.0
    tolerance = 8 * size * np.finfo(float).eps * radius
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for number in range(1, min(most, size) + 1):
        low, high = -radius - tolerance, min([radius + tolerance, *(values[-1:] + 2 * tolerance)])
        counts = size, eigenvalues_above(matrix, high)
        while True:
            narrow = high - low <= 2 * tolerance
            if narrow or counts == (number, number - 1):
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors)
                if narrow or eigenvalues_above(matrix, value + tolerance) < number <= eigenvalues_above(matrix, value - tolerance):
                    break
            middle = (low + high) / 2
            found = eigenvalues_above(matrix, middle)
            low, high, counts = (middle, high, (found, counts[1])) if found >= number else (low, middle, (counts[0], found))
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` at right angles to the vectors found before."""
    size, radius = len(matrix), np.abs(matrix).sum(axis=1).max()
    rounding = np.finfo(float).eps * radius
    # Moving the eigenvalues found before far away keeps their vectors out of the solutions.
    rest = matrix - (found * (3 * radius)) @ found.T
    vector = np.random.default_rng(found.shape[1]).normal(size=size)
    for step in range(14):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if step == 13 or np.linalg.norm(matrix @ vector - value * vector) <= 2 * rounding:
            return value, vector
        vector = _solved(rest, shift if step < 2 else value, rounding, vector)


def _solved(matrix: np.ndarray, shift: float, rounding: float, vector: np.ndarray) -> np.ndarray:
    """Solve with the shifted matrix; a shift that hits an eigenvalue exactly is moved by a rounding error."""
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _solved(matrix, shift + rounding, 2 * rounding, vector)

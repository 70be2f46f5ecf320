"""Compute a covariance matrix's leading eigenpairs by spectrum slicing (Parlett, *The Symmetric Eigenvalue Problem*).

By Sylvester's law of inertia, ``V - shift * I = L D L'`` has as many positive pivots in D as V has eigenvalues above
the shift. Bisection on that count isolates the k-th eigenvalue, Rayleigh quotient iteration then converges to it
cubically, and two more counts verify that the result is the k-th. V is first reduced to tridiagonal form, where the
factorisation is stable without pivoting and takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_EPSILON = float(np.finfo(float).eps)

# Each iteration also bisects the interval, so double precision is reached well before this limit.
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Eigenpair:
    """The k-th eigenpair: fewer than k eigenvalues exceed ``value + radius``, at least k exceed ``value - radius``."""

    value: float
    vector: np.ndarray
    radius: float
    steps: int


class SymmetricEigensolver:
    """Eigensolver for a finite symmetric matrix, which is scaled to eigenvalues in [-1, 1] and tridiagonalized."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._scale = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
        reduced, self._basis = _tridiagonalize(matrix / self._scale)
        self._diagonal = reduced.diagonal().copy()
        self._coupling = reduced.diagonal(1).copy()
        self._tolerance = 16 * _EPSILON * math.sqrt(len(matrix))

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues greater than ``shift``."""
        return self._positive_pivots(shift / self._scale)

    def descending(self) -> Iterator[Eigenpair]:
        """Yield eigenpairs, largest first. Vectors are orthonormal even for ties; their largest entry is positive."""
        rng = np.random.default_rng(0)
        eigenvectors = np.zeros_like(self._basis)
        for i in range(len(eigenvectors)):
            value, vector, radius, steps = self._converge(eigenvectors[:i], rng)
            eigenvectors[i] = vector
            vector = self._basis @ vector
            vector *= np.sign(vector[np.abs(vector).argmax()])
            yield Eigenpair(value * self._scale, vector, radius * self._scale, steps)

    def _positive_pivots(self, shift: float) -> int:
        """Count positive pivots. Zero is treated as slightly negative, to exclude an eigenvalue equal to the shift."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(
            self._diagonal.tolist(), [0.0, *self._coupling.tolist()], strict=False
        ):
            pivot = (diag - shift - off_diag * off_diag / pivot) or -(_EPSILON**2)
            count += pivot > 0
        return count

    def _halved(self, k: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high)
            if self._positive_pivots(midpoint) >= k
            else (low, midpoint)
        )

    def _isolate(self, k: int) -> tuple[float, float]:
        """Return an interval that contains only the k-th eigenvalue and any equal to it within double precision."""
        low, high = -2.0, 2.0
        while (
            high - low > _EPSILON
            and self._positive_pivots(low) - self._positive_pivots(high) > 1
        ):
            low, high = self._halved(k, low, high)
        return low, high

    def _converge(
        self, prev_vectors: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray, float, int]:
        """Find the next eigenpair by Rayleigh quotient iteration, using the midpoint if a quotient is out of bounds."""
        k = len(prev_vectors) + 1
        vector = rng.standard_normal(len(self._diagonal))
        low, high = self._isolate(k)
        shift, was_close = (low + high) / 2, False
        for step in range(1, _MAX_ITERATIONS):
            # Offset the shift: too close to a repeated eigenvalue, rounding error would dominate the solution.
            vector = self._solve(shift + self._tolerance / 4, vector)
            for _ in range(2):
                vector -= prev_vectors.T @ (prev_vectors @ vector)
                vector /= np.linalg.norm(vector)
            product = self._times(vector)
            quotient = float(vector @ product)
            # Errors from previous eigenvectors accumulate in a tight cluster, so relax the tolerance gradually.
            radius = self._tolerance * 2 ** (step / 8)
            is_close = np.linalg.norm(product - quotient * vector) <= radius
            if was_close and is_close and self._is_numbered(k, quotient, radius):
                return quotient, vector, radius, step
            low, high = self._halved(k, low, high)
            shift = quotient if low <= quotient <= high else (low + high) / 2
            was_close = is_close
        raise ArithmeticError(f"Eigenvector number {k} didn't converge")

    def _is_numbered(self, k: int, value: float, radius: float) -> bool:
        return (
            self._positive_pivots(value + radius)
            < k
            <= self._positive_pivots(value - radius)
        )

    def _times(self, vector: np.ndarray) -> np.ndarray:
        product = self._diagonal * vector
        product[1:] += self._coupling * vector[:-1]
        product[:-1] += self._coupling * vector[1:]
        return product

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted tridiagonal system by Gaussian elimination with partial pivoting. It may be singular."""
        diagonal = (self._diagonal - shift).tolist()
        off_diag = [*self._coupling.tolist(), 0.0]
        row = (diagonal[0], off_diag[0], 0.0, rhs[0])
        upper = []
        for next_row in zip(
            off_diag, diagonal[1:], off_diag[1:], rhs[1:].tolist(), strict=False
        ):
            pivot, other = (
                (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
            )
            factor = other[0] / (pivot[0] or 1.0)
            upper.append(pivot)
            row = (
                other[1] - factor * pivot[1],
                other[2] - factor * pivot[2],
                0.0,
                other[3] - factor * pivot[3],
            )
        x_reversed = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in reversed([*upper, row]):
            pivot = math.copysign(max(abs(pivot), _EPSILON), pivot)
            x_reversed.append(
                (value - superdiag1 * x_reversed[-1] - superdiag2 * x_reversed[-2])
                / pivot
            )
        return np.array(x_reversed[:1:-1])


def _tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tridiagonal T and an orthogonal Q such that ``matrix = Q T Q'``, using Householder reflections."""
    reduced = matrix.copy()
    basis = np.eye(len(matrix))
    for i in range(1, len(matrix) - 1):
        reflector = reduced[i - 1, i:].copy()
        signed_norm = math.copysign(np.linalg.norm(reflector), reflector[0])
        if abs(signed_norm) < _EPSILON**2:
            continue
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        submatrix = reduced[i:, i:]
        product = submatrix @ reflector
        update = np.outer(reflector, 2 * (product - (reflector @ product) * reflector))
        submatrix -= update + update.T
        reduced[i - 1, i] = -signed_norm
        basis[:, i:] -= np.outer(basis[:, i:] @ reflector, 2 * reflector)
    return reduced, basis

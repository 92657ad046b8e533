"""Leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the factorization A - sI = LDLᵀ has as many positive pivots as A has eigenvalues above
the shift s. Bisection on that count isolates the k-th largest eigenvalue, Rayleigh quotient iteration within the
bracketing interval converges to it cubically, and two final inertia counts verify that it is the k-th, not a neighbour.

The matrix is first reduced to tridiagonal form. This preserves the eigenvalues, and the factorization then takes linear
time and is stable without pivoting.
"""

import math
from typing import NamedTuple

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# Each iteration halves the interval, so the search reaches machine precision long before this limit.
_MAX_STEPS = 200


class Eigenpair(NamedTuple):
    """A unit eigenvector and its eigenvalue. Inertia counts bound the error of `value` at its rank by `radius`."""

    value: float
    vector: np.ndarray
    radius: float
    steps: int


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix whose entries are at most about 1 in magnitude.

    `beside[i]` is the off-diagonal entry between rows i - 1 and i; `beside[0]` is 0.
    """

    diagonal: np.ndarray
    beside: np.ndarray

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift` as the positive pivots of the shifted matrix's LDLᵀ factorization."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(self.diagonal.tolist(), self.beside.tolist()):
            pivot = diag - shift - off_diag * off_diag / pivot
            if abs(pivot) < _EPSILON**2:
                pivot = -(_EPSILON**2)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        return (
            self.diagonal * vector
            + self.beside * np.roll(vector, 1)
            + np.roll(self.beside * vector, -1)
        )

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting.

        The solution has a very large norm if `shift` is an eigenvalue.
        """
        rows = zip(
            self.beside.tolist(),
            (self.diagonal - shift).tolist(),
            np.roll(self.beside, -1).tolist(),
            rhs,
        )
        _, diag, superdiag, rhs_value = next(rows)
        pending = (diag, superdiag, 0.0, rhs_value)
        upper = []
        for row in rows:
            top, bottom = (
                (row, pending) if abs(row[0]) > abs(pending[0]) else (pending, row)
            )
            factor = bottom[0] / top[0] if top[0] else 0.0
            upper.append(top)
            pending = (
                bottom[1] - factor * top[1],
                bottom[2] - factor * top[2],
                0.0,
                bottom[3] - factor * top[3],
            )
        solution = [0.0, 0.0]
        for pivot, superdiag, superdiag2, rhs_value in reversed([*upper, pending]):
            pivot = math.copysign(max(abs(pivot), _EPSILON), pivot)
            solution.append(
                (rhs_value - superdiag * solution[-1] - superdiag2 * solution[-2])
                / pivot
            )
        return np.array(solution[:1:-1])


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues as `matrix`, and the Householder reflectors applied."""
    work, reflectors = matrix.copy(), []
    for start in range(1, len(work) - 1):
        reflector = work[start:, start - 1].copy()
        work[start, start - 1] = -math.copysign(math.hypot(*reflector), reflector[0])
        reflector[0] -= work[start, start - 1]
        reflector /= math.hypot(*reflector) or 1.0
        update = work[start:, start:] @ reflector
        update -= (reflector @ update) * reflector
        work[start:, start:] -= (
            2 * np.column_stack([reflector, update]) @ np.vstack([update, reflector])
        )
        reflectors.append(reflector)
    return (
        Tridiagonal(work.diagonal().copy(), np.append(0.0, work.diagonal(-1))),
        reflectors,
    )


def _find_next_eigenpair(
    matrix: Tridiagonal, basis: np.ndarray, tolerance: float
) -> Eigenpair:
    """Find the next largest eigenpair, given earlier eigenvectors as rows of `basis`. Eigenvalues must be in [0, 1]."""
    rank = len(basis) + 1
    size = basis.shape[1]
    rng = np.random.default_rng(len(basis))
    low, high = 0.0, 1 + tolerance

    def bisect_interval() -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high)
            if matrix.count_above(midpoint) >= rank
            else (low, midpoint)
        )

    # Repeated eigenvalues cannot be isolated. Their interval shrinks to a point, and any orthogonal basis is valid.
    while (
        matrix.count_above(low) - matrix.count_above(high) > 1
        and high - low > tolerance
    ):
        low, high = bisect_interval()

    vector = rng.standard_normal(size)
    shift = (low + high) / 2
    for step in range(1, _MAX_STEPS):
        vector = matrix.solve(shift, vector)
        for _ in range(2):
            vector -= basis.T @ (basis @ vector)
            vector /= math.hypot(*vector) or 1.0
        value = float(vector @ matrix.times(vector))
        residual = matrix.times(vector) - value * vector
        # Only eigenvalues that differ by rounding error need ten or more iterations. Relax their error bound.
        step_tolerance = tolerance * 2 ** (step // 10)
        radius = math.hypot(*residual) + step_tolerance
        # The residual's component along earlier eigenvectors is their rounding error, which iterating cannot reduce.
        has_converged = (
            math.hypot(*(residual - basis.T @ (basis @ residual))) <= step_tolerance
        )
        if has_converged and matrix.count_above(
            value + radius
        ) < rank <= matrix.count_above(value - radius):
            return Eigenpair(value, vector, radius, step)
        if low <= value <= high:
            # Offset the shift: exactly at a repeated eigenvalue, rounding would determine which eigenvector dominates.
            shift = value + tolerance / 2
        else:
            vector = vector + rng.standard_normal(size) / size
            shift = (low + high) / 2
        low, high = bisect_interval()
    raise ArithmeticError(f"eigenvalue {rank} could not be certified")


def leading_eigenpairs(covariance: np.ndarray, count: int) -> list[Eigenpair]:
    """Return the `count` largest eigenpairs of a covariance matrix, in descending order of eigenvalue.

    Fewer are returned if the remaining eigenvalues are numerically zero. The largest-magnitude entry of each
    eigenvector is positive.
    """
    scale = float(np.trace(covariance))
    size = len(covariance)
    if not math.isfinite(scale):
        raise OverflowError("the variances are too great for double precision")
    if scale == 0:
        return []
    matrix, reflectors = tridiagonalize(covariance / scale)
    tolerance = 16 * math.sqrt(size) * _EPSILON
    vectors = np.zeros((min(count, matrix.count_above(1_000 * tolerance)), size))
    pairs = []
    for rank in range(len(vectors)):
        pairs.append(_find_next_eigenpair(matrix, vectors[:rank], tolerance))
        vectors[rank] = pairs[-1].vector
    for reflector in reversed(reflectors):
        vectors[:, -len(reflector) :] -= 2 * np.outer(
            vectors[:, -len(reflector) :] @ reflector, reflector
        )
    return [
        Eigenpair(
            pair.value * scale,
            vector * np.sign(max(vector, key=abs)),
            pair.radius * scale,
            pair.steps,
        )
        for pair, vector in zip(pairs, vectors)
    ]

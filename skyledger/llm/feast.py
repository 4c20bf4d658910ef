"""Leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, Phys. Rev. B 79, 2009).

The contour integral of ``(z - V)^-1`` around an interval projects onto the eigenvectors whose eigenvalues lie in it.
Approximating the integral by quadrature takes one complex shifted solve per node, and Rayleigh-Ritz extracts the
eigenpairs from the projected subspace. By Sylvester's law of inertia, the number of positive pivots of ``V - s`` equals
the number of eigenvalues above ``s``. These counts determine the intervals and subspace sizes, and an interval has
converged only once it yields the expected number of eigenpairs.
"""

from collections.abc import Iterator

import numpy as np

# Gauss-Legendre nodes on the upper semicircle; the lower half follows by conjugate symmetry.
_QUADRATURE_NODES = 12
# The subspace is sized for all eigenvalues within this many contour radii. Beyond that, the filter is below 1e-6.
_REACH = 1.5
_MAX_ITERATIONS = 20
# Bisect intervals with more eigenvalues than this, down to a minimum width relative to the largest eigenvalue.
_EIGENVALUES_PER_INTERVAL = 32
_MIN_INTERVAL_WIDTH = 1e-4
_EPSILON = np.finfo(float).eps


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix above given shifts, using its tridiagonal form."""

    def __init__(self, matrix: np.ndarray):
        submatrix = np.array(matrix, float)
        self._diagonal = []
        self._squared_couplings = [0.0]
        while len(submatrix):
            reflector = submatrix[1:, 0].copy()
            self._diagonal.append(submatrix[0, 0])
            self._squared_couplings.append(reflector @ reflector)
            submatrix = submatrix[1:, 1:]
            if self._squared_couplings[-1] > 0:
                # Apply the Householder reflection that zeroes the column below the subdiagonal.
                reflector /= np.abs(reflector).max()
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Return the number of eigenvalues above each shift by counting positive pivots of the shifted matrix."""
        shifts = np.asarray(shifts, float)
        pivots = np.ones_like(shifts)
        counts = np.zeros(len(shifts), int)
        with np.errstate(over="ignore"):
            for diagonal, squared_off_diagonal in zip(
                self._diagonal, self._squared_couplings
            ):
                pivots = diagonal - shifts - squared_off_diagonal / pivots
                pivots[pivots == 0] = -np.finfo(float).tiny
                counts += pivots > 0
        return counts


def _split_interval(
    counter: EigenvalueCounter, low: float, high: float, k: int
) -> Iterator[tuple[float, float]]:
    """Yield the subintervals that contain any of the matrix's ``k`` largest eigenvalues, in descending order."""
    above_low, above_high = counter.above([low, high])
    num_inside = above_low - above_high
    if num_inside == 0 or above_high >= k:
        return
    if num_inside <= _EIGENVALUES_PER_INTERVAL or high - low <= _MIN_INTERVAL_WIDTH:
        yield low, high
        return
    # With more bins than eigenvalues, one bin is empty. Split there so rounding cannot move an eigenvalue across.
    edges = np.linspace(
        0.75 * low + 0.25 * high, 0.25 * low + 0.75 * high, num_inside + 2
    )
    empty_bins = np.flatnonzero(np.diff(counter.above(edges)) == 0)
    split_bin = empty_bins[np.abs(empty_bins - num_inside / 2).argmin()]
    split_point = edges[split_bin : split_bin + 2].mean()
    yield from _split_interval(counter, split_point, high, k)
    yield from _split_interval(counter, low, split_point, k)


def spectral_projector(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """Approximate the projector onto the eigenvectors with eigenvalues between ``low`` and ``high``."""
    identity = np.eye(len(matrix))
    projector = np.zeros_like(matrix)
    for node, weight in zip(*np.polynomial.legendre.leggauss(_QUADRATURE_NODES)):
        offset = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + node))
        projector += (
            weight
            / 2
            * offset
            * np.linalg.solve(((low + high) / 2 + offset) * identity - matrix, identity)
        ).real
    return projector


def _find_eigenpairs_in_interval(
    matrix: np.ndarray, counter: EigenvalueCounter, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    size = len(matrix)
    margin = (_REACH - 1) * (high - low) / 2
    counts = counter.above([low - margin, low, high, high + margin])
    expected_count = counts[1] - counts[2]
    projector = spectral_projector(matrix, low, high)
    vectors = np.random.default_rng(0).standard_normal((size, counts[0] - counts[3]))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(projector @ vectors)[0]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        converged = np.flatnonzero(
            (low < values) & (values < high) & (residuals <= (16 + size) * _EPSILON)
        )[::-1]
        if len(converged) == expected_count:
            return values[converged], vectors[:, converged]
    raise ArithmeticError(
        f"found {len(converged)} of the {expected_count} eigenvalues that an interval holds"
    )


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` of the largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. The largest-magnitude entry of each
    eigenvector is positive.
    """
    # Scale to unit norm so that all eigenvalues lie well inside the initial interval and tolerances can be absolute.
    scale = np.linalg.norm(covariance, np.inf) or 1.0
    matrix = covariance / scale
    counter = EigenvalueCounter(matrix)
    values, vectors = zip(
        *(
            _find_eigenpairs_in_interval(matrix, counter, *interval)
            for interval in _split_interval(counter, -0.05, 1.05, k)
        )
    )
    vectors = np.hstack(vectors)[:, :k]
    signs = np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )
    return scale * np.concatenate(values)[:k], vectors * signs

"""Leading eigenpairs of a covariance matrix via FEAST contour integration (Polizzi, 2009).

Inertia counts split the top of the spectrum into intervals of a few eigenvalues, with one Spark
task per interval. Each task uses a quadrature of complex shifted solves around its interval to
project a block of vectors onto the eigenspace, then extracts the eigenpairs with Rayleigh-Ritz. A
task succeeds only when the number of converged pairs matches the interval's inertia count, so no
eigenpair can be missed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from freightbook.llm.runtime import prepare_session
from freightbook.llm.vectors import to_list_array, to_matrix

SUBSPACE_SIZE = 16
# Trapezoidal rule nodes on the upper half circle. The matrix is real, so the lower half is conjugate.
CONTOUR_NODES = 8
# Beyond this many radii from the centre, one projection damps an eigenvector at least 300-fold.
FILTER_REACH = 1.5
# An interval this narrow, relative to the trace, is treated as one cluster and not split further.
CLUSTER_WIDTH = 1e-7
MAX_PROJECTIONS = 40


class SpectralInterval(NamedTuple):
    """A contour with its eigenvalue counts: ``inside`` it, and ``near`` enough to pass its filter."""

    centre: float
    radius: float
    inside: int
    near: int


class InertiaCounter:
    """Counts a symmetric matrix's eigenvalues above any shift, without computing them.

    By Sylvester's law of inertia, the count equals the number of positive pivots of the shifted
    matrix. The matrix is tridiagonalised once with Householder reflections, so each count takes
    linear time.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        diagonal = []
        off_diagonal = [0.0]
        while len(submatrix):
            diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            off_diagonal.append(np.linalg.norm(reflector))
            if off_diagonal[-1]:
                reflector[0] += np.copysign(off_diagonal[-1], reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    2 * reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
        self._rows = list(zip(diagonal, np.square(off_diagonal)))

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        with np.errstate(over="ignore"):
            for diagonal, off_diagonal_sq in self._rows:
                pivots = diagonal - shifts - off_diagonal_sq / pivots
                pivots[pivots == 0] = -np.finfo(float).tiny
                counts += pivots > 0
        return counts


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. For repeated eigenvalues, the orthonormal
    basis is arbitrary but deterministic for a given matrix. A zero matrix yields no eigenpairs.
    """
    dim, trace = len(covariance), np.trace(covariance)
    if not k or not trace:
        return np.zeros(0), np.zeros((dim, 0))
    prepare_session(spark)
    intervals = list(slice_spectrum(InertiaCounter(covariance / trace), k))
    broadcast_matrix = spark.sparkContext.broadcast(covariance / trace)

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = solve_interval(
                broadcast_matrix.value, intervals[interval_id]
            )
            yield pa.record_batch({"value": values, "vector": to_list_array(vectors.T)})

    tasks_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = tasks_df.mapInArrow(
        solve_partition, "value double, vector array<double>"
    ).toArrow()
    eigenpairs = eigenpairs.sort_by([("value", "descending")])[:k]
    vectors = to_matrix(eigenpairs["vector"], dim)
    signs = np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1))
    return eigenpairs["value"].to_numpy() * trace, (vectors * signs).T


def slice_spectrum(
    inertia: InertiaCounter, k: int, low: float = -0.01, high: float = 1.01
) -> Iterator[SpectralInterval]:
    """Yield intervals, highest first, covering the ``k`` largest eigenvalues of a unit-trace matrix.

    Each range is divided into a grid with more cells than eigenvalues and split at the midpoint of
    an empty cell, so no contour passes close to an eigenvalue or separates repeated eigenvalues.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    filter_radius = FILTER_REACH * radius
    counts_above = inertia.above(
        np.array([centre - filter_radius, low, high, centre + filter_radius])
    )
    n_inside = int(counts_above[1] - counts_above[2])
    n_near = int(counts_above[0] - counts_above[3])
    if not n_inside or counts_above[2] >= k:
        return
    if n_near <= SUBSPACE_SIZE or high - low <= CLUSTER_WIDTH:
        yield SpectralInterval(centre, radius, n_inside, n_near)
        return
    grid, cell_width = np.linspace(low, high, 2 * n_inside + 8, retstep=True)
    empty_midpoints = grid[:-1][np.diff(inertia.above(grid)) == 0] + cell_width / 2
    split_point = empty_midpoints[np.abs(empty_midpoints - centre).argmin()]
    yield from slice_spectrum(inertia, k, split_point, high)
    yield from slice_spectrum(inertia, k, low, split_point)


def solve_interval(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenpairs in an interval.

    Raises ``ArithmeticError`` if the number of converged pairs does not match ``interval.inside``.
    """
    tolerance = 16 * np.finfo(float).eps * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), interval.near))
    for _ in range(MAX_PROJECTIONS):
        basis = np.linalg.qr(_project(matrix, interval, vectors)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        converged = (
            np.linalg.norm(matrix @ vectors - vectors * values, axis=0) <= tolerance
        )
        accepted = converged & (np.abs(values - interval.centre) < interval.radius)
        if accepted.sum() == interval.inside:
            return values[accepted], vectors[:, accepted]
    raise ArithmeticError(f"{accepted.sum()} eigenvalues converged in {interval}.")


def _project(
    matrix: np.ndarray, interval: SpectralInterval, vectors: np.ndarray
) -> np.ndarray:
    """Apply the contour integral of the resolvent around the interval to ``vectors``."""
    node_offsets = interval.radius * np.exp(
        1j * np.pi * (np.arange(CONTOUR_NODES) + 0.5) / CONTOUR_NODES
    )
    identity = np.eye(len(matrix))
    terms = (
        (
            offset
            * np.linalg.solve((interval.centre + offset) * identity - matrix, vectors)
        ).real
        for offset in node_offsets
    )
    return sum(terms) / CONTOUR_NODES

"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds the
eigenvalues, and inverse iteration finds the eigenvectors (Golub and Van Loan, Matrix Computations,
8.4).
"""

from typing import NamedTuple

import numpy as np

# All tolerances assume the matrix is scaled so that its largest absolute entry is 1.
_EPSILON = np.finfo(float).eps
_NEGLIGIBLE = 1e-100
# Eigenvalues closer than this form a cluster, whose eigenvectors must be explicitly
# reorthogonalised.
_CLUSTER_GAP = 1e-3
_BISECTIONS = 72
_INVERSE_ITERATIONS = 4


class Tridiagonal(NamedTuple):
    diagonal: np.ndarray
    beside: np.ndarray


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction."""
    matrix, reflectors = matrix.copy(), []
    for k in range(1, len(matrix) - 1):
        column = matrix[k:, k - 1]
        submatrix = matrix[k:, k:]
        signed_norm = np.copysign(np.linalg.norm(column), column[0])
        if abs(signed_norm) > _NEGLIGIBLE:
            reflector = column.copy()
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            update = 2 * (submatrix @ reflector)
            update -= (reflector @ update) * reflector
            submatrix -= np.column_stack((reflector, update)) @ np.vstack(
                (update, reflector)
            )
            column[0] = -signed_norm
            reflectors.append(reflector)
    return Tridiagonal(matrix.diagonal().copy(), matrix.diagonal(-1).copy()), reflectors


def count_eigenvalues_below(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift, using the negative terms of its Sturm sequence."""
    counts = np.zeros(len(shifts), int)
    term = np.ones(len(shifts))
    for diag_entry, off_diag_squared in zip(
        matrix.diagonal, np.append(0, matrix.beside**2)
    ):
        term = diag_entry - shifts - off_diag_squared / term
        term[abs(term) < _NEGLIGIBLE] = -_NEGLIGIBLE
        counts += term < 0
    return counts


def _largest_eigenvalues(matrix: Tridiagonal, count: int) -> np.ndarray:
    bound = abs(matrix.diagonal).max() + 2 * abs(matrix.beside).max(initial=0)
    low = np.full(count, -bound)
    high = np.full(count, bound)
    target_ranks = len(matrix.diagonal) - 1 - np.arange(count)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        is_below = count_eigenvalues_below(matrix, mid) > target_ranks
        low = np.where(is_below, low, mid)
        high = np.where(is_below, mid, high)
    return (low + high) / 2


def _solve_shifted(
    matrix: Tridiagonal, shifts: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = rhs`` with one shift per column, using partial pivoting."""
    size = len(matrix.diagonal)
    off_diag = np.append(matrix.beside, 0)

    def build_row(*terms: np.ndarray | float) -> np.ndarray:
        """Stack the coefficients of three consecutive unknowns and the right-hand side."""
        return np.stack(np.broadcast_arrays(*terms))

    def clamp_pivot(row: np.ndarray) -> np.ndarray:
        row[0, abs(row[0]) < _EPSILON] = _EPSILON
        return row

    pivot_rows = []
    current_row = build_row(matrix.diagonal[0] - shifts, off_diag[0], 0, rhs[0])
    for i in range(1, size):
        next_row = build_row(
            off_diag[i - 1], matrix.diagonal[i] - shifts, off_diag[i], rhs[i]
        )
        should_swap = abs(next_row[0]) > abs(current_row[0])
        pivot_rows.append(clamp_pivot(np.where(should_swap, next_row, current_row)))
        other_row = np.where(should_swap, current_row, next_row)
        other_row -= other_row[0] / pivot_rows[-1][0] * pivot_rows[-1]
        current_row = build_row(other_row[1], other_row[2], 0, other_row[3])
    pivot_rows.append(clamp_pivot(current_row))

    solution = np.zeros((size + 2, len(shifts)))
    for i in reversed(range(size)):
        pivot, upper1, upper2, row_rhs = pivot_rows[i]
        solution[i] = (
            row_rhs - upper1 * solution[i + 1] - upper2 * solution[i + 2]
        ) / pivot
    return solution[:size]


def _compute_eigenvectors(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    # Perturb the shifts slightly: equal shifts would make all vectors in a cluster converge to
    # the same direction.
    scale = max(abs(eigenvalues).max(), 1)
    indices = np.arange(len(eigenvalues))
    offsets = 10 * _EPSILON * scale * indices
    shifts = np.minimum.accumulate(eigenvalues + offsets) - offsets
    is_cluster_start = -np.diff(eigenvalues, prepend=np.inf) > _CLUSTER_GAP * scale
    cluster_starts = np.maximum.accumulate(indices * is_cluster_start)

    vectors = np.random.default_rng(0).uniform(
        -1, 1, (len(matrix.diagonal), len(eigenvalues))
    )
    for _ in range(_INVERSE_ITERATIONS):
        vectors = _solve_shifted(matrix, shifts, vectors)
        for i, start in enumerate(cluster_starts):
            vector = vectors[:, i]
            cluster_basis = vectors[:, start:i]
            for _ in range(2):
                vector -= cluster_basis @ (vector @ cluster_basis)
                vector /= np.linalg.norm(vector)
    return vectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues, descending, and unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. Repeated eigenvalues get an
    arbitrary orthonormal basis.
    """
    count = min(count, len(matrix))
    scale = abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = _largest_eigenvalues(tridiagonal, count)
    eigenvectors = _compute_eigenvectors(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing_rows = eigenvectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    largest_entries = eigenvectors[abs(eigenvectors).argmax(0), np.arange(count)]
    return eigenvalues * scale, eigenvectors * np.sign(largest_entries)

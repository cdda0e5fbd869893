"""All-pairs cosine similarity search within a tile of vectors, with early termination.

Unit vectors are projected onto their principal axes. After the leading coordinates, the remainder
of an inner product is at most the product of the two suffix norms. Each panel (a block of the
similarity matrix) updates this upper bound incrementally, prunes the rows and columns that cannot
reach the threshold, and stops early when none remain. The remaining candidates are verified on the
original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cumulative explained variance ratios at which the upper bound is checked.
_VARIANCE_SHARES = (0.4, 0.6, 0.8)
# Tolerance for float32 rounding error in the bound, which must never prune a true match.
_SLACK = 1e-3
_PANEL_ROWS = 512


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes and the checkpoints at which the similarity bound is tested.

    ``axes`` has orthonormal columns in descending order of variance, and ``stops`` gives the number
    of axes used at each checkpoint. Both affect only performance. Vector components beyond the
    number of rows in ``axes`` count towards the suffix norms.
    """

    axes: np.ndarray
    stops: tuple[int, ...]

    @classmethod
    def of(cls, covariance: np.ndarray) -> PrincipalAxes:
        variances, axes = np.linalg.eigh(covariance)
        cum_variance = np.cumsum(variances[::-1].clip(min=0))
        stops = np.unique(
            np.searchsorted(cum_variance, cum_variance[-1] * np.array(_VARIANCE_SHARES))
            + 1
        )
        return cls(axes[:, ::-1][:, : stops[-1]].copy(), tuple(stops.tolist()))

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors and project them onto the leading principal axes."""
        n_dims = min(vectors.shape[1], len(self.axes))
        return directions(vectors)[:, :n_dims] @ self.axes[:n_dims]


def iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow when its
    components are squared.
    """
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize the vectors to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def iter_similarity_panels(
    vectors: np.ndarray,
    n_left: int,
    right_start: int,
    basis: PrincipalAxes,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the row pairs ``(a, b)`` whose cosine similarity is at least ``threshold``.

    Only pairs with ``a < b``, ``a < n_left`` and ``b >= right_start`` are considered. Yields one
    panel at a time, as the ``a`` indices, the ``b`` indices and a boolean adjacency matrix. Pairs
    are never enumerated, so memory stays bounded even for a large cluster of near-duplicates.
    """
    norms = np.linalg.norm(vectors, axis=1)
    steps = _build_bound_factors(basis.coordinates(vectors), basis.stops)
    for row_start in range(0, n_left, _PANEL_ROWS):
        rows = np.arange(row_start, min(row_start + _PANEL_ROWS, n_left))
        for column_start in range(
            max(row_start, right_start), len(vectors), _PANEL_ROWS
        ):
            columns = np.arange(
                column_start, min(column_start + _PANEL_ROWS, len(vectors))
            )
            a, b = _survivors(steps, rows, columns, threshold - _SLACK)
            if len(a):
                cosines = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
                yield a, b, (cosines >= threshold) & (a[:, None] < b)


def _build_bound_factors(
    coordinates: np.ndarray, stops: tuple[int, ...]
) -> list[tuple[np.ndarray, ...]]:
    """Build the left and right matrices whose product updates the upper bound at each step.

    The product adds the step's partial inner product and replaces the previous suffix norm term
    with the current one.
    """
    suffix_norms = np.sqrt((1 - np.cumsum(coordinates**2, axis=1)).clip(min=0))
    steps, prev_norms = [], np.zeros(len(coordinates))
    for start, stop in pairwise((0, *stops)):
        curr_norms = suffix_norms[:, stop - 1]
        factors = (
            np.column_stack([coordinates[:, start:stop], curr_norms, correction])
            for correction in (prev_norms, -prev_norms)
        )
        steps.append(tuple(factor.astype(np.float32) for factor in factors))
        prev_norms = curr_norms
    return steps


def _survivors(
    steps: list[tuple[np.ndarray, ...]],
    rows: np.ndarray,
    columns: np.ndarray,
    least: float,
) -> tuple[np.ndarray, np.ndarray]:
    upper_bound = None
    for left, right in steps:
        delta = left[rows] @ right[columns].T
        upper_bound = delta if upper_bound is None else upper_bound + delta
        if rows[-1] >= columns[0]:
            upper_bound[rows[:, None] >= columns] = -np.inf
        is_candidate = upper_bound.max(axis=1) >= least
        if not is_candidate.any():
            return rows[:0], columns[:0]
        rows = rows[is_candidate]
        upper_bound = upper_bound[is_candidate]
        is_candidate = upper_bound.max(axis=0) >= least
        columns = columns[is_candidate]
        upper_bound = upper_bound[:, is_candidate]
    return rows, columns

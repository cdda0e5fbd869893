"""Gradient-boosted trees for binary classification, with monotonic constraints.

Split finding uses histograms and second-order gains (Chen and Guestrin, 2016). A split on a
constrained feature must order its child values in the constraint's direction, and their midpoint
then bounds all descendant values. Each tree, and hence the ensemble, is monotonic in that feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree depth and regularisation."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 5
    bins: int = 64


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row moves from a node to ``left[node]``, or to ``left[node] + 1`` if its feature value exceeds
    the threshold. A leaf points to itself and has an infinite threshold.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit an ensemble with logistic loss. With no training rows, every prediction is 0.5.

    The probability is non-decreasing in features with constraint 1 and non-increasing for -1.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), settings)
    margins = np.full(len(labels), prior)
    roots = []
    for _ in range(settings.trees):
        roots.append(len(builder.nodes))
        predicted = _sigmoid(margins)
        margins += builder.add_tree(predicted - labels, predicted * (1 - predicted))
    feature, threshold, left, value = map(np.array, zip(*builder.nodes))
    return Forest(
        np.array(roots), feature, threshold, left, value, settings.depth, prior
    )


class _TreeBuilder:
    """Builds trees on binned features into one list of (feature, threshold, left, value) nodes."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        settings: BoostingParams,
    ):
        self.directions = monotone_constraints
        self.settings = settings
        self.edges = [
            _compute_bin_edges(column, settings.bins) for column in features.T
        ]
        self.binned = np.stack(
            [np.searchsorted(e, c) for e, c in zip(self.edges, features.T)]
        )
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Grow one tree and return its contribution to each training row's margin."""
        margin_deltas = np.zeros(len(gradient))
        stack = [(len(self.nodes), np.arange(len(gradient)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            g, h = gradient[rows], hessian[rows]
            split = (
                self._best_split(rows, g, h, bounds)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                value = (
                    self.settings.learning_rate
                    * self._leaf(g.sum(), h.sum(), bounds)[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                margin_deltas[rows] = value
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            self.nodes[node] = (feature, self.edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            bounds_by_constraint = {
                0: (bounds, bounds),
                1: (lower, upper),
                -1: (upper, lower),
            }
            left_bounds, right_bounds = bounds_by_constraint[self.directions[feature]]
            left_mask = self.binned[feature, rows] <= split_bin
            stack.append((left, rows[left_mask], depth + 1, left_bounds))
            stack.append((left + 1, rows[~left_mask], depth + 1, right_bounds))
        return margin_deltas

    def _leaf(self, g, h, bounds):
        """Return the optimal bounded leaf value and its gain, given gradient and hessian sums."""
        value = np.clip(-g / (h + self.settings.l2), *bounds)
        return value, -(g * value + (h + self.settings.l2) * value**2 / 2)

    def _best_split(self, rows, g, h, bounds) -> tuple[int, int, float] | None:
        binned = self.binned.take(rows, axis=1)
        num_bins = self.settings.bins
        left_g, left_h, left_count = (
            np.cumsum(
                [np.bincount(column, weights, num_bins) for column in binned], axis=1
            )
            for weights in (g, h, None)
        )
        left_value, left_gain = self._leaf(left_g, left_h, bounds)
        right_value, right_gain = self._leaf(g.sum() - left_g, h.sum() - left_h, bounds)
        is_valid = (
            np.minimum(left_count, len(rows) - left_count)
            >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gain = (
            left_gain + right_gain - self._leaf(g.sum(), h.sum(), bounds)[1]
        ) * is_valid
        best = np.unravel_index(np.argmax(gain), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-9
            else None
        )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` edges near the quantiles, midway between observed values."""
    values, counts = np.unique(column, return_counts=True)
    bin_ids = (np.cumsum(counts) - counts) * num_bins // max(1, len(column))
    boundaries = np.flatnonzero(np.diff(bin_ids))
    return (values[boundaries] + values[boundaries + 1]) / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

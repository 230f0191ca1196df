"""Gradient-boosted trees for binary classification with monotonic constraints (Friedman, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_THRESHOLDS_PER_FEATURE = 255
# L2 regularisation added to each leaf's Hessian; shrinks leaves with little support towards zero.
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1e-6


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel arrays with one element per node.

    A row goes ``left`` if its ``feature`` is at most the ``threshold``. Both children of a leaf
    point to the leaf itself, so every row reaches a leaf of every tree after ``depth`` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    *,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no rows, it always predicts 0.5.

    Args:
        directions: monotonic constraint per feature: 1 for a non-decreasing probability, -1 for
            non-increasing, and 0 for unconstrained.
    """
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    builder = _TreeBuilder(
        features, np.asarray(directions), learning_rate, min_leaf_rows
    )
    margins, roots = np.full(len(labels), bias), []
    for _ in range(trees):
        predicted = _sigmoid(margins)
        roots.append(
            builder.add_tree(labels - predicted, predicted * (1 - predicted), depth)
        )
        margins += builder.steps
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*builder.nodes)))


class _TreeBuilder:
    """Builds trees on binned features, storing all nodes in a single list.

    To enforce monotonicity, a split on a constrained feature must have correctly ordered child
    values, and their midpoint then bounds all leaf values in both subtrees.
    """

    def __init__(
        self,
        features: np.ndarray,
        directions: np.ndarray,
        learning_rate: float,
        min_leaf_rows: int,
    ):
        self.thresholds = [_find_split_thresholds(values) for values in features.T]
        self.bins = np.stack(list(map(np.searchsorted, self.thresholds, features.T)))
        self.directions = directions
        self.learning_rate = learning_rate
        self.min_leaf_rows = min_leaf_rows
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.steps = np.zeros(len(features))

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray, depth: int) -> int:
        """Grow a tree, store each row's leaf value in ``steps`` and return the root's index."""
        stats = np.stack([residuals, hessians, np.ones(len(residuals))])
        return self._grow(np.arange(len(residuals)), stats, depth, (-np.inf, np.inf))

    def _grow(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        node_id = len(self.nodes)
        step = self.learning_rate * float(
            _compute_leaf_value_and_gain(stats.sum(axis=1), bounds)[0]
        )
        self.nodes.append((0, 0.0, node_id, node_id, step))
        self.steps[rows] = step
        if depth and (split := self._best_split(rows, stats, bounds)):
            feature, split_bin, midpoint = split
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            left_mask = self.bins[feature, rows] <= split_bin
            children = zip(
                (left_mask, ~left_mask), child_bounds[self.directions[feature]]
            )
            left, right = (
                self._grow(rows[m], stats[:, m], depth - 1, b) for m, b in children
            )
            self.nodes[node_id] = (
                feature,
                self.thresholds[feature][split_bin],
                left,
                right,
                0.0,
            )
        return node_id

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best (feature, last left bin, child value midpoint), or None if no gain."""
        num_bins = _THRESHOLDS_PER_FEATURE + 1
        binned = self.bins[:, rows]
        left = np.array(
            [[np.bincount(bins, stat, num_bins) for bins in binned] for stat in stats]
        )
        left = left.cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = _compute_leaf_value_and_gain(left, bounds)
        right_value, right_gain = _compute_leaf_value_and_gain(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid,
            left_gain
            + right_gain
            - _compute_leaf_value_and_gain(stats.sum(axis=1), bounds)[1],
            0,
        )
        if gains.max() < _MIN_GAIN:
            return None
        feature = int(gains.max(axis=1).argmax())
        # Gains tie across empty bins; pick the middle one to leave a margin on both sides.
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = int(tied_bins[len(tied_bins) // 2])
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )


def _compute_leaf_value_and_gain(
    sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best leaf value within ``bounds`` and its gain, from residual and Hessian sums."""
    residual = sums[0]
    hessian = sums[1] + _LEAF_PENALTY
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - hessian * value / 2)


def _find_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at evenly spaced ranks and in the widest gaps."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) <= _THRESHOLDS_PER_FEATURE:
        return midpoints
    gap_idx = np.argsort(np.diff(unique_values))[-(_THRESHOLDS_PER_FEATURE // 8) :]
    quantile_idx = np.linspace(
        0, len(midpoints) - 1, _THRESHOLDS_PER_FEATURE - len(gap_idx)
    ).astype(int)
    return midpoints[np.union1d(gap_idx, quantile_idx)]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

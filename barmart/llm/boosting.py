"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A tree ensemble as flat node arrays. A node's children are `left` and `left + 1`; a leaf points to itself."""

    prior: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    *,
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> GradientBoostedTrees:
    """Fit the ensemble by minimising logistic loss with Newton steps on binned features.

    The probability is non-decreasing in features constrained to +1 and non-increasing in those constrained to
    -1: splits that violate a constraint are rejected, and the midpoint of two children's values bounds all their
    descendant leaves. With no training rows, the model always predicts 0.5.
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ],
        1,
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), prior)
    roots = []
    nodes = []
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        roots.append(len(nodes))
        queue = [(np.arange(len(labels)), 0, -np.inf, np.inf)]
        for rows, depth, low, high in queue:
            split = depth < max_depth and _find_best_split(
                bins[rows],
                residuals[rows],
                hessians[rows],
                monotone_constraints,
                (low, high),
                min_leaf_rows,
            )
            if not split:
                value = (
                    learning_rate
                    * _leaf_value_and_gain(
                        residuals[rows].sum(), hessians[rows].sum(), (low, high)
                    )[0]
                )
                logits[rows] += value
                nodes.append((0, np.inf, len(nodes), value))
                continue
            feature, split_bin, midpoint = split
            lower = (low, midpoint)
            upper = (midpoint, high)
            inherited = (low, high)
            bounds = {1: (lower, upper), -1: (upper, lower), 0: (inherited, inherited)}[
                monotone_constraints[feature]
            ]
            nodes.append(
                (feature, bin_edges[feature][split_bin], roots[-1] + len(queue), 0.0)
            )
            left_mask = bins[rows, feature] <= split_bin
            queue += [
                (rows[left_mask], depth + 1, *bounds[0]),
                (rows[~left_mask], depth + 1, *bounds[1]),
            ]
    return GradientBoostedTrees(
        prior, np.array(roots), *map(np.array, zip(*nodes, strict=True)), max_depth
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between distinct values: half evenly spaced by rank, half in the widest gaps."""
    values = np.unique(column)
    gaps = np.diff(values)
    quantile_idx = np.linspace(0, len(gaps) - 1, min(len(gaps), _NUM_BINS // 2)).astype(
        np.int64
    )
    edge_idx = np.union1d(
        quantile_idx, np.argsort(-gaps, kind="stable")[: _NUM_BINS // 2 - 1]
    )
    return values[edge_idx] + gaps[edge_idx] / 2


def _find_best_split(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    monotone_constraints: np.ndarray,
    bounds: tuple[float, float],
    min_leaf_rows: int,
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
    n_features = bins.shape[1]
    flat_bins = (bins + _NUM_BINS * np.arange(n_features)).ravel()
    weights = (np.repeat(residuals, n_features), np.repeat(hessians, n_features), None)
    left = np.stack(
        [
            np.bincount(flat_bins, w, n_features * _NUM_BINS).reshape(
                n_features, _NUM_BINS
            )
            for w in weights
        ]
    ).cumsum(2)
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = (
        _leaf_value_and_gain(*side[:2], bounds) for side in (left, right)
    )
    gains = (
        left_gain
        + right_gain
        - _leaf_value_and_gain(residuals.sum(), hessians.sum(), bounds)[1]
    )
    gains[np.minimum(left[2], right[2]) < min_leaf_rows] = 0
    gains[monotone_constraints[:, None] * (right_value - left_value) < 0] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-6
        else None
    )


def _leaf_value_and_gain(
    residual: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, ...]:
    """Return the optimal leaf value clipped to `bounds`, and the resulting loss reduction."""
    value = np.clip(residual / (hessian + _L2_PENALTY), *bounds)
    return value, value * (residual - value * (hessian + _L2_PENALTY) / 2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

"""Gradient-boosted trees for binary classification with monotonic constraints.

MLlib's boosted trees do not support monotonic constraints. These trees are trained on a matrix of
bounded size and stored as flat node arrays, so scoring is vectorized across all rows and trees, one
level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingParams:
    rounds: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_weight: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees as parallel arrays. A leaf's child indices point to itself."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return _sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams,
) -> TreeEnsemble:
    """Fit a tree ensemble using Newton boosting with logistic loss.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in
    those with constraint -1; 0 means unconstrained. With no training rows, every prediction is 0.5.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots, nodes = [], []
    if len(labels):
        grower = _TreeGrower(
            features, labels, np.array(constraints), params, base_margin
        )
        roots, nodes = [grower.add_tree() for _ in range(params.rounds)], grower.nodes
    feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
    roots, feature, left, right = (
        np.array(x, np.intp) for x in (roots, feature, left, right)
    )
    return TreeEnsemble(
        base_margin, params.depth, roots, feature, threshold, left, right, value
    )


class _TreeGrower:
    """Grows trees on binned features. A constrained split bounds the values of its descendants."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        params: BoostingParams,
        base_margin: float,
    ):
        self._labels = labels
        self._directions = constraints
        self._boosting = params
        self._edges = [_compute_bin_edges(column) for column in features.T]
        self._bins = np.stack(
            [
                edges.searchsorted(column)
                for edges, column in zip(self._edges, features.T)
            ]
        )
        self._margins = np.full(len(labels), base_margin)
        self.nodes: list[tuple] = []

    def add_tree(self) -> int:
        probabilities = _sigmoid(self._margins)
        grad_hess = np.stack(
            [probabilities - self._labels, probabilities * (1 - probabilities)]
        )
        return self._grow(
            np.arange(len(probabilities)),
            grad_hess,
            self._boosting.depth,
            -np.inf,
            np.inf,
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Build the subtree for ``rows`` from their gradients and Hessians; return its root index."""
        value, gain = _compute_leaf_value_and_gain(grad_hess.sum(axis=1), lower, upper)
        split = self._best_split(rows, grad_hess, lower, upper, gain) if depth else None
        if split is None:
            leaf_value = self._boosting.learning_rate * value
            self._margins[rows] += leaf_value
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), leaf_value))
            return len(self.nodes) - 1
        feature, split_bin, midpoint = split
        child_bounds = {
            1: ((lower, midpoint), (midpoint, upper)),
            0: ((lower, upper), (lower, upper)),
            -1: ((midpoint, upper), (lower, midpoint)),
        }[self._directions[feature]]
        left_mask = self._bins[feature, rows] <= split_bin
        children = [
            self._grow(rows[mask], grad_hess[:, mask], depth - 1, *bounds)
            for mask, bounds in zip((left_mask, ~left_mask), child_bounds)
        ]
        self.nodes.append((feature, self._edges[feature][split_bin], *children, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        lower: float,
        upper: float,
        parent_gain: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and child value midpoint, or None."""
        binned = self._bins[:, rows]
        left_sums = np.cumsum(
            [
                [np.bincount(bins, weights, _MAX_BINS) for bins in binned]
                for weights in grad_hess
            ],
            2,
        )
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_gain = _compute_leaf_value_and_gain(left_sums, lower, upper)
        right_value, right_gain = _compute_leaf_value_and_gain(right_sums, lower, upper)
        is_valid = (
            np.minimum(left_sums[1], right_sums[1]) >= self._boosting.min_leaf_weight
        )
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower")
    lower_indices = np.unique(distinct.searchsorted(quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _compute_leaf_value_and_gain(
    sums: np.ndarray, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped Newton step and its loss reduction, given gradient and Hessian sums."""
    gradient = sums[0]
    hessian = sums[1] + _L2_REGULARIZATION
    value = np.clip(-gradient / hessian, lower, upper)
    return value, -value * (gradient + hessian * value / 2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))

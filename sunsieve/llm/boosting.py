"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_leaf_weight`` is the minimum sum of hessians in a leaf."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_weight: float = 0.25


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored as arrays with one row per tree.

    Node ``n`` has children ``2n + 1`` (left) and ``2n + 2`` (right). A sample goes right if its
    value for the node's split feature exceeds the node's threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over rows and trees."""
        n_trees, n_internal_nodes = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            go_right = (
                values[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper edges of quantile bins, placed midway between adjacent distinct values."""
    edges = np.full(n_bins, np.inf)
    if len(column):
        distinct = np.append(np.unique(column), np.inf)
        quantiles = np.unique(
            np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
        ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each node in a tree level.

    ``grad_hess`` holds the gradients and hessians. If no split has positive gain, all rows go left.
    """
    n_features, n_bins = bins.shape[1], params.n_bins
    flat_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + bins
    ).ravel()
    histograms = [
        np.bincount(
            flat_indices, np.repeat(weights, n_features), n_nodes * n_features * n_bins
        )
        for weights in grad_hess
    ]
    left = np.reshape(histograms, (2, n_nodes, n_features, n_bins)).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    is_valid = np.minimum(left[1], right[1]) >= params.min_leaf_weight
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        n_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)


def fit_forest(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no rows, the model predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, params.n_bins) for column in values.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, values.T)])
    n_leaves = 2**params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((params.n_trees, n_leaves - 1), np.int64),
        thresholds=np.zeros((params.n_trees, n_leaves - 1)),
        leaves=np.zeros((params.n_trees, n_leaves)),
    )
    rows = np.arange(len(labels))
    margins = np.full(len(labels), forest.bias)
    for tree in range(params.n_trees):
        probs = _sigmoid(margins)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, grad_hess, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level] = features
            forest.thresholds[tree, level] = edges[features, split_bins]
            nodes = 2 * nodes + (bins[rows, features[nodes]] > split_bins[nodes])
        gradient, hessian = (
            np.bincount(nodes, weights, n_leaves) for weights in grad_hess
        )
        forest.leaves[tree] = (
            -params.learning_rate * gradient / (hessian + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest

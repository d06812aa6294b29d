"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values; ``min_weight`` is the minimum Hessian sum per child."""

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.25
    n_bins: int = 128
    l2: float = 1.0
    min_weight: float = 0.1


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes that do not split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability per row. Traversal is vectorized over rows and trees at each level."""
        n_trees, n_nodes = self.feature.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return _sigmoid(self.bias + self.leaf[trees, node - n_nodes].sum(axis=1))


def fit_forest(
    samples: np.ndarray, targets: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest to targets in [0, 1] using Newton steps on the log loss. With no samples, it always predicts 0.5."""
    edges = np.stack([_bin_edges(column, params.n_bins) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    bias = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    n_leaves = 2**params.depth
    rows = np.arange(len(targets))
    forest = Forest(
        feature=np.zeros((params.n_trees, n_leaves - 1), np.intp),
        threshold=np.zeros((params.n_trees, n_leaves - 1)),
        leaf=np.zeros((params.n_trees, n_leaves)),
        bias=bias,
    )
    margins = np.full(len(targets), bias)
    for tree in range(params.n_trees):
        probs = _sigmoid(margins)
        grad_hess = probs - targets, probs * (1 - probs)
        node_idx = np.zeros(len(targets), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                bins, node_idx, n_nodes, grad_hess, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.feature[tree, level], forest.threshold[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node_idx = 2 * node_idx + (
                bins[feature[node_idx], rows] > split_bin[node_idx]
            )
        gradient, hessian = (
            np.bincount(node_idx, weights, n_leaves) for weights in grad_hess
        )
        forest.leaf[tree] = -params.learning_rate * gradient / (hessian + params.l2)
        margins += forest.leaf[tree, node_idx]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway to the next value. Unused and final edges are infinite."""
    edges = np.full(n_bins, np.inf)
    distinct = np.append(np.unique(values), np.inf)
    if len(values):
        quantiles = np.unique(
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
        ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a level.

    A node with no positive gain gets the final bin, which sends all of its samples left.
    """
    n_bins = params.n_bins
    hist_indices = node_idx * n_bins + bins

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2)

    gradient, hessian = map(cumulative_histograms, grad_hess)
    total_gradient = gradient[..., -1:]
    total_hessian = hessian[..., -1:]
    gain = leaf_score(gradient, hessian) + leaf_score(
        total_gradient - gradient, total_hessian - hessian
    )
    gain -= leaf_score(total_gradient, total_hessian)
    gain[np.minimum(hessian, total_hessian - hessian) < params.min_weight] = 0
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

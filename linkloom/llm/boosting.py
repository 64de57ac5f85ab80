"""Histogram-based gradient boosting for binary classification, with trees stored as arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    # Minimum sum of hessians, p(1 - p), required in each child of a split.
    min_leaf_weight: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one per row in heap order.

    A sample moves from node ``i`` to ``2i + 2`` if its ``feature`` exceeds the node's
    ``threshold``, and to ``2i + 1`` otherwise. Nodes without a split have an infinite threshold.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities, traversing all trees for all rows one level at a time."""
        num_trees, num_internal_nodes = self.feature.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = (
                2 * node_ids + 1 + (feature_values > self.threshold[tree_ids, node_ids])
            )
        return _sigmoid(
            self.prior
            + self.leaf_value[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest with logistic loss on labels in [0, 1]. Given no rows, it predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((params.trees, num_internal_nodes), np.int64),
        threshold=np.full((params.trees, num_internal_nodes), np.inf),
        leaf_value=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(labels):
        return forest
    bin_edges = np.quantile(
        features, np.arange(1, params.bins + 1) / params.bins, axis=0
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, features.T)])
    row_ids = np.arange(len(labels))
    margin = np.full(len(labels), forest.prior)
    for tree in range(params.trees):
        probability = _sigmoid(margin)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node_ids = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node_ids, num_nodes, gradient, hessian, params
            )
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], row_ids] > split_bin[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, values, num_internal_nodes + 1)
            for values in (gradient, hessian)
        )
        forest.leaf_value[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        margin += forest.leaf_value[tree, node_ids]
    return forest


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + node_ids * params.bins

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * params.bins)
            for indices in histogram_indices
        ]
        left = (
            np.reshape(histograms, (-1, num_nodes, params.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.stack([left, left[:, :, -1:] - left])

    grad_sum = compute_child_sums(gradient)
    hess_sum = compute_child_sums(hessian)
    score = (grad_sum**2 / (hess_sum + params.ridge)).sum(axis=0)
    is_valid = hess_sum.min(axis=0) >= params.min_leaf_weight
    gain = np.where(is_valid, score - score[:, :, -1:], 0).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)

"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_SAMPLES_LEAF = 3


class GradientBoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature exceeds the threshold. A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - num_splits].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> GradientBoostedTrees:
    """Fit the trees by Newton boosting on the logistic loss. With no samples, the model predicts 0.5.

    Ties in split gain are broken by lowest feature index, then by lowest threshold.
    """
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (trees, 2**depth - 1)
    model = GradientBoostedTrees(
        prior,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((trees, 2**depth)),
    )

    margins = np.full(len(samples), prior)
    for tree in range(trees):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                binned, node, num_nodes, residuals, hessians
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                binned[np.arange(len(samples)), feature[node]] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += model.leaves[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute the upper edges of quantile bins, each halfway to the next distinct value, padded with infinity."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = (
        np.sort(values)[np.arange(1, _NUM_BINS) * len(values) // _NUM_BINS]
        if len(values)
        else values
    )
    indices = np.unique(np.searchsorted(distinct, quantiles))
    return np.pad(
        (distinct[indices] + distinct[indices + 1]) / 2,
        (0, _NUM_BINS - len(indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the highest bin in its left child. The final bin means no split."""
    num_features = binned.shape[1]
    flat_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + binned
    ).ravel()

    def cumulative_histogram(values: np.ndarray | None) -> np.ndarray:
        weights = None if values is None else np.repeat(values, num_features)
        return (
            np.bincount(flat_indices, weights, num_nodes * num_features * _NUM_BINS)
            .reshape(num_nodes, num_features, _NUM_BINS)
            .cumsum(axis=2)
        )

    count, residual_sum, hessian_sum = (
        cumulative_histogram(values) for values in (None, residuals, hessians)
    )
    scores = residual_sum**2 / (hessian_sum + _L2_PENALTY) + (
        residual_sum[..., -1:] - residual_sum
    ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY)
    is_valid_split = np.minimum(count, count[..., -1:] - count) >= _MIN_SAMPLES_LEAF
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(
        num_nodes, -1
    )
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), _NUM_BINS - 1),
        _NUM_BINS,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

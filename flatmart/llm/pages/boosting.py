"""Histogram-based gradient boosting for binary classification (Friedman, 2001) with Newton steps."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEARNING_RATE, _LEAF_PENALTY = 0.4, 1.0
# Fraction of features sampled per tree, so that no single feature dominates.
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap layout: values above node `n`'s threshold go to `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit a model to `values[feature, row]` and 0/1 `labels` by minimizing logistic loss."""
        bin_edges = np.quantile(
            values, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, values)], np.uint8
        )
        shape = (trees, 2**depth)
        row_idx = np.arange(len(labels))
        rng = np.random.default_rng(0)
        model = cls(
            np.zeros(shape, np.int64), np.zeros(shape, values.dtype), np.zeros(shape)
        )
        log_odds = np.zeros(len(labels))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probabilities = 1 / (1 + np.exp(-log_odds))
            grad_stats = labels - probabilities, probabilities * (1 - probabilities)
            sampled_features = rng.permutation(len(values))[
                : int(_FEATURE_FRACTION * len(values)) + 1
            ]
            node_idx = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(depth):
                split_features, split_bins = _find_best_splits(
                    bins[sampled_features], node_idx, width, grad_stats
                )
                features[width : 2 * width] = split_features = sampled_features[
                    split_features
                ]
                thresholds[width : 2 * width] = bin_edges[split_features, split_bins]
                node_idx = 2 * node_idx + (
                    bins[split_features[node_idx], row_idx] > split_bins[node_idx]
                )
            neg_gradient, hessian = (
                np.bincount(node_idx, stat, 2**depth) for stat in grad_stats
            )
            leaves[:] = _LEARNING_RATE * neg_gradient / (hessian + _LEAF_PENALTY)
            log_odds += leaves[node_idx]
        return model

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for `values[feature, row]`."""
        num_rows = values.shape[1]
        num_leaves = self.leaves.shape[1]
        flat_values = values.ravel()
        row_idx = np.arange(num_rows)
        total = np.zeros(num_rows)
        for offsets, thresholds, leaves in zip(
            self.features * num_rows, self.thresholds, self.leaves
        ):
            node_idx = np.ones(num_rows, np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node_idx = 2 * node_idx + (
                    flat_values[offsets[node_idx] + row_idx] > thresholds[node_idx]
                )
            total += leaves[node_idx - num_leaves]
        return total


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    grad_stats: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as the feature and the last bin of the left child."""
    histogram_idx = node_idx * _NUM_BINS + bins
    histograms = [
        [np.bincount(row, stat, num_nodes * _NUM_BINS) for row in histogram_idx]
        for stat in grad_stats
    ]
    left = np.reshape(histograms, (2, len(bins), num_nodes, _NUM_BINS)).cumsum(axis=3)
    gain = sum(
        side[0] ** 2 / (side[1] + _LEAF_PENALTY)
        for side in (left, left[..., -1:] - left)
    )
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )

"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEARNING_RATE = 0.25
_L2_REGULARIZATION = 2.0
# Fractions of rows and features sampled for each tree.
_ROW_SAMPLE_FRACTION = 0.3
_FEATURE_SAMPLE_FRACTION = 0.4
_MIN_FEATURES = 8


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree. The root is node 1, and node n has children 2n and 2n + 1."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        num_samples = features.shape[1]
        sample_ids = np.arange(num_samples)
        nodes = np.ones(num_samples, np.intp)
        offsets = self.features * num_samples
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                features.take(offsets[nodes] + sample_ids) > self.limits[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """A trained tree ensemble. Feature matrices have shape ``(num_features, num_samples)``."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, steps: int = 80, depth: int = 6
    ) -> "BoostedTrees":
        """Train with ``steps`` rounds of Newton boosting on the logistic loss and a fixed seed."""
        rng = np.random.default_rng(0)
        quantiles = np.arange(1, _NUM_BINS + 1) / _NUM_BINS
        bin_edges = np.quantile(features, quantiles, axis=1, method="lower").T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features)], np.uint8
        )
        max_features = max(round(len(bins) * _FEATURE_SAMPLE_FRACTION), _MIN_FEATURES)
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(steps):
            sample_ids = np.flatnonzero(rng.random(len(labels)) < _ROW_SAMPLE_FRACTION)
            feature_ids = rng.permutation(len(bins))[:max_features]
            probs = 1 / (1 + np.exp(-log_odds[sample_ids]))
            residuals = labels[sample_ids] - probs
            hessians = probs * (1 - probs)
            split_features, split_bins, leaves = _grow_tree(
                bins[feature_ids].take(sample_ids, axis=1), residuals, hessians, depth
            )
            trees.append(
                _Tree(
                    feature_ids[split_features],
                    bin_edges[feature_ids[split_features], split_bins],
                    _LEARNING_RATE * leaves,
                )
            )
            log_odds += trees[-1](features)
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample."""
        return sum(tree(features) for tree in self.trees)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level, choosing the split with the highest gain at each node.

    Returns the split features, the split bins (the last bin that goes left) and the leaf values.
    """
    split_features, split_bins = np.zeros((2, 1 << depth), np.intp)
    sample_ids, nodes = np.arange(len(residuals)), np.zeros(len(residuals), np.intp)
    for level in range(depth):
        num_nodes = 1 << level
        histogram_indices = nodes * _NUM_BINS + bins
        residual_sum, hessian_sum = (
            np.array(
                [
                    np.bincount(row, values, num_nodes * _NUM_BINS)
                    for row in histogram_indices
                ]
            )
            .reshape(len(bins), num_nodes, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        best_feature, best_bin = np.divmod(
            gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        (
            split_features[num_nodes : 2 * num_nodes],
            split_bins[num_nodes : 2 * num_nodes],
        ) = (best_feature, best_bin)
        nodes = 2 * nodes + (bins[best_feature[nodes], sample_ids] > best_bin[nodes])
    residual_sum, hessian_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return split_features, split_bins, residual_sum / (hessian_sum + _L2_REGULARIZATION)

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Training is intended for a bounded sample of labelled rows. The model is small enough to ship with
every task, where it is evaluated with NumPy or compiled into a SQL expression.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 128
_L2_PENALTY = 1.0
_FEATURE_FRACTION = 0.6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node `i` has children `2i + 1` and `2i + 2`. A sample takes the right branch when its `feature`
    value exceeds the `threshold`, which is infinite for nodes that do not split. Its margin, in
    log-odds, is `base` plus the sum of its `leaf` values across all trees.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Compute each sample's margin with a vectorized, level-by-level traversal of all trees."""
        tree_ids = np.arange(len(self.leaf))
        num_internal_nodes = self.feature.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return self.base + self.leaf[tree_ids, node_ids - num_internal_nodes].sum(
            axis=1
        )

    def margin_sql(self, features: str) -> str:
        """Build a SQL expression that computes the margin from `features`, an array of doubles."""
        num_internal_nodes = self.feature.shape[1]

        def compile_node(tree: int, node: int) -> str:
            if node >= num_internal_nodes:
                return f"{float(self.leaf[tree, node - num_internal_nodes])!r}D"
            left_sql = compile_node(tree, 2 * node + 1)
            threshold = float(self.threshold[tree, node])
            if threshold == np.inf:
                return left_sql
            condition = f"{features}[{self.feature[tree, node]}] > {threshold!r}D"
            return f"if({condition}, {compile_node(tree, 2 * node + 2)}, {left_sql})"

        trees_sql = ", ".join(compile_node(tree, 0) for tree in range(len(self.leaf)))
        return f"aggregate(array({trees_sql}), {self.base!r}D, (total, leaf) -> total + leaf)"


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges near the quantiles, midway between observed values, padded with infinity."""
    unique_values = np.unique(values)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= _NUM_BINS:
        edge_indices = np.searchsorted(
            edges, np.quantile(values, np.linspace(0, 1, _NUM_BINS - 1))
        )
        edges = edges[np.unique(edge_indices.clip(max=len(edges) - 1))]
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = binned.shape[1]
    flat_bins = (
        (node_ids[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
        + binned
    ).ravel()

    def build_cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins,
            np.repeat(weights, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        return histogram.reshape(num_nodes, num_features, _NUM_BINS).cumsum(axis=2)

    grad_sum = build_cumulative_histogram(gradient)
    hess_sum = build_cumulative_histogram(hessian)
    right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_PENALTY
    )
    split_score = grad_sum**2 / (hess_sum + _L2_PENALTY) + right_score
    gain = (split_score - split_score[..., -1:]).reshape(num_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
    return split_feature, np.where(gain.max(axis=1) > 1e-6, split_bin, _NUM_BINS - 1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.2,
    prior: float = 0.5,
) -> BoostedTrees:
    """Fit trees to 0/1 labels with logistic loss, using Newton boosting over binned features.

    Each tree uses a seeded random subset of the features, so the model does not rely on a single
    feature that happens to separate the training data. With no samples, it always predicts `prior`.
    """
    rng = np.random.default_rng(0)
    num_samples, num_features = samples.shape
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    binned = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    base_margin = float(
        np.log((labels.sum() + prior) / (num_samples - labels.sum() + 1 - prior))
    )
    feature = np.zeros((trees, 2**depth - 1), np.intp)
    threshold = np.zeros(feature.shape)
    leaf = np.zeros((trees, 2**depth))
    margins = np.full(num_samples, base_margin)
    for tree in range(trees):
        probs = sigmoid(margins)
        gradient, hessian = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(num_features)[
            : int(np.ceil(num_features * _FEATURE_FRACTION))
        ]
        binned_subset, node_ids = binned[:, feature_subset], np.zeros(
            num_samples, np.intp
        )
        for num_nodes in 2 ** np.arange(depth):
            split_feature, split_bin = _find_best_splits(
                binned_subset, node_ids, num_nodes, gradient, hessian
            )
            feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature_subset[
                split_feature
            ]
            threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature_subset[split_feature], split_bin
            ]
            node_ids = 2 * node_ids + (
                binned_subset[np.arange(num_samples), split_feature[node_ids]]
                > split_bin[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, weights, 2**depth) for weights in (gradient, hessian)
        )
        leaf[tree] = -rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaf[tree, node_ids]
    return BoostedTrees(base_margin, feature, threshold, leaf)

"""Lightweight gradient-boosted trees for binary classification of Arrow batches inside a task.

Spark ML's tree models only score JVM rows, which would require one row per DOM node and a shuffle to regroup them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in a 1-indexed heap layout. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        logits = np.zeros(len(samples))
        first_leaf = self.leaves.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = 1
            for _ in range(first_leaf.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            logits += leaves[nodes - first_leaf]
        return logits


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 6,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, finding splits on quantile-binned histograms."""
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    shape = (num_trees, 2**depth)
    model = BoostedTrees(
        np.zeros(shape, int), np.zeros(shape, samples.dtype), np.zeros(shape)
    )
    log_odds = np.zeros(len(samples))
    sample_idx = np.arange(len(samples))
    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(samples), int)
        for num_nodes in 2 ** np.arange(depth):
            features, split_bins = _find_best_splits(
                bins, nodes, num_nodes, residuals, hessians
            )
            model.features[tree, num_nodes : 2 * num_nodes] = features
            model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (bins[features[nodes], sample_idx] > split_bins[nodes])
        steps = np.bincount(nodes, residuals, shape[1]) / (
            np.bincount(nodes, hessians, shape[1]) + _L2_REGULARIZATION
        )
        model.leaves[tree] = learning_rate * steps
        log_odds += model.leaves[tree, nodes]
    return model


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    histogram_idx = nodes * _NUM_BINS + bins

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for idx in histogram_idx
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    left_resid = build_cumulative_histogram(residuals)
    left_hess = build_cumulative_histogram(hessians)
    gains = left_resid**2 / (left_hess + _L2_REGULARIZATION)
    gains += (left_resid[..., -1:] - left_resid) ** 2 / (
        left_hess[..., -1:] - left_hess + _L2_REGULARIZATION
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)

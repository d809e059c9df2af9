"""Gradient-boosted trees for binary classification, trained on an in-memory sample.

The trees are oblivious: all nodes at a level split on the same feature and threshold. A row's
split outcomes form the bits of its leaf index, so evaluation can be vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


def _get_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in zip(split_features, thresholds, strict=True):
        leaves += leaves + (features[feature] > threshold)
    return leaves


def _find_best_split(
    bins, leaves, n_leaves: int, residuals, hessians
) -> tuple[int, int]:
    """Return the feature and bin with the highest split gain, summed over the current leaves."""
    shape = len(bins), n_leaves, _NUM_BINS
    hist_idx = (
        (np.arange(len(bins))[:, None] * n_leaves + leaves) * _NUM_BINS + bins
    ).ravel()
    cum_resid, cum_hess = (
        np.bincount(hist_idx, np.tile(values, len(bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    left_gain = cum_resid**2 / (cum_hess + _LEAF_L2_PENALTY)
    right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_L2_PENALTY
    )
    return divmod(int((left_gain + right_gain).sum(axis=1).argmax()), _NUM_BINS)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's split features (``tested``), thresholds and leaf values."""

    tested: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.3,
        rows_per_tree: int = 2000,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss; ``features`` is ``(n_features, n_rows)``.

        Each tree's splits are chosen on an importance sample of ``rows_per_tree`` rows that favours
        large residuals. Leaf values are computed from all rows.
        """
        bin_edges = np.quantile(
            features, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=1, method="lower"
        ).T
        bins = np.array(list(map(np.searchsorted, bin_edges, features)), np.uint8)
        split_features = np.zeros((n_trees, depth), int)
        thresholds = np.zeros((n_trees, depth), np.float32)
        leaf_values = np.zeros((n_trees, 1 << depth))
        margins = np.zeros(len(labels))
        rng = np.random.default_rng(0)
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-margins.clip(-30, 30)))
            residuals, hessians = labels - probs, probs * (1 - probs)
            sampling_probs = np.abs(residuals) + 0.2 * np.abs(residuals).mean()
            sampling_probs /= sampling_probs.sum()
            sampled = rng.choice(len(labels), rows_per_tree, p=sampling_probs)
            weights = 1 / (rows_per_tree * sampling_probs[sampled])
            sample = (
                bins[:, sampled],
                residuals[sampled] * weights,
                hessians[sampled] * weights,
            )

            leaves = np.zeros(rows_per_tree, int)
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    sample[0], leaves, 1 << level, *sample[1:]
                )
                split_features[tree, level], thresholds[tree, level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                leaves += leaves + (sample[0][feature] > split_bin)

            leaves = _get_leaf_indices(features, split_features[tree], thresholds[tree])
            totals = (
                np.bincount(leaves, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaf_values[tree] = (
                learning_rate * next(totals) / (next(totals) + _LEAF_L2_PENALTY)
            )
            margins += leaf_values[tree][leaves]
        return cls(split_features, thresholds, leaf_values)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each column of ``features``."""
        trees = zip(self.tested, self.thresholds, self.values, strict=True)
        return sum(
            values.take(_get_leaf_indices(features, *splits))
            for *splits, values in trees
        )

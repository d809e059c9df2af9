"""Reference regression trees built by exhaustive split search, to verify the library's trees."""

import numpy as np


def fit_predict_reference_tree(
    x, y, depth, sample_weight=None, min_leaf=1, min_split=2, l2=0.0, gains=None
):
    """Fit a greedy tree and predict its training rows, accumulating feature gains in ``gains``."""
    sample_weight = np.ones(len(y)) if sample_weight is None else sample_weight
    predictions = np.empty(len(y))

    def score_node(rows):
        return (sample_weight[rows] @ y[rows]) ** 2 / (sample_weight[rows].sum() + l2)

    def iter_splits(rows):
        for feature, column in enumerate(x[rows].T):
            for threshold in np.unique(column)[:-1]:
                left = rows[column <= threshold]
                right = rows[column > threshold]
                if min(len(left), len(right)) >= min_leaf:
                    yield score_node(left) + score_node(right) - score_node(
                        rows
                    ), feature, left, right

    def grow(rows, remaining_depth):
        predictions[rows] = (
            sample_weight[rows] @ y[rows] / (sample_weight[rows].sum() + l2)
        )
        if remaining_depth and len(rows) >= min_split:
            gain, feature, *children = max(
                iter_splits(rows), key=lambda split: split[0], default=(0, None)
            )
            if gain > 1e-9:
                if gains is not None:
                    gains[feature] += gain
                for child_rows in children:
                    grow(child_rows, remaining_depth - 1)

    grow(np.arange(len(y)), depth)
    return predictions


def make_noisy_dataset(n_rows, seed, levels=(40, 12, 2, 1)):
    """Generate low-cardinality features and a noisy target that makes tied splits unlikely."""
    rng = np.random.default_rng(seed)
    x = np.stack(
        [rng.integers(0, cardinality, n_rows) for cardinality in levels], axis=1
    ).astype(float)
    y = np.sqrt(x[:, 0]) * (1 + x[:, 2]) - x[:, 1] / 4 + rng.normal(size=n_rows)
    return x, y.astype(np.float32).astype(float)

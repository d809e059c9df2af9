"""Tests for the tree models' NumPy routines against a naive reference implementation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopcast.models import trees
from stopcast.models.binning import BinnedBlock
from stopcast.models.bootstrap import BootstrapSampler
from tests.plain_trees import fit_predict_reference_tree, make_noisy_dataset


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    n_rows=st.integers(1, 150),
    seed=st.integers(0, 1000),
    depth=st.sampled_from([1, 3, 30]),
    rule=st.builds(
        trees.SplitRule, st.integers(1, 4), st.integers(2, 9), st.sampled_from([0, 1.0])
    ),
)
def test_tree_matches_greedy_reference(n_rows, seed, depth, rule):
    x, y = make_noisy_dataset(n_rows, seed, levels=(256, 12, 2, 1))
    weight = np.random.default_rng(seed).integers(1, 4, n_rows).astype(float)
    bins = x.T.astype(np.uint8)
    tree, _ = trees.grow_tree(
        bins, np.stack([weight, weight * y, np.ones(n_rows)]), depth, rule
    )
    expected = fit_predict_reference_tree(x, y, depth, weight, *rule)
    np.testing.assert_allclose(trees.predict(tree, bins), expected, atol=1e-4)


def test_split_threshold_is_midpoint_between_bins():
    tree, gains = trees.grow_tree(
        np.uint8([[10, 20]]), np.array([[1, 1], [0, 4.0], [1, 1]]), 5, trees.SplitRule()
    )
    assert trees.predict(tree, np.uint8([[0, 14, 16, 255]])).tolist() == [0, 0, 4, 4]
    assert gains.tolist() == [8, 0, 0]


def test_constant_target_is_never_split():
    sums = np.stack([np.ones(200), np.full(200, 0.1), np.ones(200)])
    tree, _ = trees.grow_tree(
        np.arange(200, dtype=np.uint8)[None], sums, 30, trees.SplitRule()
    )
    assert len(tree) == 1


def get_bootstrap_counts(rows_per_cell, tree, seed=1):
    """Return bootstrap draw counts for cells that each aggregate ``rows_per_cell`` rows."""
    cell_ids = np.arange(50_000)
    counts = np.full(len(cell_ids), rows_per_cell)
    block = BinnedBlock(
        np.uint8([cell_ids % 256]), np.float32([cell_ids // 256, counts, counts])
    )
    sample = BootstrapSampler(block, seed).draw(tree)
    return np.bincount(
        sample.figures[0].astype(int) * 256 + sample.bins[0],
        sample.figures[1],
        len(cell_ids),
    )


@pytest.mark.parametrize("rows", [1, 3, 32, 33, 10_000])
def test_bootstrap_counts_follow_poisson_distribution(rows):
    draws = get_bootstrap_counts(rows, tree=0)
    assert draws.mean() == pytest.approx(rows, rel=0.02)
    assert draws.var() == pytest.approx(rows, rel=0.05)
    assert (draws == 0).mean() == pytest.approx(np.exp(-rows), abs=0.01)


def test_bootstrap_samples_are_independent_across_trees_and_seeds():
    samples = [
        get_bootstrap_counts(1, tree, seed) for tree in range(5) for seed in (1, 2)
    ]
    assert np.abs(np.corrcoef(samples) - np.eye(len(samples))).max() < 0.02

"""Per-tree aggregation, shuffle and storage costs of forests, on synthetic data."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stopcast.models import forest_model, packing, trees
from stopcast.models.binning import BinnedBlock, binned, unpack
from stopcast.models.forest import RandomForest
from stopcast.models.forest_tasks import ForestTasks
from tests.plain_trees import fit_predict_reference_tree, make_noisy_dataset
from tests.test_tree_models import FEATURES, make_training_df, predictions


@pytest.mark.parametrize(
    "rule", [trees.SplitRule(), trees.SplitRule(2, 6), trees.SplitRule(900)]
)
def test_large_tree_matches_reference_and_aggregates_only_smaller_children(
    monkeypatch, rule
):
    dense_histograms = trees._TreeBuilder._dense_histograms
    cell_counts = []

    def histogram_spy(builder, cells, *nodes):
        cell_counts.append(len(cells))
        return dense_histograms(builder, cells, *nodes)

    monkeypatch.setattr(trees._TreeBuilder, "_dense_histograms", histogram_spy)
    monkeypatch.setattr(trees, "_BATCH_BINS", 2_000)
    x, y = make_noisy_dataset(5_000, seed=1)
    bins, ones = x.T.astype(np.uint8), np.ones(len(y))
    tree, _ = trees.grow_tree(bins, np.stack([ones, y, ones]), 8, rule)
    expected = fit_predict_reference_tree(x, y, 8, None, *rule)
    np.testing.assert_allclose(trees.predict(tree, bins), expected, atol=1e-9)
    assert max(cell_counts[1:]) <= len(y) / 2


@pytest.mark.parametrize(
    "target", [0, 255, 256, 2**16, 2**32 - 1, 2**32, -1, 0.1, 1e300]
)
def test_block_serialization_is_compact_and_lossless(target):
    x, _ = make_noisy_dataset(5_000, seed=2)
    block = BinnedBlock(
        x.T.astype(np.uint8), np.stack([x[:, 2] * target, x[:, 1], x[:, 3] + 1])
    )
    packed = block.to_bytes()
    assert len(packed) < 6 * len(x)
    assert all(
        map(np.array_equal, BinnedBlock.from_bytes(packed, len(FEATURES)), block)
    )


def test_packed_subtree_is_compact_and_raw_format_is_still_readable():
    x, y = make_noisy_dataset(5_000, seed=3, levels=(200, 200, 2))
    bins, ones = x.T.astype(np.uint8), np.ones(len(y))
    tree, _ = trees.grow_tree(
        bins, np.stack([ones, y.round(), ones]), 30, trees.SplitRule()
    )
    assert len(packing.pack_subtree(tree)) < tree.nbytes / 3
    for restored in map(
        packing.unpack_branch, (packing.pack_subtree(tree), tree.tobytes())
    ):
        assert (trees.predict(restored, bins) == trees.predict(tree, bins)).all()


def test_tree_predictions_are_batched_and_matched_to_their_rows(spark, monkeypatch):
    train_df = make_training_df(spark, *make_noisy_dataset(2_000, seed=4))
    forest = RandomForest(5, depth=6)
    expected = predictions(forest.fit(train_df, FEATURES), train_df)
    limits = forest_model.ForestLimits(compact_nodes=0)
    stored_model = RandomForest(5, depth=6, limits=limits).fit(train_df, FEATURES)
    n_output_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = type(train_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                n_output_rows.add(len(batch))
                yield batch

        return map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(train_df), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(forest_model, "_SHEET_BITS", 8)
    monkeypatch.setattr(forest_model, "_SHEET_SIZE", 256)
    assert predictions(stored_model, train_df).tolist() == expected.tolist()
    assert 0 < n_output_rows.value < 500


def test_cells_differing_only_in_target_are_merged_before_shuffle(spark):
    x, y = make_noisy_dataset(3_000, seed=5, levels=(5, 2, 1, 1))
    with binned(make_training_df(spark, x, y), FEATURES) as binned_table:
        blocks = binned_table.blocks.toArrow()
    plan = SimpleNamespace(value={0: (trees.make_leaves([0]), [(0, 3, 0)])})
    tasks = ForestTasks(
        plan, 1, len(FEATURES), trees.SplitRule(), False, 1, merge_runs=True
    )
    routed = pa.Table.from_batches(tasks._deal_cells(blocks.to_batches()))
    cells = BinnedBlock.concatenate(unpack(routed.to_batches(), len(FEATURES)))
    assert cells.bins.shape[1] < 10 + len(blocks)
    assert cells.figures.sum(axis=1) == pytest.approx([len(y), y.sum(), len(y)])


@pytest.mark.parametrize("n_lines", [2, 3])
@pytest.mark.parametrize("heaviest", [5, 2**30, 2**42])
def test_jointly_aggregated_histogram_stats_are_exact(n_lines, heaviest):
    rng = np.random.default_rng(6)
    keys, weights, row_counts = (
        rng.integers(1, high, 1_000) for high in (9, heaviest, 6)
    )
    stats = np.stack([weights, rng.normal(size=1_000), row_counts])[:n_lines]
    expected = [np.bincount(keys, stat, 10) for stat in stats]
    assert np.array_equal(trees.HistogramInputs(stats).by(keys, 10), expected)

"""Tests for Spark-trained forests and boosted trees against naive reference implementations."""

import io
import math
from contextlib import redirect_stdout
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import length, spark_partition_id

from stopcast.models import binning, boosting, presets, trees
from stopcast.models.binning import binned
from stopcast.models.boosting import GradientBoosting
from stopcast.models.forest import RandomForest
from stopcast.models.forest_model import (
    CompactForest,
    ForestLimits,
    StoredForest,
    load_forest,
)
from stopcast.models.holdout import run_holdout
from stopcast.models.linear import LeastSquares
from stopcast.models.mllib import MLlibLearner
from stopcast.operators.labels import filter_labelled
from stopcast.schema import MODEL_FEATURES, RAW_PREDICTION, ROW_ID, TARGET
from stopcast.sources.tables import PAST_VISITS, PENDING_VISITS, read_table
from stopcast.validation import InputError
from tests.plain_trees import fit_predict_reference_tree, make_noisy_dataset
from tests.support import to_pandas_by_row_id

FEATURES = ["a", "b", "c", "constant"]
# Limits low enough that a few hundred rows exercise the large-table code paths.
TIGHT_LIMITS = ForestLimits(
    branch_cells=150, histogram_bytes=100_000, trunk_nodes=15, compact_nodes=0
)


def make_training_df(spark, x, y, feature_names=FEATURES):
    columns = {
        ROW_ID: np.arange(len(y)),
        **dict(zip(feature_names, x.T, strict=True)),
        TARGET: y,
    }
    return spark.createDataFrame(pa.table(columns))


def predictions(model, df):
    return to_pandas_by_row_id(model.transform(df))[RAW_PREDICTION].to_numpy()


@pytest.mark.parametrize(
    "limits", [ForestLimits(), TIGHT_LIMITS], ids=["compact", "stored"]
)
@pytest.mark.parametrize(
    ("depth", "min_leaf", "min_split"), [(2, 1, 2), (30, 1, 2), (18, 2, 6)]
)
def test_forest_without_bootstrap_matches_reference_tree(
    spark, limits, depth, min_leaf, min_split
):
    x, y = make_noisy_dataset(400, seed=1)
    x = np.vstack([x, *[x[:2]] * 100])
    y = np.hstack([y, *[y[:2]] * 100])
    train_df = make_training_df(spark, x, y)
    gains = np.zeros(len(FEATURES))
    forest = RandomForest(1, depth, min_leaf, min_split, bootstrap=False, limits=limits)
    model = forest.fit(train_df, FEATURES)

    expected = fit_predict_reference_tree(
        x, y, depth, None, min_leaf, min_split, gains=gains
    )
    np.testing.assert_allclose(predictions(model, train_df), expected, atol=1e-5)
    # In tiny nodes several features can produce the same split, so the gain may go to any of them.
    assert model.summary.shares == pytest.approx(
        gains / gains.sum(), abs=1e-9 if depth == 2 else 0.01
    )
    assert model.summary.importances[-1] == ("constant", 0)


def test_forest_is_independent_of_limits_and_partitioning(spark, tmp_path):
    train_df = make_training_df(spark, *make_noisy_dataset(800, seed=2))
    forest = RandomForest(n_trees=3, depth=4, min_leaf=10)
    compact = forest.fit(train_df, FEATURES)
    stored = replace(forest, limits=TIGHT_LIMITS).fit(train_df.repartition(3), FEATURES)
    assert isinstance(compact, CompactForest)
    assert isinstance(stored, StoredForest)
    assert len(stored.waves) > 1

    expected = predictions(compact, train_df)
    for model in (stored, compact):
        model.save(spark, str(tmp_path / "model"))
        loaded = load_forest(spark, str(tmp_path / "model"))
        assert loaded.summary == model.summary
        assert predictions(loaded, train_df).tolist() == expected.tolist()
    reseeded = replace(forest, seed=1).fit(train_df, FEATURES)
    assert predictions(reseeded, train_df).tolist() != expected.tolist()


def test_forest_with_nested_subtrees_matches_compact_and_respects_node_limit(
    spark, tmp_path
):
    train_df, test_df = (
        make_training_df(spark, *make_noisy_dataset(600, seed)) for seed in (5, 6)
    )
    forest = RandomForest(n_trees=2, depth=7)
    limits = replace(TIGHT_LIMITS, branch_cells=40, trunk_nodes=7)
    compact = forest.fit(train_df, FEATURES)
    replace(forest, limits=limits).fit(train_df, FEATURES).save(spark, str(tmp_path))
    stored = load_forest(spark, str(tmp_path))

    assert not stored.subtrees.where("is_fork AND length(path) > 0").isEmpty()
    sizes = dict(
        stored.subtrees.where("node = 0").select("tree", length("nodes")).collect()
    )
    for tree_batch in stored.waves:
        assert (
            sum(map(sizes.get, tree_batch))
            <= limits.trunk_nodes * trees.NODE_DTYPE.itemsize
        )
    assert (
        predictions(stored, test_df).tolist() == predictions(compact, test_df).tolist()
    )
    assert stored.summary.shares == pytest.approx(compact.summary.shares)


def test_training_reads_scale_linearly_with_cell_count(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    from_bytes = binning.BinnedBlock.from_bytes.__func__

    def spy_from_bytes(cls, packed, n_features):
        block = from_bytes(cls, packed, n_features)
        reads.add(block.bins.shape[1])
        return block

    monkeypatch.setattr(binning.BinnedBlock, "from_bytes", classmethod(spy_from_bytes))
    # Only one node's histogram fits per pass, so passes alone would need one scan per large node.
    limits = ForestLimits(branch_cells=100, histogram_bytes=1)
    forest = RandomForest(1, depth=5, bootstrap=False, limits=limits)
    reads_per_cell = []
    for n_rows in (1_000, 4_000):
        with binned(
            make_training_df(spark, *make_noisy_dataset(n_rows, seed=7)), FEATURES
        ) as binned_table:
            reads.value = 0
            forest.fit_binned(binned_table)
            reads_per_cell.append(reads.value / binned_table.n_cells)
    assert forest.depth < reads_per_cell[1] <= 2 * forest.depth + 1
    assert reads_per_cell[1] < 1.2 * reads_per_cell[0]


def test_stored_forest_scores_skewed_input_across_multiple_tasks(spark):
    x, y = make_noisy_dataset(300, seed=8)
    forest = RandomForest(n_trees=2, depth=4, limits=ForestLimits(compact_nodes=0))
    model = forest.fit(make_training_df(spark, x, y), FEATURES)
    skewed_df = make_training_df(
        spark, np.vstack([x, *[x[:1]] * 3_000]), np.zeros(3_300)
    )
    scored = to_pandas_by_row_id(
        model.transform(skewed_df.repartition(8)).withColumn(
            "task", spark_partition_id()
        )
    )
    assert len(scored) == 3_300
    assert set(scored[RAW_PREDICTION][300:]) == {scored[RAW_PREDICTION][0]}
    assert scored.task[300:].nunique() > 1


def test_forest_is_reproducible_after_cache_eviction(spark):
    train_df = make_training_df(spark, *make_noisy_dataset(500, seed=3))
    forest = RandomForest(n_trees=5)
    with binned(train_df, FEATURES) as binned_table:
        with_cache = forest.fit_binned(binned_table)
        binned_table.blocks.unpersist(blocking=True)
        recomputed = forest.fit_binned(binned_table)
    assert all(map(np.array_equal, with_cache.trees, recomputed.trees))


def test_load_requires_fully_saved_forest(spark, tmp_path):
    with pytest.raises(InputError, match="no saved forest"):
        load_forest(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("rate", "l2", "pilot_cells"), [(0.1, 0.0, 1_000), (0.3, 1.0, 20)]
)
def test_boosting_matches_reference_on_high_cardinality_features(
    spark, monkeypatch, rate, l2, pilot_cells
):
    monkeypatch.setattr(boosting, "_PASSES_PER_REBASE", 7)
    x, y = make_noisy_dataset(400, seed=4, levels=(200, 120, 2, *[100] * 9))
    feature_names = [f"x{i}" for i in range(12)]
    train_df = make_training_df(spark, x, y, feature_names)
    model = GradientBoosting(8, 3, rate, l2, pilot_cells).fit(train_df, feature_names)

    expected = np.full(len(y), y.mean())
    losses = [y.var()]
    for _ in range(8):
        expected += rate * fit_predict_reference_tree(x, y - expected, depth=3, l2=l2)
        losses.append(np.mean((y - expected) ** 2))
    np.testing.assert_allclose(predictions(model, train_df), expected, atol=1e-9)
    assert model.train_losses == pytest.approx(losses)
    curve = sorted(model.loss_curve(train_df).collect())
    assert curve == [
        (n_trees, 400, pytest.approx(mse)) for n_trees, mse in enumerate(losses)
    ]


def test_query_plan_does_not_grow_across_boosting_passes(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_REBASE", 1)
    measure = boosting._BoostingTrainer.measure
    plan_sizes = []

    def record_plan_size(trainer, blocks, *args):
        with redirect_stdout(io.StringIO()) as plan:
            blocks.explain()
        plan_sizes.append(len(plan.getvalue()))
        return measure(trainer, blocks, *args)

    monkeypatch.setattr(boosting._BoostingTrainer, "measure", record_plan_size)
    train_df = make_training_df(spark, *make_noisy_dataset(400, seed=4))
    GradientBoosting(n_trees=9, depth=1, pilot_cells=20).fit(train_df, FEATURES)
    assert len(plan_sizes) == 9
    assert max(plan_sizes[1:]) < 1.1 * plan_sizes[1], plan_sizes


def test_boosting_reduces_lookahead_when_speculative_splits_fail(spark, monkeypatch):
    measure = boosting._BoostingTrainer.measure
    levels_per_pass = []

    def record_level_count(trainer, blocks, base, confirmed_levels, speculative_levels):
        levels_per_pass.append(len(speculative_levels))
        return measure(trainer, blocks, base, confirmed_levels, speculative_levels)

    monkeypatch.setattr(boosting._BoostingTrainer, "measure", record_level_count)
    train_df = make_training_df(
        spark, *make_noisy_dataset(400, seed=4, levels=(200, 120, 2, 1))
    )
    GradientBoosting(n_trees=1, depth=5, pilot_cells=1).fit(train_df, FEATURES)
    assert sum(levels_per_pass) <= 10


def test_sql_execution_history_does_not_grow_with_boosting_passes(spark):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    with binned(
        make_training_df(spark, *make_noisy_dataset(400, seed=4)), FEATURES
    ) as binned_table:
        execution_ids = [get_last_execution_id()]
        for n_trees in (2, 8):
            GradientBoosting(n_trees, depth=1, pilot_cells=20).fit_binned(binned_table)
            execution_ids.append(get_last_execution_id())
    two_pass_executions, eight_pass_executions = np.diff(execution_ids)
    assert eight_pass_executions == two_pass_executions


def test_boosting_task_count_scales_with_workload(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_CELLS_PER_TASK", 1)
    sc = spark.sparkContext
    booster = GradientBoosting(2, depth=1, rate=0.3, l2=1.0, pilot_cells=20)
    tracker = sc.statusTracker()

    def fit_and_count_tasks(binned_table):
        losses = booster.fit_binned(binned_table).train_losses
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        last_jobs = sorted(tracker.getJobIdsForGroup())[-2:]
        stages = [
            stage for job in last_jobs for stage in tracker.getJobInfo(job).stageIds
        ]
        return (
            max(tracker.getStageInfo(stage).numCompletedTasks for stage in stages),
            losses,
        )

    with binned(
        make_training_df(spark, *make_noisy_dataset(400, seed=4)), FEATURES
    ) as binned_table:
        n_tasks, losses = fit_and_count_tasks(binned_table)
        assert n_tasks == 1
        monkeypatch.setattr(boosting, "_CELL_LEVELS_PER_TASK", 1)
        assert fit_and_count_tasks(binned_table) == (
            sc.defaultParallelism,
            pytest.approx(losses),
        )


@pytest.mark.parametrize("depth", [5, 8, 9])
def test_every_leaf_of_deep_boosted_tree_is_reachable(depth):
    leaves = np.arange(1 << depth)
    bits = np.stack([leaves >> bit & 1 for bit in reversed(range(depth))]).astype(
        np.uint8
    )
    levels = [
        boosting.TreeLevel(
            np.full(1 << i, i), np.zeros(1 << i, int), np.arange(2.0 * (1 << i))
        )
        for i in range(depth)
    ]
    model = boosting.BoostedModel(None, 0.0, len(leaves), [], depth, levels)
    assert model.predict(bits).tolist() == leaves.tolist()


@pytest.mark.parametrize("max_collected", [10_000, 10])
def test_binning_uses_distinct_values_or_falls_back_to_exact_quantiles(
    spark, monkeypatch, max_collected
):
    monkeypatch.setattr(binning, "MAX_COLLECTED_VALUES", max_collected)
    df = spark.range(1, 1002).selectExpr(
        "id AS many", "least(id, 5) AS few", f"1 AS {TARGET}"
    )
    with binned(df, ["many", "few"], max_bins=5) as binned_table:
        assert binned_table.binner.cuts == [[1, 147, 501, 855], [1, 2, 3, 4]]


@pytest.mark.parametrize("preset", [presets.DEEP_FOREST, presets.TUNED_FOREST])
def test_same_seed_gives_same_predictions_regardless_of_limits(spark, tables, preset):
    past_df, pending_df = (
        read_table(spark, tables, name) for name in (PAST_VISITS, PENDING_VISITS)
    )
    forest = replace(preset, n_trees=10)
    baseline = forest.fit(past_df.repartition(4), MODEL_FEATURES)
    constrained = replace(forest, limits=ForestLimits(branch_cells=2_500))
    constrained = constrained.fit(past_df.repartition(7), MODEL_FEATURES)
    assert (
        predictions(baseline, pending_df) == predictions(constrained, pending_df)
    ).all()


LEARNERS = [
    RandomForest(n_trees=10, depth=6),
    GradientBoosting(n_trees=10),
    LeastSquares(),
]


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
class TestEveryLearner:
    def test_imputes_missing_features_with_training_mean(self, spark, learner):
        x, y = make_noisy_dataset(200, seed=7)
        y[:50], x[:50, 0], x[50:60, 0] = math.nan, 1_000, math.inf
        model = learner.fit(make_training_df(spark, x, y), FEATURES)
        x_test = np.array(
            [[a, 3, 1, 0] for a in (x[60:, 0].mean(), math.nan, math.inf, -math.inf, 0)]
        )
        *preds_at_mean, pred_at_zero = predictions(
            model, make_training_df(spark, x_test, np.zeros(len(x_test)))
        )
        assert preds_at_mean == pytest.approx([preds_at_mean[0]] * 4)
        assert pred_at_zero < preds_at_mean[0]

    def test_fits_single_row(self, spark, learner):
        train_df = make_training_df(
            spark, np.array([[1, math.nan, 3, 4]]), np.array([2.0**24 + 1])
        )
        assert predictions(learner.fit(train_df, FEATURES), train_df).tolist() == [
            2**24 + 1
        ]

    def test_raises_without_labelled_rows(self, spark, learner):
        with pytest.raises(InputError, match="no rows with a target"):
            learner.fit(
                make_training_df(spark, np.ones((2, 4)), np.full(2, math.nan)), FEATURES
            )


def test_forest_accuracy_matches_mllib(spark, tables):
    mllib_forest = RandomForestRegressor(
        numTrees=20, maxDepth=6, maxBins=256, featureSubsetStrategy="all", seed=1
    )
    learners = {
        "ours": RandomForest(n_trees=20, depth=6),
        "theirs": MLlibLearner(mllib_forest),
    }
    visits_df = filter_labelled(read_table(spark, tables, PAST_VISITS))
    errors = run_holdout(learners, visits_df, MODEL_FEATURES, seed=1).errors
    assert errors["ours"].mae == pytest.approx(errors["theirs"].mae, rel=0.03)

"""Tests for jobs that train on all past visits, using their production settings."""

import math

import numpy as np
import pandas as pd
import pytest

from stopcast.models.linear import LeastSquares
from stopcast.plans import boosting, forests
from stopcast.schema import (
    KEY,
    LOAD,
    MODEL_FEATURES,
    PREDICTION,
    RAW_PREDICTION,
    ROW_ID,
    TARGET,
)
from tests.support import (
    append_part_file,
    assert_beats_median_baseline,
    assert_rows_equal,
    assert_predictions_written,
    to_pandas_by_row_id,
    impute_mean,
    latest_counts,
    mean_absolute_error,
    read_arrow,
    read_pandas,
)


def read_past_targets(data_dir):
    return (
        read_pandas(data_dir, "stop_visits")
        .set_index(ROW_ID)[TARGET]
        .dropna()
        .sort_index()
    )


@pytest.mark.parametrize(
    "job",
    [
        forests.score_new_visits,
        boosting.gradient_boosting,
        boosting.regularized_boosting,
    ],
)
def test_job_scores_all_new_visits_and_beats_baseline(spark, tables, tmp_path, job):
    result = to_pandas_by_row_id(job(spark, tables, tmp_path))
    counts = latest_counts(tables)
    pending = read_pandas(tables, "pending_visits").set_index(ROW_ID).sort_index()
    assert result[KEY].equals(pending[KEY])
    assert (result[PREDICTION] == np.maximum(result[RAW_PREDICTION].round(), 0)).all()
    by_features = result.groupby(
        [pending[name] for name in MODEL_FEATURES], dropna=False
    )
    assert by_features[RAW_PREDICTION].nunique().max() == 1

    assert_beats_median_baseline(result[PREDICTION], counts)
    reported_mae = pd.read_csv(tmp_path / "metrics.csv").mae[0]
    assert reported_mae == pytest.approx(
        mean_absolute_error(result[PREDICTION], counts)
    )


def test_saved_forest_scores_without_past_visits_or_counts(
    spark, awkward_tables, tmp_path
):
    expected = to_pandas_by_row_id(
        forests.score_new_visits(spark, awkward_tables, tmp_path / "trained")
    )
    targets = read_past_targets(awkward_tables)
    assert expected[RAW_PREDICTION].between(targets.min(), targets.max()).all()

    append_part_file(
        tmp_path / "new", "pending_visits", read_arrow(awkward_tables, "pending_visits")
    )
    model_dir = str(tmp_path / "trained" / "model")
    rescored_df = forests.score_with_saved_forest(
        spark, tmp_path / "new", model_dir, tmp_path / "scored"
    )
    assert to_pandas_by_row_id(rescored_df.drop("forest_id")).equals(expected)
    assert_predictions_written(
        tmp_path / "scored" / "predicted_passengers_up", expected
    )


def test_saved_booster_scores_without_past_visits_or_counts(
    spark, awkward_tables, tmp_path
):
    expected = to_pandas_by_row_id(
        boosting.regularized_boosting(spark, awkward_tables, tmp_path / "trained")
    )
    append_part_file(
        tmp_path / "new", "pending_visits", read_arrow(awkward_tables, "pending_visits")
    )
    model_file = str(tmp_path / "trained" / "model.json")
    rescored_df = boosting.score_with_saved_booster(
        spark, tmp_path / "new", model_file, tmp_path
    )
    assert to_pandas_by_row_id(rescored_df).equals(expected)
    assert_predictions_written(tmp_path / "predicted_passengers_up", expected)


def test_retraining_includes_newly_labelled_visits(spark, tables, tmp_path):
    result = to_pandas_by_row_id(
        forests.retrain_with_late_counts(spark, tables, tmp_path)
    )
    counts = latest_counts(tables).reindex(result.index)
    assert len(result) == len(read_arrow(tables, "pending_visits"))
    assert result.counted_up.equals(counts)
    assert set(result.n_train) == {len(read_past_targets(tables)) + counts.count()}
    assert_beats_median_baseline(result[PREDICTION], counts)
    assert_predictions_written(
        tmp_path / "predicted_passengers_up", result[counts.isna()]
    )

    rescored_df = forests.score_with_saved_forest(
        spark, tables, str(tmp_path / "model")
    )
    assert to_pandas_by_row_id(rescored_df)[PREDICTION].equals(result[PREDICTION])


def test_feature_importances_rank_load_first(spark, any_tables):
    ranking = forests.forest_importances(spark, any_tables).toArrow().to_pandas()
    assert ranking["rank"].tolist() == list(range(1, 13))
    assert ranking.feature[0] == LOAD
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.min() >= 0
    assert ranking.importance.sum() == pytest.approx(1)


def test_load_feature_outage_increases_forest_mae_most(spark, tables):
    outages = forests.feature_outage_errors(spark, tables).collect()
    assert {row.feature for row in outages} == set(MODEL_FEATURES)
    assert max(outages, key=lambda row: row.mae_increase).feature == LOAD


def test_feature_outage_imputes_training_mean(spark, awkward_tables):
    past = read_pandas(awkward_tables, "stop_visits").dropna(subset=TARGET)
    pending = read_pandas(awkward_tables, "pending_visits").set_index(ROW_ID)
    counts = latest_counts(awkward_tables).reindex(pending.index).dropna()
    means = impute_mean(past).mean()
    slopes = np.linalg.lstsq(
        impute_mean(past) - means, past[TARGET] - past[TARGET].mean()
    )[0]
    contributions = (pending[list(MODEL_FEATURES)].astype(float) - means) * slopes
    contributions = contributions.where(np.isfinite(contributions), 0)

    def compute_mae(dropped_features):
        raw = (
            contributions.drop(columns=dropped_features).sum(axis=1)
            + past[TARGET].mean()
        )
        return mean_absolute_error(np.maximum(raw.round(), 0), counts)

    errors = {name: compute_mae([name]) for name in MODEL_FEATURES}
    expected = [
        (name, len(counts), mae, mae - compute_mae([])) for name, mae in errors.items()
    ]
    assert_rows_equal(
        forests.feature_outage_errors(spark, awkward_tables, LeastSquares()), expected
    )


def test_presets_are_compared_on_labelled_visits(spark, tables, tmp_path):
    result = to_pandas_by_row_id(
        forests.compare_forest_presets(spark, tables, tmp_path)
    )
    counts = (
        latest_counts(tables)
        .reindex(read_pandas(tables, "pending_visits")[ROW_ID])
        .dropna()
    )
    assert result[TARGET].to_dict() == counts.to_dict()
    errors = {
        name: mean_absolute_error(result[name], counts)
        for name in forests.FOREST_PRESETS
    }
    assert set(result.best_preset) == {min(errors, key=errors.get)}
    metrics = pd.read_csv(tmp_path / "metrics.csv", index_col="forest")
    assert metrics.mae.to_dict() == pytest.approx(errors)
    for name in errors:
        assert_beats_median_baseline(result[name], counts)


def test_holdout_splits_vary_by_seed_and_are_reproducible(spark, tables, tmp_path):
    result = forests.repeated_holdout(spark, tables, tmp_path, split_seeds=[5, 6, 5])
    runs = [to_pandas_by_row_id(result.where(f"run = {run}")) for run in (1, 2, 3)]
    targets = read_past_targets(tables)
    for run in runs:
        assert run.index.equals(targets.index)
        assert run.held_out.sum() == math.ceil(len(targets) / 5)
        assert run[PREDICTION].notna().equals(run.held_out)
        assert run.run_mae.unique() == pytest.approx(
            [mean_absolute_error(run[PREDICTION], targets)]
        )
        assert_beats_median_baseline(run[PREDICTION], targets)
    assert runs[0][PREDICTION].equals(runs[2][PREDICTION])
    assert (runs[0].held_out & runs[1].held_out).mean() == pytest.approx(0.04, abs=0.01)
    assert pd.read_csv(tmp_path / "metrics.csv").split_seed.tolist() == [5, 6, 5]
    mae_std = pd.read_csv(tmp_path / "spread.csv", index_col="metric").deviation["mae"]
    assert mae_std == pytest.approx(np.std([run.run_mae.iloc[0] for run in runs]))


def test_hyperparameter_search_ranks_trials_by_validation_mae(spark, tables, tmp_path):
    trials = (
        forests.search_forest_settings(spark, tables, tmp_path).toArrow().to_pandas()
    )
    targets = read_past_targets(tables)
    param_cols = ["n_trees", "depth", "min_leaf", "min_split", "bootstrap"]
    assert trials.mae.is_monotonic_increasing
    assert trials.mae[0] <= 0.75 * (targets - targets.median()).abs().mean()
    assert set(trials.n_valid) == {math.ceil(len(targets) / 5)}
    assert trials[param_cols].nunique().min() > 1
    assert [117, 18, 2, 6, True] in trials[param_cols].to_numpy().tolist()
    assert not trials.duplicated(param_cols).any()
    assert len(pd.read_csv(tmp_path / "forest_trials.csv")) == len(trials)


def test_loss_curve_starts_at_mean_baseline_and_decreases(spark, tables):
    curve = (
        boosting.boosting_loss_curve(spark, tables)
        .orderBy("round_no")
        .toArrow()
        .to_pandas()
    )
    targets = read_past_targets(tables)
    counts = (
        latest_counts(tables)
        .reindex(read_pandas(tables, "pending_visits")[ROW_ID])
        .dropna()
    )
    assert curve.round_no.tolist() == list(range(101))
    assert (set(curve.n_train), set(curve.n_valid)) == ({len(targets)}, {len(counts)})
    assert curve.train_mse[0] == pytest.approx(targets.var(ddof=0), rel=1e-12)
    assert curve.valid_mse[0] == pytest.approx(
        ((counts - targets.mean()) ** 2).mean(), rel=1e-12
    )
    assert curve.train_mse.is_monotonic_decreasing
    assert curve.train_mse[100] <= 0.8 * curve.train_mse[0]
    assert curve.valid_mse[100] <= 0.8 * curve.valid_mse[0]

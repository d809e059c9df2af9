"""Tests for jobs on small inputs with hand-computed results, and for reports written to disk."""

from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pytest

from stopcast.plans import (
    boosting,
    cleaning,
    evaluation,
    features,
    forecasts,
    labelling,
    linear,
    selection,
)
from stopcast.schema import KEY, LOAD, ROW_ID, TARGET
from tests import awkward
from tests.support import append_part_file, assert_rows_equal


def write(folder, name, schema, **columns):
    rows = [
        dict(zip(columns, values, strict=True)) for values in zip(*columns.values())
    ]
    rows_with_ids = [{ROW_ID: row_id, **row} for row_id, row in enumerate(rows)]
    append_part_file(folder, name, pa.Table.from_pylist(rows_with_ids, schema))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    past = {
        KEY: ["a", "a", "a", None, None],
        "line_id": [1, 1, 2, None, 2],
        "latitude": [1.0, 1.0, 2.0, 3.0, 9.0],
        TARGET: [0, 0, 4, 4, None],
    }
    write(folder, "stop_visits", awkward.PAST_SCHEMA, **past)
    pending = {
        "line_id": [1, 7, 7, None],
        "reported_at": [None, None, datetime(2025, 3, 4), None],
    }
    write(folder, "pending_visits", awkward.PENDING_SCHEMA, **pending)
    return str(folder)


@pytest.fixture(scope="module")
def counted(tmp_path_factory):
    """Write visits and counts. All features are null, so the baseline predicts the mean, 2."""
    folder = tmp_path_factory.mktemp("counted")
    timestamp = datetime(2025, 3, 4, 23)
    past = {"station_id": [5, 5, 3, 3, None, 9], TARGET: [0, 4, 0, 4, 2, None]}
    write(folder, "stop_visits", awkward.PAST_SCHEMA, **past)
    pending = {
        KEY: ["a", "a", "b", None],
        "line_id": [1, 1, None, 1],
        "arrival_time": ["07:15:00", "08:20:00", "24:10:00", "07:30:00"],
        "reported_at": [timestamp, timestamp, None, timestamp],
    }
    write(folder, "pending_visits", awkward.PENDING_SCHEMA, **pending)
    counts = {
        "count_id": [1, 2, 3, 4, 5, 6],
        ROW_ID: [0, 0, 2, 9, 1, 0],
        TARGET: [9, 5, 1, 3, None, 7],
        "counted_at": [timestamp, timestamp, None, timestamp, timestamp, None],
    }
    write(folder, "boarding_counts", awkward.COUNTS_SCHEMA, **counts)
    return str(folder)


def test_label_join_breaks_timestamp_ties_by_highest_count_id(spark, counted):
    result = labelling.align_features_labels(spark, counted).select(
        ROW_ID, "side", TARGET
    )
    unlabelled = [(1, "features_only", None), (3, "features_only", None)]
    assert_rows_equal(
        result, [(0, "both", 5), (2, "both", 1), (9, "label_only", 3), *unlabelled]
    )


def test_errors_for_null_line_and_hour_are_grouped_separately(spark, counted):
    expected = [(1, 7, 1, -3.0, 3.0, 3.0), (None, None, 1, 1.0, 1.0, 1.0)]
    assert_rows_equal(evaluation.errors_by_line_hour(spark, counted), expected)


def test_errors_by_prediction_excludes_unlabelled_visits(spark, counted):
    assert_rows_equal(
        evaluation.errors_by_prediction(spark, counted), [(2, 3.0, 2, 2.0, 5**0.5)]
    )


def test_worst_stations_breaks_ties_by_station_id(spark, counted):
    expected = [(3, 1, 2, 4, 2.0, 0.0), (5, 2, 2, 4, 2.0, 0.0)]
    assert_rows_equal(evaluation.worst_stations(spark, counted), expected)


def test_forecast_breaks_timestamp_ties_by_highest_row_id(spark, counted):
    expected = [(date(2025, 3, 4), 1, 8, 1, 2, 2), (None, None, None, 1, 2, 2)]
    assert_rows_equal(forecasts.forecast_line_hour(spark, counted), expected)


def test_incomplete_duplicate_is_counted_as_incomplete(spark, folder):
    line_stats = [(1, 2, 0.0), (2, 2, 4.0), (None, 1, 4.0)]
    expected = [
        (line, n_rows, n_rows, 0, 0, 0, mean, None) for line, n_rows, mean in line_stats
    ]
    assert_rows_equal(cleaning.cleaning_losses_by_line(spark, folder), expected)


def test_null_line_is_encoded_as_zero_in_every_line_indicator(spark, folder):
    result = selection.select_indicators(spark, folder).drop("feature")
    assert_rows_equal(result, [(2, 0.0, -1.0, True), (1, 4.0, 3**-0.5, True)])


def test_null_keys_are_not_duplicates(spark, folder):
    result = cleaning.repeated_keys(spark, folder)
    columns = KEY, "n_rows", "n_versions", "first_row_id", "min_up", "max_up"
    assert_rows_equal(result.select(*columns), [("a", 3, 2, 0, 0, 4)])


def test_unseen_levels_excludes_nulls(spark, folder):
    assert_rows_equal(
        features.unseen_levels(spark, folder),
        [("line_id", "7", 2, datetime(2025, 3, 4))],
    )


def test_stump_splits_labelled_rows(spark, folder):
    # The residuals are -2, -2, 2, 2, and the L2 penalty adds 1 to each leaf's denominator.
    expected = [("latitude", 1.0, 2 * 16 / 3, 2, 2, 2 - 0.3 * 4 / 3, 2 + 0.3 * 4 / 3)]
    assert_rows_equal(boosting.boosting_stump(spark, folder), expected)


def test_correlation_is_null_for_line_with_constant_values(spark, folder):
    result = selection.correlations_by_line(spark, folder)
    result = result.where("feature = 'latitude' AND line_id IS NOT NULL")
    assert_rows_equal(
        result.select("line_id", "n_pairs", "correlation"), [(1, 2, None), (2, 1, None)]
    )


def test_selects_best_model_per_line_and_breaks_ties_by_model_order(spark, tmp_path):
    # Line 1 rises with load and line 2 is flat. The network fit is 2 + load; both line means are 4.
    past = {"line_id": [1, 1, 2, 2, None, 1], LOAD: [0.0, 4.0, 0.0, 4.0, 1.0, None]}
    write(
        tmp_path,
        "stop_visits",
        awkward.PAST_SCHEMA,
        **past,
        **{TARGET: [0, 8, 4, 4, 99, 99]},
    )
    pending = {"line_id": [1, 2, 3, None, 1], LOAD: [3.0, 1.0, 1.0, 1.0, 1.0]}
    write(tmp_path, "pending_visits", awkward.PENDING_SCHEMA, **pending)
    counts = {"count_id": range(5), TARGET: [6, 4, 1, 1, None]}
    write(tmp_path, "boarding_counts", awkward.COUNTS_SCHEMA, **counts)
    expected = [
        (1, "network_fit", 1, 1.0, 1.0, False),
        (1, "line_fit", 1, 0.0, 0.0, True),
        (1, "line_mean", 1, 2.0, 2.0, False),
        (2, "network_fit", 1, 1.0, 1.0, False),
        (2, "line_fit", 1, 0.0, 0.0, True),
        (2, "line_mean", 1, 0.0, 0.0, False),
    ]
    assert_rows_equal(evaluation.best_model_per_line(spark, str(tmp_path)), expected)


def test_extreme_load_does_not_overflow_correlations_or_fits(spark, tmp_path):
    loads = [1.0, 2.0, 3.0, 1e200]
    targets = [1, 2, 3, 100]
    folder = str(tmp_path)
    past = {"line_id": [1] * 4, LOAD: loads, TARGET: targets}
    write(tmp_path, "stop_visits", awkward.PAST_SCHEMA, **past)
    raw_columns = {
        ROW_ID: [0, 1, 2, 3],
        LOAD: list(map(str, loads)),
        TARGET: list(map(str, targets)),
    }
    append_part_file(tmp_path, "raw_visits", pa.table(raw_columns))
    write(
        tmp_path,
        "pending_visits",
        awkward.PENDING_SCHEMA,
        **{"line_id": [1], LOAD: [5e199]},
    )
    write(
        tmp_path,
        "boarding_counts",
        awkward.COUNTS_SCHEMA,
        **{"count_id": [1], TARGET: [51]},
    )

    # Divided by the outlier, the loads are effectively 0, 0, 0, 1, and the fit runs from 2 to 100.
    pearson = [(73.5 / (0.75 * 7205) ** 0.5,)]
    for job in (selection.select_by_correlation, selection.correlations_by_line):
        assert_rows_equal(
            job(spark, folder).where(f"feature = '{LOAD}'").select("correlation"),
            pearson,
        )
    matrix = selection.correlation_matrix(spark, folder).select("correlation")
    assert_rows_equal(matrix, [*pearson, (1.0,)] * 2)
    errors = evaluation.best_model_per_line(spark, folder).select("model", "mae")
    assert_rows_equal(
        errors, [("network_fit", 0.0), ("line_fit", 0.0), ("line_mean", 25.0)]
    )


def test_interaction_ranking_is_written_in_rank_order(spark, small_tables, tmp_path):
    ranked = (
        linear.rank_interactions(spark, small_tables, tmp_path)
        .orderBy("rank")
        .collect()
    )
    report = pd.read_csv(tmp_path / "interaction_ranking.csv")
    assert list(report) == ["term_index", "Feature", "Coefficient", "Importance"]
    assert report.to_numpy().tolist() == [
        pytest.approx(list(row[:4])) for row in ranked
    ]

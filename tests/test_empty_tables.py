"""Tests that jobs given empty tables return the expected row count or raise InputError."""

import inspect

import pytest

from stopcast.cli import jobs
from stopcast.validation import InputError
from tests import awkward
from tests.support import append_part_file

EXPECTED_ROW_COUNTS = {
    "approx_level_counts": 10,
    "approx_split_points": 5 * 31,
    "correlation_matrix": 22 * 22,
    "drop_empty_columns": 20,
    "infer_types": 22,
    "missing_value_profile": 19,
    "select_by_correlation": 10,
}
JOBS_REQUIRING_ROWS = """
    approx_error_quantiles boosting_loss_curve compare_forest_presets compare_models csv_sink_by_run
    csv_sink_predictions errors_by_line_hour errors_by_prediction export_training_set
    explain_predictions feature_outage_errors forecast_line_hour prepare_deliveries
    score_with_saved_forest
    forest_importances gradient_boosting learning_curve linear_coefficients one_hot_regression
    predict_all_numeric predict_boardings predict_tuned prepare_train rank_interactions
    regression_metrics regularized_boosting repeated_holdout retrain_with_late_counts
    score_new_visits search_forest_settings stream_daily_errors stream_score_visits
    upsert_predictions validate_files worst_stations
""".split()


def requires_only_tables(job):
    parameters = inspect.signature(job).parameters.values()
    return sum(param.default is param.empty for param in parameters) == 2


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, table in awkward.build_tables().items():
        append_part_file(folder, name, table.slice(0, 0))
    return str(folder)


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if requires_only_tables(job)]
)
def test_job_on_empty_tables(spark, empty_tables, name):
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(InputError):
            jobs()[name](spark, empty_tables)
    else:
        assert len(
            jobs()[name](spark, empty_tables).collect()
        ) == EXPECTED_ROW_COUNTS.get(name, 0)

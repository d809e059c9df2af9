"""Compare every job expressible in SQL against its reference query run in DuckDB."""

import pytest

from stopcast.plans import (
    boosting,
    boosting_sql,
    cleaning,
    cleaning_sql,
    conversion,
    conversion_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    ingestion,
    ingestion_sql,
    labelling,
    labelling_sql,
    linear,
    linear_sql,
    scaling,
    scaling_sql,
    selection,
    selection_sql,
)
from stopcast.streaming import (
    feeds,
    feeds_sql,
    monitoring,
    monitoring_sql,
    upserts,
    upserts_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    ingestion.encoding_profile: ingestion_sql.ENCODING_PROFILE,
    conversion.infer_types: conversion_sql.INFERRED_TYPES,
    conversion.coerce_numeric: conversion_sql.VISITS_AS_DOUBLES,
    conversion.coerce_float32: conversion_sql.VISITS_AS_FLOATS,
    conversion.drop_empty_columns: conversion_sql.COLUMNS_WITH_NUMBERS,
    cleaning.missing_value_profile: cleaning_sql.MISSING_VALUES,
    cleaning.drop_duplicate_rows: cleaning_sql.DEDUPLICATED_VISITS,
    cleaning.clean_visits: cleaning_sql.CLEAN_VISITS,
    cleaning.cleaning_losses_by_line: cleaning_sql.DROPPED_ROWS_BY_LINE,
    cleaning.repeated_keys: cleaning_sql.DUPLICATE_KEYS,
    labelling.align_features_labels: labelling_sql.VISITS_JOINED_WITH_COUNTS,
    labelling.attach_keys: labelling_sql.COUNTS_WITH_KEYS,
    scaling.impute_mean: scaling_sql.MEAN_FILLED_VISITS,
    scaling.standardize: scaling_sql.SCALED_PAST_VISITS,
    scaling.scale_new_visits: scaling_sql.SCALED_NEW_VISITS,
    scaling.numeric_feature_matrix: scaling_sql.NUMERIC_FEATURE_MATRIX,
    features.product_features: features_sql.PRODUCT_FEATURES,
    features.pairwise_interactions: features_sql.PAIRWISE_INTERACTIONS,
    features.arrival_hour_features: features_sql.ARRIVAL_HOUR_FEATURES,
    features.one_hot_vocabulary: features_sql.VOCABULARY,
    features.one_hot_sparse: features_sql.SPARSE_INDICATORS,
    features.unseen_levels: features_sql.UNSEEN_LEVELS,
    features.prepare_features: features_sql.PREPARED_VISITS,
    features.prepare_train: features_sql.TRAINING_TABLE,
    features.prepare_test: features_sql.TEST_TABLE,
    selection.correlation_matrix: selection_sql.CORRELATION_MATRIX,
    selection.select_by_correlation: selection_sql.SELECTED_FEATURES,
    selection.select_indicators: selection_sql.SELECTED_INDICATORS,
    selection.correlations_by_line: selection_sql.CORRELATIONS_BY_LINE,
    linear.linear_coefficients: linear_sql.LINEAR_COEFFICIENTS,
    linear.rank_interactions: linear_sql.STRONGEST_INTERACTIONS,
    linear.hour_curve_by_cluster: linear_sql.HOUR_CURVES,
    forecasts.csv_sink_predictions: forecasts_sql.WRITTEN_PREDICTIONS,
    forecasts.csv_sink_by_run: forecasts_sql.PREDICTIONS_BY_RUN,
    forecasts.forecast_line_hour: forecasts_sql.FORECAST_BY_LINE_AND_HOUR,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.errors_by_line_hour: evaluation_sql.ERRORS_BY_LINE_AND_HOUR,
    evaluation.errors_by_prediction: evaluation_sql.ERRORS_BY_PREDICTION,
    evaluation.worst_stations: evaluation_sql.WORST_STATIONS,
    evaluation.best_model_per_line: evaluation_sql.MODELS_PER_LINE,
    boosting.boosting_stump: boosting_sql.BEST_THRESHOLDS,
    feeds.stream_clean_visits: feeds_sql.CLEAN_NEW_VISITS,
    monitoring.stream_feature_shift: monitoring_sql.FEATURE_SHIFT,
    monitoring.stream_daily_errors: monitoring_sql.DAILY_ERRORS,
    upserts.upsert_predictions: upserts_sql.CURRENT_PREDICTIONS,
    upserts.merge_late_counts: upserts_sql.COUNTED_VISITS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_tables, job):
    assert_matches_sql(job(spark, any_tables), any_tables, EXPECTED_SQL_BY_JOB[job])

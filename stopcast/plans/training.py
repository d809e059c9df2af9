"""Shared steps for jobs that train on past visits and score new visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.models.base import Learner, Model, score
from stopcast.operators.labels import with_counts
from stopcast.operators.metrics import ErrorMetrics, compute_error_metrics
from stopcast.schema import KEY, MODEL_FEATURES, PREDICTION, RAW_PREDICTION, ROW_ID
from stopcast.sources.inputs import load_visits
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import materialize
from stopcast.sources.tables import (
    COUNTS,
    PAST_VISITS,
    PENDING_VISITS,
    has_table,
    read_table,
    spread,
)
from stopcast.validation import require_columns


def fit_on_past_visits(spark: SparkSession, tables: str, learner: Learner):
    """Train on the six features of all labelled past visits."""
    return learner.fit(spread(read_table(spark, tables, PAST_VISITS)), MODEL_FEATURES)


def predict_new_visits(
    spark: SparkSession, source: str, model: Model, output: OutputFolder
) -> DataFrame:
    """Score all new visits and report error metrics if boarding counts are available."""
    visits = spread(load_visits(spark, source, PENDING_VISITS))
    require_columns(visits, [KEY])
    scored_df = materialize(
        score(model, visits).select(ROW_ID, KEY, RAW_PREDICTION, PREDICTION)
    )
    if has_table(spark, source, COUNTS):
        labelled_df = with_counts(scored_df, read_table(spark, source, COUNTS))
        output.report(
            "metrics",
            ErrorMetrics._fields,
            compute_error_metrics(labelled_df, [PREDICTION]).values(),
        )
    return scored_df

"""Regression error metrics. Error is defined as predicted minus actual boardings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stopcast.functions.sql_text import quoted
from stopcast.operators.columns import cells
from stopcast.schema import PREDICTION, TARGET

_METRIC_FORMULAS = {
    "n_counted": "count({error})",
    "bias": "avg({error})",
    "mae": "avg(abs({error}))",
    "mse": "avg({error} * {error})",
    "rmse": "sqrt(avg({error} * {error}))",
}


class ErrorMetrics(NamedTuple):
    """A model's error metrics over labelled rows. MAE, MSE and RMSE are None if there are none."""

    n_counted: int = 0
    mae: float | None = None
    mse: float | None = None
    rmse: float | None = None


def error_aggregates(
    *metric_names: str, prediction: str = PREDICTION, target: str = TARGET
) -> list[Column]:
    """Build aggregates for any of ``n_counted``, ``bias``, ``mae``, ``mse`` and ``rmse``."""
    error_sql = f"(double({quoted(prediction)}) - {quoted(target)})"
    return [
        expr(f"{_METRIC_FORMULAS[name].format(error=error_sql)} AS {name}")
        for name in metric_names
    ]


def compute_error_metrics(
    scored_df: DataFrame, prediction_columns: Sequence[str]
) -> dict[str, ErrorMetrics]:
    """Compute error metrics for multiple prediction columns in one scan."""
    summary_df = (
        cells(scored_df, prediction_columns, keep=[TARGET])
        .groupBy("column_name")
        .agg(*error_aggregates(*ErrorMetrics._fields, prediction="value"))
    )
    metrics = {name: ErrorMetrics(*values) for name, *values in summary_df.collect()}
    return {name: metrics.get(name, ErrorMetrics()) for name in prediction_columns}


def best_model(metrics: Mapping[str, ErrorMetrics]) -> str:
    """Return the name of the model with the lowest MAE, breaking ties by input order."""
    return min(
        metrics, key=lambda name: (metrics[name].mae is None, metrics[name].mae or 0)
    )

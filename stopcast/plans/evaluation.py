"""Jobs that compute error metrics and error breakdowns for the linear baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rint,
    row_number,
)

from stopcast.functions.numbers import to_passengers
from stopcast.functions.times import clock_hour
from stopcast.models.curves import fit_lines
from stopcast.operators.cleaning import drop_incomplete
from stopcast.operators.joins import join_lookup
from stopcast.operators.labels import filter_labelled, with_counts
from stopcast.operators.metrics import error_aggregates
from stopcast.operators.ordering import exact_percentiles, top_rows
from stopcast.plans.forecasts import score_with_baseline
from stopcast.schema import LOAD, PREDICTION, RAW_PREDICTION, TARGET
from stopcast.sources.storage import materialize
from stopcast.sources.tables import COUNTS, PAST_VISITS, PENDING_VISITS, read_table

_ABSOLUTE_ERROR = f"abs({PREDICTION} - {TARGET})"


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute MAE, MSE and RMSE for pending visits against their late-arriving labels.

    Returns a single row that also counts the scored visits, the labelled visits among them, and
    the negative predictions that were clipped to 0.
    """
    scored_df = score_with_baseline(spark, tables, PENDING_VISITS)
    return with_counts(scored_df, read_table(spark, tables, COUNTS), "left").agg(
        count("*").alias("n_scored"),
        count_if(rint(RAW_PREDICTION) < 0).alias("n_clipped"),
        *error_aggregates("n_counted", "mae", "mse", "rmse"),
    )


def errors_by_line_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute error metrics on labelled pending visits by bus line and arrival hour.

    A positive ``bias`` means the model overpredicts boardings. Visits with a missing line or an
    invalid time are grouped under a null key.
    """
    scored_df = score_with_baseline(spark, tables, PENDING_VISITS)
    return (
        with_counts(scored_df, read_table(spark, tables, COUNTS))
        .groupBy("line_id", clock_hour("arrival_time").alias("arrival_hour"))
        .agg(*error_aggregates("n_counted", "bias", "mae", "rmse"))
    )


def errors_by_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean actual boardings and errors per predicted value on labelled pending visits.

    This shows whether large predictions are well calibrated, which an overall mean error hides.
    """
    scored_df = score_with_baseline(spark, tables, PENDING_VISITS)
    return (
        with_counts(scored_df, read_table(spark, tables, COUNTS))
        .groupBy(PREDICTION)
        .agg(
            avg(TARGET).alias("mean_up"), *error_aggregates("n_counted", "mae", "rmse")
        )
    )


def worst_stations(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """Return the stations with the highest total absolute error on past visits.

    Ranking by the total shows where a better model would help most: a busy station with a modest
    mean error can outrank a low-traffic station with a large one.
    """
    station_errors_df = (
        filter_labelled(score_with_baseline(spark, tables, PAST_VISITS))
        .dropna(subset=["station_id"])
        .groupBy("station_id")
        .agg(
            count("*").alias("n_visits"),
            expr(f"sum({_ABSOLUTE_ERROR}) AS total_abs_error"),
            *error_aggregates("mae", "bias"),
        )
    )
    ranked_df = top_rows(station_errors_df, top, desc("total_abs_error"), "station_id")
    return ranked_df.select("station_id", "rank", *station_errors_df.columns[1:])


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the p50, p90 and p99 absolute error per bus line on past visits.

    Outliers barely affect the mean but show up in ``p90`` and ``p99``. Errors are integers, so a
    frequency table is smaller than a quantile sketch and gives exact results.
    """
    scored_df = filter_labelled(score_with_baseline(spark, tables, PAST_VISITS))
    errors_df = scored_df.selectExpr("line_id", f"{_ABSOLUTE_ERROR} AS error")
    percentiles_df = exact_percentiles(
        errors_df, "error", by=["line_id"], percents=[50, 90, 99]
    )
    return percentiles_df.withColumnRenamed("n_rows", "n_visits")


def best_model_per_line(spark: SparkSession, tables: str) -> DataFrame:
    """Compare network-wide and per-line regressions on passenger load with each bus line's mean.

    The network-wide model may perform better on lines with few visits. Returns one row per model
    for each line with both past visits and labelled pending visits. ``is_best`` flags the model
    with the lowest ``mae``.
    """
    required_cols = ["line_id", LOAD]
    past_df = drop_incomplete(
        read_table(spark, tables, PAST_VISITS), [*required_cols, TARGET]
    )
    pending_df = drop_incomplete(
        read_table(spark, tables, PENDING_VISITS), required_cols
    )
    network_fit = fit_lines(past_df, LOAD, TARGET).first()
    line_fits_df = materialize(fit_lines(past_df, LOAD, TARGET, by=["line_id"]))

    prediction_exprs = {
        "network_fit": (col(LOAD) - network_fit.mean_x) * network_fit.slope
        + network_fit.mean_y,
        "line_fit": expr(f"({LOAD} - mean_x) * slope + mean_y"),
        "line_mean": col("mean_y"),
    }
    scored_df = (
        join_lookup(pending_df, line_fits_df, "line_id")
        .withColumns(prediction_exprs)
        .withColumns({name: to_passengers(name) for name in prediction_exprs})
    )
    model_order = array_position(lit(list(prediction_exprs)), col("model"))
    rank = row_number().over(Window.partitionBy("line_id").orderBy("mae", model_order))
    return (
        with_counts(scored_df, read_table(spark, tables, COUNTS))
        .unpivot(["line_id", TARGET], list(prediction_exprs), "model", PREDICTION)
        .groupBy("line_id", "model")
        .agg(*error_aggregates("n_counted", "mae", "rmse"))
        .withColumn("is_best", rank == 1)
    )

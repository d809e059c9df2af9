"""Jobs that publish the linear baseline's predictions for pending visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stopcast.cluster import map_concurrently
from stopcast.functions.times import clock_hour, utc_date
from stopcast.models.base import score
from stopcast.models.linear import LeastSquares, LinearModel
from stopcast.operators.labels import REPORT_ORDER, current_reports
from stopcast.schema import KEY, LOAD, MODEL_FEATURES, PREDICTION
from stopcast.sources.outputs import OutputFolder, run_label
from stopcast.sources.tables import PAST_VISITS, PENDING_VISITS, read_table

# Maps each run name to the feature columns of its least-squares model.
LINEAR_RUNS = {"Train Mean": (), "Load Line": (LOAD,), "Six Features": MODEL_FEATURES}


def fit_baseline(past_df: DataFrame) -> LinearModel:
    """Fit the least-squares baseline on the six model features of all labelled past visits."""
    return LeastSquares().fit(past_df, MODEL_FEATURES)


def score_with_baseline(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Fit the baseline on past visits and use it to score the given table."""
    past_df = read_table(spark, tables, PAST_VISITS)
    visits_df = (
        past_df if table_name == PAST_VISITS else read_table(spark, tables, table_name)
    )
    return score(fit_baseline(past_df), visits_df)


def csv_sink_predictions(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions for all pending visits as a two-column CSV and read them back.

    The output is ``predicted_passengers_up``. The round trip shows that keys containing commas,
    quotes or line breaks are preserved. Empty keys are read back as null.
    """
    output = OutputFolder(spark, output_dir)
    output.write_predictions(score_with_baseline(spark, tables, PENDING_VISITS))
    return output.read_predictions()


def csv_sink_by_run(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    runs: list[str] | None = None,
) -> DataFrame:
    """Write each linear run's predictions to a CSV output named after it and read them back.

    The runs are ``Train Mean``, ``Load Line`` and ``Six Features``, from the simplest model to the
    baseline. Returns one row per run and pending visit.

    Pass ``runs`` to select a subset; the outputs of other runs are left unchanged.
    """
    past_df = read_table(spark, tables, PAST_VISITS)
    pending_df = read_table(spark, tables, PENDING_VISITS)
    output = OutputFolder(spark, output_dir)

    def export_run(run: str) -> DataFrame:
        output.write_predictions(
            score(LeastSquares().fit(past_df, LINEAR_RUNS[run]), pending_df), run
        )
        return output.read_predictions(run).select(
            lit(run_label(run)).alias("run"), "*"
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, export_run, runs or LINEAR_RUNS)
    )


def forecast_line_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate predicted boardings by day, line and hour, using each visit's latest report.

    Deduplication prevents resent and revised reports from inflating the totals used for planning.
    ``predicted_peak`` is the highest single-visit prediction. Reports without a key are excluded.
    """
    reports_df = score_with_baseline(spark, tables, PENDING_VISITS).select(
        KEY,
        *REPORT_ORDER,
        "line_id",
        clock_hour("arrival_time").alias("arrival_hour"),
        PREDICTION,
    )
    return (
        current_reports(reports_df)
        .groupBy(
            utc_date("reported_at").alias("report_date"), "line_id", "arrival_hour"
        )
        .agg(
            count("*").alias("n_visits"),
            F.sum(PREDICTION).alias("predicted_total"),
            F.max(PREDICTION).alias("predicted_peak"),
        )
    )

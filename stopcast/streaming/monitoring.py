"""Streaming jobs that monitor daily feature drift and prediction error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from stopcast.functions.times import utc_date
from stopcast.models.base import score
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import cells
from stopcast.operators.labels import COUNT_ORDER
from stopcast.operators.metrics import error_aggregates
from stopcast.schema import MODEL_FEATURES, PREDICTION, ROW_ID, TARGET
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.segmented import SEGMENT
from stopcast.sources.tables import COUNTS, PENDING_VISITS
from stopcast.streaming.fitted import load_or_fit_baseline, load_or_fit_scaler
from stopcast.streaming.merging import (
    MergedTable,
    SegmentPartitioner,
    overwrite_segments,
)
from stopcast.streaming.runner import run_foreach_batch, read_output_table, stream_table


def stream_feature_shift(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``feature_shift`` with daily feature means, standardized by the training statistics.

    A ``shift`` far from 0 indicates drift: the fitted means and scales are stale.
    """
    output = OutputFolder(spark, output_dir)
    shift_exprs = (
        when(col("feature") == name, (col("mean_value") - stats.mean) / stats.deviation)
        for name, stats in load_or_fit_scaler(tables, output).stats.items()
    )
    visits_df = to_numbers(stream_table(spark, tables, PENDING_VISITS), MODEL_FEATURES)
    dated_df = visits_df.withColumn("report_date", utc_date("reported_at"))
    daily_stats_df = (
        cells(dated_df, MODEL_FEATURES, keep=["report_date"])
        .groupBy("report_date", col("column_name").alias("feature"))
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_missing"),
            avg("value").alias("mean_value"),
        )
        .withColumn("shift", coalesce(*shift_exprs))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        output.write_table("feature_shift", batch_df)

    run_foreach_batch(daily_stats_df, output, write_batch, mode="complete")
    return read_output_table(output, "feature_shift", daily_stats_df.schema)


def _merge_visits_and_counts(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the visit and latest count for each row id. Either is null until it arrives."""
    grouped = stored.unionByName(arrivals).groupBy(SEGMENT, ROW_ID)
    return grouped.agg(F.max("visit").alias("visit"), F.max("count").alias("count"))


def _errors_per_segment(matches_df: DataFrame) -> DataFrame:
    return (
        matches_df.filter("visit IS NOT NULL")
        .select(SEGMENT, "visit.*", f"count.{TARGET}")
        .groupBy(SEGMENT, "report_date")
        .agg(count("*").alias("n_scored"), *error_aggregates("n_counted", "mae", "mse"))
    )


def _errors_per_day(segment_errors_df: DataFrame) -> DataFrame:
    return segment_errors_df.groupBy("report_date").agg(
        expr("sum(n_scored) AS n_scored"),
        expr("sum(n_counted) AS n_counted"),
        expr("try_divide(sum(mae * n_counted), sum(n_counted)) AS mae"),
        expr("sqrt(try_divide(sum(mse * n_counted), sum(n_counted))) AS rmse"),
    )


def stream_daily_errors(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    segments: SegmentPartitioner = SegmentPartitioner(),
) -> DataFrame:
    """Update ``daily_errors`` with the baseline's daily error as counts arrive or are revised.

    Visits and counts are retained indefinitely in ``matches``, so either may arrive first. Each
    batch recomputes metrics for the affected segments, then aggregates all segments by day.
    """
    output = OutputFolder(spark, output_dir)
    model = load_or_fit_baseline(tables, output)
    visit_col = struct(utc_date("reported_at").alias("report_date"), PREDICTION).alias(
        "visit"
    )
    visits_df = score(model, stream_table(spark, tables, PENDING_VISITS)).select(
        ROW_ID, visit_col
    )
    counts_df = (
        stream_table(spark, tables, COUNTS)
        .dropna(subset=[ROW_ID, TARGET])
        .select(ROW_ID, struct(*COUNT_ORDER, TARGET).alias("count"))
    )
    events_df = visits_df.unionByName(counts_df, allowMissingColumns=True)
    matches = MergedTable(output, "matches", events_df.schema)
    segment_errors_df = _errors_per_segment(matches.read())

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = matches.merge(
            batch_id,
            batch_df.withColumn(SEGMENT, segments.of_row()),
            _merge_visits_and_counts,
        )
        overwrite_segments(
            _errors_per_segment(merged_df), output.path("segment_errors")
        )
        all_errors_df = read_output_table(
            output, "segment_errors", segment_errors_df.schema
        )
        output.write_table("daily_errors", _errors_per_day(all_errors_df))

    run_foreach_batch(events_df, output, update_metrics)
    return read_output_table(
        output, "daily_errors", _errors_per_day(segment_errors_df).schema
    )

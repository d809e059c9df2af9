"""Single-pass approximate statistics using fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, theta_sketch_agg, theta_sketch_estimate

from stopcast.cluster import limit_partitions
from stopcast.functions.sql_text import double, quoted
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import as_text, summarise_columns
from stopcast.validation import require_columns

# Distinct counts are exact up to 2 ** _DISTINCT_BITS values, with a 0.8% standard error above that.
_DISTINCT_BITS = 14
# Frequency sketch capacity, as a multiple of the maximum number of frequent values.
_TRACKING_MARGIN = 20


def quantiles(
    column: str, probabilities: Iterable[float], rank_error: float = 0.001
) -> Column:
    """Return an aggregate of approximate quantiles, each an actual value from the column."""
    probabilities_sql = ", ".join(map(double, probabilities))
    accuracy = math.ceil(1 / rank_error)
    return expr(
        f"percentile_approx({quoted(column)}, array({probabilities_sql}), {accuracy})"
    )


def frequent_values(column: str, share: float) -> Column:
    """Return an aggregate of ``(item, count)`` for values in about ``share`` of the rows or more.

    Nulls are excluded. The error in each count is less than a fifth of that share.
    """
    max_items = math.ceil(2 / share)
    top_k_sql = (
        f"approx_top_k({quoted(column)}, {max_items}, {_TRACKING_MARGIN * max_items})"
    )
    is_frequent = f"top.item IS NOT NULL AND top.count >= {double(share)} * count(*)"
    return expr(f"filter({top_k_sql}, top -> {is_frequent})")


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    require_columns(df, columns)
    # Hashing gives all columns one type and stops the sketch skipping empty strings, a valid level.
    hashed_df = df.withColumns(
        {
            name: expr(f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)")
            for name in columns
        }
    )
    return summarise_columns(
        limit_partitions(hashed_df),
        columns,
        count("value").alias("n_values"),
        theta_sketch_estimate(theta_sketch_agg("value", _DISTINCT_BITS)).alias(
            "approx_levels"
        ),
    )


def frequent_levels(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return the levels in about ``share`` of the rows or more, with approximate row counts."""
    frequent_agg = frequent_values("value", share).alias("frequent")
    return summarise_columns(
        limit_partitions(as_text(df, columns)), columns, frequent_agg
    ).selectExpr(
        "column_name AS source_column", "inline(frequent) AS (level, approx_rows)"
    )


def split_points(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Return each feature's ``n_bins - 1`` cut points for approximately equal-frequency bins."""
    cut_points = quantiles(
        "value", [cut_no / n_bins for cut_no in range(1, n_bins)]
    ).alias("cuts")
    n_values = count("value").alias("n_values")
    return (
        summarise_columns(
            limit_partitions(to_numbers(df, columns)), columns, n_values, cut_points
        )
        .withColumn("cut_no", expr(f"explode(sequence(1, {n_bins - 1}))"))
        .selectExpr(
            "column_name AS feature",
            "cut_no",
            "n_values",
            "cuts[cut_no - 1] AS cut_value",
        )
    )

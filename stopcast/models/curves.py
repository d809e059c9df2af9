"""Per-group least-squares fits, implemented with aggregate and window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, try_divide, when

from stopcast.functions.numbers import aggregate_with_safe_scale
from stopcast.functions.sql_text import quoted


def fit_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``mean_y + slope * (x - mean_x)`` per group. The slope is 0 if ``x`` is constant.

    Neither column may contain missing values.
    """
    x, y = quoted(x), quoted(y)
    slope = aggregate_with_safe_scale(
        x,
        lambda value, scale: f"try_divide(covar_pop({value}, {y}), var_pop({value})) / {scale}",
    )
    return df.groupBy(*by).agg(
        expr(
            aggregate_with_safe_scale(x, lambda value, scale: f"avg({value}) * {scale}")
        ).alias("mean_x"),
        expr(f"avg({y}) AS mean_y"),
        expr(f"if(min({x}) < max({x}), {slope}, 0) AS slope"),
    )


def fit_polynomials(
    df: DataFrame, x: str, y: str, by: Sequence[str], degree: int
) -> DataFrame:
    """Fit a polynomial per group, returning ``n_rows``, ``mean_y`` and ``fitted_y`` for each ``x``.

    ``x`` must have low cardinality, e.g. hour of day. Rows are pre-aggregated to one weighted point
    per value, so window partitions stay small regardless of group size. The fit is a sum of
    projections onto orthogonal polynomials, which needs no matrix and stays well conditioned.
    """
    window = Window.partitionBy(*by)

    def weighted_sum(values):
        return F.sum(col("n_rows") * values).over(window)

    def project(values, basis):
        return (
            coalesce(
                try_divide(weighted_sum(values * basis), weighted_sum(basis * basis)),
                lit(0),
            )
            * basis
        )

    points_df = df.groupBy(*by, x).agg(
        count("*").alias("n_rows"), avg(y).alias("mean_y")
    )
    mean_y = col("mean_y")
    current = col("_current")
    previous = col("_previous")
    fitted_df = points_df.withColumns({"_previous": lit(0.0), "_current": lit(1.0)})
    fitted_df = fitted_df.withColumn("fitted_y", project(mean_y, current))
    for _ in range(degree):
        product = col(x) * current
        next_basis = product - project(product, current) - project(product, previous)
        fitted_df = fitted_df.withColumns(
            {"_previous": current, "_current": next_basis}
        )
        fitted_df = fitted_df.withColumn(
            "fitted_y", col("fitted_y") + project(mean_y, current)
        )
    is_exact_fit = count("*").over(window) <= degree + 1
    fitted_y = when(is_exact_fit, mean_y).otherwise(col("fitted_y"))
    return fitted_df.select(*points_df.columns, fitted_y.alias("fitted_y"))

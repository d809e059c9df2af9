"""Pearson correlations over pairwise-complete rows, without imputation.

A correlation is null, never NaN, if there are fewer than two rows or either column is constant.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr

from stopcast.functions.numbers import aggregate_with_safe_scale
from stopcast.functions.sql_text import column_array, double, quoted
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import cells, levels
from stopcast.operators.labels import filter_labelled
from stopcast.sources.tables import create_local_table

# A feature is selected if its absolute correlation with the target is strictly above this.
SELECTION_THRESHOLD = 0.1


class Correlation(NamedTuple):
    """A correlation coefficient and its sample size."""

    n_pairs: int = 0
    value: float | None = None

    def exceeds(self, threshold: float) -> bool:
        """Return whether the correlation is defined and its magnitude exceeds ``threshold``."""
        return self.value is not None and abs(self.value) > threshold


def _pearson_aggregates() -> list[Column]:
    """Build Pearson aggregates over ``x`` and ``y``, which must be null in the same rows.

    Spark's built-in ``corr`` fails on constant columns.
    """
    covariance = aggregate_with_safe_scale(
        "x",
        lambda x, _: aggregate_with_safe_scale(
            "y", lambda y, _: f"covar_pop({x}, {y})"
        ),
    )
    stddev_x, stddev_y = (
        aggregate_with_safe_scale(name, lambda value, _: f"stddev_pop({value})")
        for name in "xy"
    )
    corr_sql = f"nanvl(try_divide({covariance}, {stddev_x} * {stddev_y}), NULL)"
    return [
        expr("count(x) AS n_pairs"),
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), {corr_sql}, NULL) AS correlation"
        ),
    ]


def correlate_all(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix in one scan, as ``(col_a, col_b, n_pairs, correlation)`` rows.

    Each task partially aggregates its rows to one set of moments per pair before the shuffle.
    """
    array_sql = column_array(columns)
    slice_sql = f"slice({array_sql}, _low + 1, {len(columns)})"
    upper_triangle_df = (
        to_numbers(table, columns)
        .selectExpr(*map(quoted, columns), f"posexplode({array_sql}) AS (_low, _x)")
        .filter("_x IS NOT NULL")
        .selectExpr("_low AS low", "_x AS x", f"posexplode({slice_sql}) AS (gap, y)")
        .filter("y IS NOT NULL")
        .groupBy("low", expr("low + gap AS high"))
        .agg(*_pearson_aggregates())
    )
    pairs = [
        (a, b, min(i, j), max(i, j))
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    return (
        create_local_table(
            table.sparkSession, pairs, "col_a string, col_b string, low int, high int"
        )
        .join(upper_triangle_df, ["low", "high"], "left")
        .selectExpr("col_a", "col_b", "coalesce(n_pairs, 0) AS n_pairs", "correlation")
    )


def correlate_with_target(
    table: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(*by, feature, n_pairs, correlation)`` row for every group and feature."""
    return (
        cells(to_numbers(table, [*features, target]), features, keep=[*by, target])
        .selectExpr(
            *map(quoted, by),
            "column_name AS feature",
            f"if({quoted(target)} IS NULL, NULL, value) AS x",
            f"if(value IS NULL, NULL, {quoted(target)}) AS y",
        )
        .groupBy(*map(quoted, by), "feature")
        .agg(*_pearson_aggregates())
    )


def target_correlations(
    table: DataFrame, features: Sequence[str], target: str
) -> dict[str, Correlation]:
    """Collect each feature's correlation with the target over all rows, in ``features`` order."""
    rows = correlate_with_target(table, features, target).collect()
    correlations = {
        row.feature: Correlation(row.n_pairs, row.correlation) for row in rows
    }
    return {feature: correlations.get(feature, Correlation()) for feature in features}


def correlate_levels(
    table: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Correlate each category level's 0/1 indicator with the target, without one-hot encoding.

    Only the row count and mean target are needed per level.
    """
    labelled_df = to_numbers(
        filter_labelled(table, target), [target]
    ).withColumnRenamed(target, "_y")
    n, mean, stddev = labelled_df.selectExpr(
        "count(*)", "coalesce(avg(_y), 0)", "if(min(_y) < max(_y), stddev_pop(_y), 0)"
    ).first()
    z_score_sql = f"try_divide(mean_up - {double(mean)}, {double(stddev)})"
    return (
        levels(labelled_df, columns, keep=["_y"])
        .groupBy("source_column", "level")
        .agg(count("*").alias("n_rows"), avg("_y").alias("mean_up"))
        .withColumn(
            "correlation",
            expr(f"{z_score_sql} * sqrt(try_divide(n_rows, {n} - n_rows))"),
        )
    )

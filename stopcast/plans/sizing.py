"""Jobs that profile past visits with approximate sketches ahead of expensive processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.operators.sketches import count_levels, frequent_levels, split_points
from stopcast.schema import CATEGORY_COLUMNS, IDENTIFIER_COLUMNS, LOAD
from stopcast.sources.tables import PAST_VISITS, read_table

_CONTINUOUS_FEATURES = (
    "latitude",
    "longitude",
    "station_index",
    "mekadem_nipuach_luz",
    LOAD,
)


def approx_level_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of categorical and identifier columns to size the one-hot matrix.

    Returns one row per column with its exact value count and ``approx_levels``, an approximate
    distinct count with a standard error under 1 percent.
    """
    visits = read_table(spark, tables, PAST_VISITS)
    return count_levels(visits, [*CATEGORY_COLUMNS, *IDENTIFIER_COLUMNS])


def approx_frequent_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Find the most frequent category levels (heavy hitters).

    These are the hot keys that would skew a join or aggregation. ``approx_rows`` is the estimated
    row count of each.

    Reports every level with at least 1 percent of the rows, and none with less than 0.5 percent.
    """
    return frequent_levels(
        read_table(spark, tables, PAST_VISITS), CATEGORY_COLUMNS, share=0.0075
    )


def approx_split_points(spark: SparkSession, tables: str, bins: int = 32) -> DataFrame:
    """Compute approximate quantiles that divide each continuous feature into equal-frequency bins.

    Tree models only need to try these cut points as split thresholds. Returns one row per feature
    and ``cut_no``. Cut points are observed values, so a frequent value can appear several times.
    """
    return split_points(
        read_table(spark, tables, PAST_VISITS), _CONTINUOUS_FEATURES, bins
    )

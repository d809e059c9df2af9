"""Correlation analysis and correlation-based feature selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from stopcast.operators.columns import keep_columns, numeric_columns, other_columns
from stopcast.operators.correlation import (
    SELECTION_THRESHOLD,
    correlate_all,
    correlate_levels,
    correlate_with_target,
    target_correlations,
)
from stopcast.operators.one_hot import indicator_name
from stopcast.schema import CATEGORY_COLUMNS, KEY, MODEL_FEATURES, ROW_ID, TARGET
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import (
    PAST_VISITS,
    RAW_VISITS,
    read_table,
    create_local_table,
    spread,
)


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations of the raw visit columns, parsed as numbers, for a heatmap.

    Returns one row per ordered column pair, computed over the ``n_pairs`` visits with a numeric
    value in both columns. The correlation is null if either column is constant over those visits.
    """
    raw_df = spread(read_table(spark, tables, RAW_VISITS))
    return correlate_all(raw_df, other_columns(raw_df, [ROW_ID]))


def select_by_correlation(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    threshold: float = SELECTION_THRESHOLD,
) -> DataFrame:
    """Select numeric columns whose absolute correlation with boardings exceeds the threshold.

    Returns one row per candidate with its correlation and, if selected, its ``feature_index``.
    Each correlation uses only visits where both the candidate and the target are present.

    Writes the row ID, key, selected columns and target to the ``selected_visits`` table.
    """
    visits = read_table(spark, tables, PAST_VISITS)
    candidates = numeric_columns(visits, excluded=[ROW_ID, TARGET], flags=True)
    correlations = target_correlations(visits, candidates, TARGET)
    selected = [name for name in candidates if correlations[name].exceeds(threshold)]

    selected_df = keep_columns(visits, [ROW_ID, KEY, *selected, TARGET])
    OutputFolder(spark, output_dir).write_table("selected_visits", selected_df)
    feature_index = {name: position for position, name in enumerate(selected)}
    return create_local_table(
        spark,
        [
            (name, *correlations[name], name in feature_index, feature_index.get(name))
            for name in candidates
        ],
        "feature string, n_pairs long, correlation double, selected boolean, feature_index int",
    )


def select_indicators(
    spark: SparkSession, tables: str, threshold: float = SELECTION_THRESHOLD
) -> DataFrame:
    """Select one-hot indicators (line, station, etc.) by their correlation with boardings.

    Returns one row per category level in the labelled visits, with its row count, mean boardings
    and whether its absolute correlation exceeds the threshold, as in ``select_by_correlation``.
    """
    visits = read_table(spark, tables, PAST_VISITS)
    return correlate_levels(visits, CATEGORY_COLUMNS, TARGET).select(
        indicator_name("source_column", "level").alias("feature"),
        "n_rows",
        "mean_up",
        "correlation",
        coalesce(F.abs("correlation") > threshold, lit(False)).alias("selected"),
    )


def correlations_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each feature's per-line and network-wide correlations with boardings.

    A correlation may hold within every line but vanish in aggregate, or vice versa. Returns one row
    per line and feature; visits with a null ``line_id`` form their own group.
    """
    visits = read_table(spark, tables, PAST_VISITS)
    features = ["station_index", *MODEL_FEATURES]
    network_correlations = correlate_with_target(visits, features, TARGET).select(
        "feature", col("correlation").alias("network_correlation")
    )
    return (
        correlate_with_target(visits, features, TARGET, by=["line_id"])
        .join(broadcast(network_correlations), "feature")
        .select("line_id", "feature", "n_pairs", "correlation", "network_correlation")
    )

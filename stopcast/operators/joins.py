"""Joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from stopcast.cluster import limit_partitions
from stopcast.operators.sketches import frequent_values

# A key is hot if it meets both the minimum row fraction and the minimum row count.
_HOT_KEY_MIN_FRACTION = 0.002
_HOT_KEY_MIN_ROWS = 500


def find_hot_keys(table: DataFrame, join_key: str) -> list:
    """Return the most frequent key values. The frequency threshold limits them to 1,000."""
    (key_counts,) = (
        limit_partitions(table)
        .agg(frequent_values(join_key, _HOT_KEY_MIN_FRACTION))
        .first()
    )
    return [value for value, count in key_counts if count >= _HOT_KEY_MIN_ROWS]


def join_lookup(
    table: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``table`` to a lookup table of any size with one row per key.

    Rows with a hot or null key use a broadcast join against the few matching lookup rows.
    Only the remaining rows are shuffled. Both inputs are scanned more than once, so materialise
    them first if they are expensive to compute.
    """
    is_hot_key = col(join_key).isin(find_hot_keys(table, join_key))
    broadcast_join_df = table.filter(is_hot_key | col(join_key).isNull()).join(
        broadcast(lookup.filter(is_hot_key)), join_key, how
    )
    shuffle_join_df = table.filter(~is_hot_key & col(join_key).isNotNull()).join(
        lookup, join_key, how
    )
    return shuffle_join_df.unionByName(broadcast_join_df)


def outer_join_labels(
    features: DataFrame, labels: DataFrame, join_key: str
) -> DataFrame:
    """Full outer join features and labels, each with one row per key.

    ``side`` holds the match status: ``both``, ``features_only`` or ``label_only``.
    """
    joined_df = features.withColumn("_features", lit(True)).join(
        labels.withColumn("_label", lit(True)), join_key, "full"
    )
    match_status = (
        when(col("_label").isNull(), "features_only")
        .when(col("_features").isNull(), "label_only")
        .otherwise("both")
    )
    return joined_df.withColumn("side", match_status).drop("_features", "_label")

"""Jobs that join new visits with late-arriving boarding counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.operators.cleaning import nullify_non_finite
from stopcast.operators.joins import outer_join_labels, join_lookup
from stopcast.operators.labels import winning_counts
from stopcast.schema import KEY, LOAD, ROW_ID, TARGET
from stopcast.sources.tables import COUNTS, PENDING_VISITS, read_table


def align_features_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join new visits with their latest boarding counts.

    Returns one row per row ID. ``side`` is ``both`` for a match, ``features_only`` for a visit with
    no count yet, or ``label_only`` for a count with no matching visit. Null counts are ignored.
    """
    visit_cols = [KEY, "line_id", "station_id", LOAD]
    visits = nullify_non_finite(
        read_table(spark, tables, PENDING_VISITS).select(ROW_ID, *visit_cols)
    )
    counts = winning_counts(read_table(spark, tables, COUNTS))
    return outer_join_labels(visits, counts, ROW_ID).select(
        ROW_ID, "side", *visit_cols, TARGET
    )


def attach_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Add the visit key to each count that matches a visit, keeping duplicates and recounts.

    Counts reference visits only by row ID, a surrogate key internal to these tables.
    """
    visit_keys = read_table(spark, tables, PENDING_VISITS).select(ROW_ID, KEY)
    counts = read_table(spark, tables, COUNTS)
    return join_lookup(counts, visit_keys, ROW_ID).select(
        "count_id", ROW_ID, KEY, TARGET
    )

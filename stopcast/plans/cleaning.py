"""Jobs that profile and remove missing values and duplicates in past visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, pmod, try_divide, when

from stopcast.functions.times import is_clock_time
from stopcast.operators.cleaning import (
    count_copies,
    count_nulls,
    digest,
    nullify_non_finite,
    profile_nulls,
)
from stopcast.operators.columns import other_columns
from stopcast.operators.features import training_rows
from stopcast.operators.joins import find_hot_keys
from stopcast.schema import KEY, ROW_ID, TARGET
from stopcast.sources.inputs import load_visits
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import PAST_VISITS, read_table

# Much larger than the shuffle partition count, so a salted hot key spreads over all partitions.
_HOT_KEY_SALT_BUCKETS = 1 << 20


def missing_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count each column's missing values and the rows where only that column is missing.

    Training drops rows with any missing value, even in an unused column. ``n_sole_gap`` is the
    number of rows that ignoring the column would recover.
    """
    visits_df = read_table(spark, tables, PAST_VISITS)
    return profile_nulls(visits_df, other_columns(visits_df, [ROW_ID]))


def drop_duplicate_rows(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate visits, keeping the first occurrence of each and counting its copies.

    Duplicates match on every column except ``row_id``. Rows that only share a key are all kept.

    Writes the deduplicated rows, with all columns and ``n_copies``, to ``distinct_visits``.
    ``source`` may also be a Parquet table, such as that output, or a CSV with a header.
    """
    deduplicated_df = count_copies(
        load_visits(spark, source, PAST_VISITS).drop("n_copies")
    )
    stored_df = OutputFolder(spark, output_dir).write_table(
        "distinct_visits", deduplicated_df
    )
    return stored_df.select(ROW_ID, KEY, TARGET, "n_copies")


def clean_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Return all columns of the training visits: complete, deduplicated and with valid times."""
    return training_rows(read_table(spark, tables, PAST_VISITS))


def _filter_duplicate_keys(visits_df: DataFrame) -> DataFrame:
    """Return rows with a duplicate key. Hot keys are known duplicates and are salted by row id."""
    is_hot = col(KEY).isin(find_hot_keys(visits_df, KEY))
    salt = pmod(F.hash(ROW_ID), when(is_hot, _HOT_KEY_SALT_BUCKETS).otherwise(1))
    n_rows = count("*").over(Window.partitionBy(KEY, salt))
    return (
        visits_df.withColumn("_shared", is_hot | (n_rows > 1))
        .filter("_shared")
        .drop("_shared")
    )


def repeated_keys(spark: SparkSession, tables: str) -> DataFrame:
    """List duplicate output keys with their number of distinct row versions.

    Predictions are submitted by key, so a duplicate key is ambiguous. One version means exact
    duplicates; with more, ``min_up`` and ``max_up`` show whether the boarding counts conflict.
    """
    visits_df = nullify_non_finite(
        read_table(spark, tables, PAST_VISITS).dropna(subset=[KEY])
    )
    row_hash = digest(visits_df, other_columns(visits_df, [ROW_ID, KEY, TARGET])).alias(
        "details"
    )
    versions_df = count_copies(
        _filter_duplicate_keys(visits_df.select(ROW_ID, KEY, TARGET, row_hash))
    )
    return (
        versions_df.groupBy(KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min(ROW_ID).alias("first_row_id"),
            F.min(TARGET).alias("min_up"),
            F.max(TARGET).alias("max_up"),
        )
        .filter("n_rows > 1")
    )


def cleaning_losses_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Report rows dropped by each cleaning rule and mean boardings before and after, per bus line.

    A row is attributed to the first rule it fails: incomplete, duplicate, then invalid time.
    """
    visits_df = nullify_non_finite(read_table(spark, tables, PAST_VISITS))
    columns = other_columns(visits_df, [ROW_ID])
    # Incomplete rows need no deduplication, so a null hash collapses them into a few groups per line.
    row_hash = when(count_nulls(columns) == 0, digest(visits_df, columns)).alias(
        "version"
    )
    valid_time = is_clock_time("arrival_time").alias("timed")
    versions_df = visits_df.groupBy("line_id", row_hash, valid_time, TARGET).agg(
        count("*").alias("copies")
    )
    is_complete = col("version").isNotNull()
    is_valid = is_complete & col("timed")
    boardings = col(TARGET).cast("double") * col("copies")
    n_targets = when(col(TARGET).isNotNull(), col("copies"))
    return versions_df.groupBy("line_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(when(is_complete, 0).otherwise(col("copies"))).alias("n_incomplete"),
        F.sum(when(is_complete, col("copies") - 1).otherwise(0)).alias("n_repeated"),
        count_if(is_complete & ~is_valid).alias("n_bad_time"),
        count_if(is_valid).alias("n_kept"),
        try_divide(F.sum(boardings), F.sum(n_targets)).alias("mean_up_before"),
        avg(when(is_valid, col(TARGET))).alias("mean_up_kept"),
    )

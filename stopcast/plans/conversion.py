"""Jobs that infer and cast column types for an untyped spreadsheet export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stopcast.operators.coercion import (
    profile_types,
    to_floats,
    to_numbers,
    with_inferred_types,
)
from stopcast.operators.columns import as_text, keep_columns, other_columns
from stopcast.schema import KEY, ROW_ID, TARGET, TEXT_COLUMNS
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import RAW_VISITS, read_table, create_local_table, spread


def _read_raw_visits(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, RAW_VISITS))


def infer_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the schema of the raw visits by counting each column's values by type.

    Returns one row per column with its missing, integer, decimal, boolean and text counts. All
    values are scanned, because a single mismatch can change the ``inferred_type``.
    """
    raw_df = _read_raw_visits(spark, tables)
    return profile_types(raw_df, other_columns(raw_df, [ROW_ID]))


def cast_to_inferred_types(spark: SparkSession, tables: str) -> DataFrame:
    """Cast each column to a type that fits all its values, so that no data is lost.

    A column with even one unparseable value stays a string; ``infer_types`` identifies these.
    """
    raw_df = _read_raw_visits(spark, tables)
    return with_inferred_types(raw_df, other_columns(raw_df, [ROW_ID]))


def coerce_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Coerce all columns except the row id and key to numeric; unparseable values become null.

    Booleans become 1 and 0. No row or column is dropped, so a text column becomes all null.
    """
    raw_df = _read_raw_visits(spark, tables)
    return to_numbers(raw_df, other_columns(raw_df, [ROW_ID, KEY]))


def coerce_float32(spark: SparkSession, tables: str) -> DataFrame:
    """Cast all columns except the row id and the seven text columns to 32-bit floats.

    This halves numeric storage but keeps only about seven significant digits, even for long ids.
    Unparseable values and numbers that overflow a float become null.
    """
    raw_df = as_text(_read_raw_visits(spark, tables), TEXT_COLUMNS)
    return to_floats(raw_df, other_columns(raw_df, [ROW_ID, *TEXT_COLUMNS]))


def drop_empty_columns(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Drop columns with no numeric values and report how many values are lost to coercion.

    Returns one row per candidate feature with its numeric, blank and unparseable value counts, and
    its ``feature_index`` if it is kept.

    Writes the row id, key, target and retained features to ``pruned_visits``.
    """
    raw_df = _read_raw_visits(spark, tables)
    candidate_cols = other_columns(raw_df, [ROW_ID, KEY, TARGET])
    n_numeric = expr("n_integer + n_decimal + n_boolean")
    profile_df = profile_types(raw_df, candidate_cols).select(
        "column_name", n_numeric, "n_missing", "n_text"
    )
    counts = {name: type_counts for name, *type_counts in profile_df.collect()}
    features = [name for name in candidate_cols if counts[name][0]]

    pruned_df = to_numbers(
        keep_columns(raw_df, [ROW_ID, KEY, TARGET, *features]), [TARGET, *features]
    )
    OutputFolder(spark, output_dir).write_table("pruned_visits", pruned_df)
    indices = {name: idx for idx, name in enumerate(features)}
    return create_local_table(
        spark,
        [
            (name, *counts[name], name in indices, indices.get(name))
            for name in candidate_cols
        ],
        "column_name string, n_numbers long, n_blank long, n_lost long, kept boolean, "
        "feature_index int",
    )

"""Missing-value handling and row deduplication.

Null, NaN and infinite values all count as missing. Strings are compared without normalisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from stopcast.functions.numbers import to_number
from stopcast.functions.sql_text import quoted
from stopcast.operators.columns import keep_columns, other_columns, summarise_columns
from stopcast.schema import ROW_ID
from stopcast.validation import require_columns


def nullify_non_finite(table: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    float_fields = [
        f for f in table.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    return table.withColumns(
        {f.name: to_number(f).cast(f.dataType) for f in float_fields}
    )


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def digest(table: DataFrame, columns: Sequence[str]) -> Column:
    """Hash string, numeric and boolean columns for comparison (SHA-256 truncated to 128 bits).

    Strings are length-prefixed so they cannot be confused with null or an adjacent value. As in
    ``groupBy``, null equals null and -0.0 equals 0.0.
    """

    def serialise_field(field: StructField) -> str:
        value_sql = quoted(field.name)
        if isinstance(field.dataType, StringType):
            value_sql = f"concat(octet_length({value_sql}), ':', {value_sql})"
        elif isinstance(field.dataType, FloatType | DoubleType):
            value_sql = f"{value_sql} + 0"
        return f"coalesce(string({value_sql}), '')"

    fields_sql = ", ".join(serialise_field(table.schema[name]) for name in columns)
    return expr(f"unhex(left(sha2(concat_ws(',', {fields_sql}), 256), 32))")


def drop_incomplete(table: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any ``subset`` column (all columns by default)."""
    columns = table.columns if subset is None else subset
    require_columns(table, columns)
    not_null_sql = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return nullify_non_finite(table).filter(not_null_sql or "true")


def count_copies(table: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest ID and adding ``n_copies``.

    Partial aggregation combines duplicates within each task, so frequent rows do not cause skew.
    """
    require_columns(table, [ROW_ID])
    deduplicated_df = (
        nullify_non_finite(table)
        .groupBy(*map(quoted, other_columns(table, [ROW_ID])))
        .agg(F.min(ROW_ID).alias(ROW_ID), count("*").alias("n_copies"))
    )
    return keep_columns(deduplicated_df, [*table.columns, "n_copies"])


def drop_duplicate_rows(table: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the one with the lowest ``row_id``."""
    return count_copies(table).drop("n_copies")


def profile_nulls(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report how often each column is missing, and how often it is the row's only missing value."""
    counted_df = nullify_non_finite(table).withColumn("_gaps", count_nulls(columns))
    null_counts_df = counted_df.withColumns(
        {c: expr(f"if({quoted(c)} IS NULL, _gaps, 0)") for c in columns}
    )
    return summarise_columns(
        null_counts_df,
        columns,
        expr("count_if(value > 0) AS n_missing"),
        expr("try_divide(count_if(value > 0), count(value)) AS missing_share"),
        expr("count_if(value = 1) AS n_sole_gap"),
    )

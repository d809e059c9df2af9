"""Column selection, and unpivoting for per-column summaries.

Unpivoting and grouping by column summarises any number of columns in one scan, and keeps the size
of the generated code independent of the column count. Values are partially aggregated before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import BooleanType, NumericType

from stopcast.functions.sql_text import column_array, quoted, string_literal_array
from stopcast.validation import require_columns

# SQL expression for the input row count, for use in ``summarise_columns`` aggregates.
ROW_COUNT_SQL = "count(_is_row)"


def keep_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any is missing."""
    require_columns(table, names)
    return table.selectExpr(*map(quoted, names))


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, raising an error if any is missing."""
    require_columns(table, names)
    return table.drop(*names)


def other_columns(table: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names not in ``excluded``, in schema order."""
    return [name for name in table.columns if name not in excluded]


def numeric_columns(
    table: DataFrame, excluded: Collection[str] = (), flags: bool = False
) -> list[str]:
    """Return the numeric column names, including boolean columns if ``flags`` is set."""
    allowed_types = (NumericType, BooleanType) if flags else NumericType
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, allowed_types) and field.name not in excluded
    ]


def cells(
    table: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into ``(*keep, column_name, value)`` rows."""
    require_columns(table, [*keep, *names])
    id_columns = list(map(quoted, keep))
    if not names:
        return table.selectExpr(
            *id_columns, "'' AS column_name", "double(NULL) AS value"
        ).filter("false")
    return table.unpivot(id_columns, list(map(quoted, names)), "column_name", "value")


def summarise_columns(
    table: DataFrame,
    names: Sequence[str],
    *aggregates: Column,
    cell: Column | None = None,
) -> DataFrame:
    """Return one row per column, with ``column_name`` and the given aggregates over ``value``.

    The columns must share a type. ``cell`` is an optional expression over ``value``, applied
    before aggregating. The aggregates also receive one null padding row, so an empty input still
    produces a row for every column.
    """
    input_df = keep_columns(table, names).withColumn("_is_row", lit(True))
    padding_df = table.sparkSession.sql("SELECT boolean(NULL) AS _is_row")
    unpivoted_df = input_df.unionByName(
        padding_df, allowMissingColumns=True
    ).selectExpr("_is_row", f"posexplode({column_array(names)}) AS (_at, value)")
    if cell is not None:
        unpivoted_df = unpivoted_df.withColumn("value", when(col("_is_row"), cell))
    name_col = expr(f"{string_literal_array(names)}[_at] AS column_name")
    return (
        unpivoted_df.groupBy("_at").agg(*aggregates).select(name_col, "*").drop("_at")
    )


def levels(
    table: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null values, cast to strings, into ``(*keep, source_column, level)`` rows."""
    return (
        cells(as_text(table, names), names, keep)
        .filter("value IS NOT NULL")
        .withColumnsRenamed({"column_name": "source_column", "value": "level"})
    )


def as_text(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the given columns to strings, preserving nulls."""
    require_columns(table, names)
    return table.withColumns({name: expr(f"string({quoted(name)})") for name in names})

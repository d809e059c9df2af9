"""Column type conversion: numeric coercion, declared types and type inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

from stopcast.functions import numbers
from stopcast.functions.sql_text import quoted, string_literal_array
from stopcast.operators.columns import summarise_columns
from stopcast.validation import require_columns

_PARSERS = {
    "bigint": numbers.parse_integer,
    "double": numbers.parse_decimal,
    "boolean": numbers.parse_flag,
    "string": numbers.without_missing_tokens,
}
_CELL_KINDS = ("missing", "integer", "decimal", "boolean", "text")


def to_numbers(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to finite doubles; unparseable values become null."""
    require_columns(table, columns)
    schema = table.schema
    return table.withColumns(
        {name: numbers.to_number(schema[name]) for name in columns}
    )


def to_floats(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast like ``to_numbers``, but to 32-bit floats, even if precision is lost."""
    require_columns(table, columns)
    schema = table.schema
    return table.withColumns(
        {name: numbers.to_float32(schema[name]) for name in columns}
    )


def apply_types(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as bigint, double, boolean or string; invalid values become null."""
    require_columns(table, types)
    return table.withColumns(
        {name: _PARSERS[dtype](name) for name, dtype in types.items()}
    )


def conform_types(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Run ``apply_types`` on string columns whose expected type is not string.

    Also accepts ``3.0`` as a bigint, since many tools export nullable integers that way.
    """
    actual_types = dict(table.dtypes)
    casts = {
        name: dtype
        for name, dtype in types.items()
        if actual_types.get(name) == "string" != dtype
    }
    without_zero_fraction = {
        name: regexp_replace(quoted(name), r"\.0* *\z", "")
        for name, dtype in casts.items()
        if dtype == "bigint"
    }
    return apply_types(table.withColumns(without_zero_fraction), casts)


def _inferred_type() -> Column:
    return expr("""CASE WHEN n_text > 0 THEN 'string'
                WHEN n_boolean > 0 THEN if(n_integer + n_decimal = 0, 'boolean', 'string')
                WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
                ELSE 'double' END""")


def profile_types(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each string column's values by type and infer the narrowest type that fits them all.

    A single mismatched value widens the type. A column with only missing values is a double.
    """
    counts = [expr(f"count_if(value = '{kind}') AS n_{kind}") for kind in _CELL_KINDS]
    profile_df = summarise_columns(
        table, columns, *counts, cell=numbers.cell_kind("value")
    )
    return profile_df.select(
        "column_name",
        expr(
            f"int(array_position({string_literal_array(columns)}, column_name)) AS position"
        ),
        *profile_df.columns[1:],
        _inferred_type().alias("inferred_type"),
    )


def with_inferred_types(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns to the types inferred by ``profile_types``."""
    profile = profile_types(table, columns).collect()
    return apply_types(table, {row.column_name: row.inferred_type for row in profile})

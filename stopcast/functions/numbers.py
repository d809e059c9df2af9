"""Strict parsing of numbers and booleans from raw data. Missing values are always null, never NaN.

Spark's built-in casts are too permissive: they accept ``1d``, ``0x1p3``, ``NaN`` and ``yes``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from stopcast.functions.sql_text import double, quoted, string_literal_array

# Strings that are treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null", "None")

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_BOOLEAN_PATTERN = r"^ *+(?i:true|false) *\z"
_MAX_BIGINT = 2**63 - 1


def _finite_or_null(expr: str) -> str:
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate the expression only once.
    return f"nanvl({expr} + {expr} * 0, NULL)"


def _is_missing_token(expr: str) -> str:
    return f"array_contains({string_literal_array(MISSING_TOKENS)}, {expr})"


def _parse_integer_sql(expr: str) -> str:
    return f"if({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({expr} AS bigint), NULL)"


def _parse_decimal_sql(expr: str, otherwise: str = "NULL") -> str:
    return f"if({expr} RLIKE r'{_DECIMAL_PATTERN}', double({expr}), {otherwise})"


def _parse_boolean_sql(expr: str) -> str:
    return f"if({expr} RLIKE r'{_BOOLEAN_PATTERN}', length(trim({expr})) = length('true'), NULL)"


def without_missing_tokens(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    column = quoted(name)
    return F.expr(f"if({_is_missing_token(column)}, NULL, {column})")


def parse_integer(name: str) -> Column:
    """Parse ASCII digits with optional sign and space padding as a bigint; null if invalid."""
    return F.expr(_parse_integer_sql(quoted(name)))


def parse_decimal(name: str) -> Column:
    """Parse a space-padded finite decimal such as ``2.``, ``.5`` or ``1E+01``; null if invalid."""
    return F.expr(_finite_or_null(_parse_decimal_sql(quoted(name))))


def parse_flag(name: str) -> Column:
    """Parse space-padded, case-insensitive ``true`` or ``false`` as a boolean; null if invalid."""
    return F.expr(_parse_boolean_sql(quoted(name)))


def cell_kind(name: str) -> Column:
    """Infer a string's type as the first match of missing, integer, decimal, boolean or text."""
    column = quoted(name)
    return F.expr(
        f"CASE WHEN {column} IS NULL OR {_is_missing_token(column)} THEN 'missing' "
        f"WHEN {_parse_integer_sql(column)} IS NOT NULL THEN 'integer' "
        f"WHEN {_finite_or_null(_parse_decimal_sql(column))} IS NOT NULL THEN 'decimal' "
        f"WHEN {_parse_boolean_sql(column)} IS NOT NULL THEN 'boolean' "
        "ELSE 'text' END"
    )


def flag_bit(field: StructField) -> Column:
    """Encode a boolean or string flag as 1 if true and 0 otherwise, including for null."""
    column = quoted(field.name)
    flag = (
        _parse_boolean_sql(column)
        if isinstance(field.dataType, StringType)
        else f"boolean({column})"
    )
    return F.expr(f"int({flag} <=> true)")


def _parse_number_sql(field: StructField, sql_type: str = "double") -> str:
    expr = quoted(field.name)
    if isinstance(field.dataType, StringType):
        expr = _parse_decimal_sql(expr, otherwise=f"double({_parse_boolean_sql(expr)})")
    elif isinstance(field.dataType, IntegralType | BooleanType):
        return f"{sql_type}({expr})"
    elif not isinstance(field.dataType, NumericType):
        return f"{sql_type}(NULL)"
    return _finite_or_null(f"{sql_type}({expr})")


def to_number(field: StructField) -> Column:
    """Convert any column to a finite double. Booleans become 1 or 0, other non-numbers null."""
    return F.expr(_parse_number_sql(field))


def z_score(field: StructField, mean: float | None, stddev: float) -> Column:
    """Standardize the result of ``to_number``; return 0 if the value or the mean is missing."""
    if mean is None:
        return F.expr(double(0))
    centred = f"{_parse_number_sql(field)} - {double(mean)}"
    return F.expr(f"coalesce(try_divide({centred}, {double(stddev)}), 0)")


def to_float32(field: StructField) -> Column:
    """Convert like ``to_number``, but to the nearest 32-bit float; null if out of range."""
    return F.expr(f"float({_parse_number_sql(field, 'float')})")


def safe_multiply(left: str, right: str) -> Column:
    """Multiply two double columns; return null on overflow or if either operand is null."""
    return F.expr(_finite_or_null(f"({quoted(left)} * {quoted(right)})"))


def to_passengers(name: str) -> Column:
    """Convert a raw prediction to a passenger count: round half to even and clip negatives to 0.

    A missing prediction yields null rather than 0.
    """
    prediction = f"nanvl({quoted(name)}, NULL)"
    return F.expr(
        f"CASE WHEN {prediction} < 0 THEN 0L "
        f"WHEN {prediction} >= {_MAX_BIGINT} THEN {_MAX_BIGINT} "
        f"ELSE bigint(rint({prediction})) END"
    )


def aggregate_with_safe_scale(name: str, aggregate: Callable[[str, str], str]) -> str:
    """Build SQL for ``aggregate(value, scale)``, scaled so that squared values do not overflow.

    Both variants are computed in one scan, and each group selects one based on its magnitude.
    """
    scaled = aggregate(f"({name} / 1e170D)", "1e170D")
    unscaled = aggregate(name, "1D")
    return f"if(greatest(max({name}), -double(min({name}))) > 1e100D, {scaled}, {unscaled})"

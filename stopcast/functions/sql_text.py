"""Helpers for rendering Spark SQL identifiers and literals.

Expressions repeated across many columns are built as SQL strings, which take a single JVM call
rather than one call per operator.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name; names from file headers and category levels may have any character."""
    return "`" + name.replace("`", "``") + "`"


def column_array(names: Iterable[str]) -> str:
    """Build a SQL array expression from the given columns."""
    return f"array({', '.join(map(quoted, names))})"


def text(value: str) -> str:
    """Build a SQL string literal, also escaping dollar signs to prevent variable substitution."""
    return "'" + "".join(f"\\u{ord(c):04x}" if c in "'\\$" else c for c in value) + "'"


def string_literal_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def double(value: float) -> str:
    """Build a SQL double constant that round-trips exactly."""
    return f"double('{float(value)!r}')"

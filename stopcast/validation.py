"""Input validation checks that fail fast with a descriptive error message."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when the input is invalid for the requested job."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`InputError` if any of ``columns`` is missing from the DataFrame."""
    existing_cols = set(df.columns)
    missing_cols = [
        name for name in dict.fromkeys(columns) if name not in existing_cols
    ]
    if missing_cols:
        raise InputError(f"the input lacks these columns: {', '.join(missing_cols)}")


def require_rows(df: DataFrame) -> None:
    """Raise :class:`InputError` if the DataFrame is empty."""
    if df.isEmpty():
        raise InputError("the input is empty")

"""Mean imputation and z-score standardization, fitted on one DataFrame and applicable to others."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from stopcast.functions.numbers import z_score
from stopcast.functions.sql_text import double, quoted
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import ROW_COUNT_SQL, summarise_columns
from stopcast.validation import require_columns

_OVERFLOW_SCALE = 2.0**600


class ColumnStats(NamedTuple):
    """A column's mean and its population standard deviation after mean imputation.

    A constant column has deviation 1. An all-null column has deviation 1 and no mean.
    """

    n_rows: int
    n_values: int
    mean: float | None
    deviation: float


def exact_mean(column: str) -> Column:
    """Return the mean clamped to [min, max], so a constant column has no rounding error."""
    value = quoted(column)
    return expr(f"least(greatest(avg({value}), min({value})), max({value}))")


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], scale: float = 1
) -> dict[str, ColumnStats]:
    stddev_sql = f"sqrt(var_pop(value) * try_divide(count(value), {ROW_COUNT_SQL}))"
    summary_df = summarise_columns(
        df,
        columns,
        expr(ROW_COUNT_SQL),
        count("value"),
        exact_mean("value") * scale,
        expr(f"if(min(value) < max(value), {stddev_sql} * {double(scale)}, 1)"),
        cell=expr(f"value * {double(1 / scale)}"),
    )
    return {name: ColumnStats(*stats) for name, *stats in summary_df.collect()}


@dataclass(frozen=True)
class Scaler:
    """Fitted per-column statistics. Applying them requires only a projection."""

    stats: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Coerce the columns to numeric and compute their statistics in one scan.

        Columns whose squared values overflow are scaled down and scanned again.
        """
        numeric_df = to_numbers(df, columns)
        stats = _compute_column_stats(numeric_df, columns)
        if overflow_cols := [
            name for name in columns if not math.isfinite(stats[name].deviation)
        ]:
            stats |= _compute_column_stats(numeric_df, overflow_cols, _OVERFLOW_SCALE)
        return cls({name: stats[name] for name in columns})

    def non_empty(self, columns: Sequence[str]) -> list[str]:
        """Return the given columns that had at least one numeric value during fitting."""
        return [name for name in columns if self.stats[name].n_values]

    def only(self, columns: Sequence[str]) -> Scaler:
        """Return a scaler restricted to the given columns."""
        return Scaler({name: self.stats[name] for name in columns})

    def z_scores(self, df: DataFrame) -> dict[str, Column]:
        """Return a z-score expression for each fitted column. Missing values map to 0."""
        require_columns(df, self.stats)
        return {
            name: z_score(df.schema[name], stats.mean, stats.deviation)
            for name, stats in self.stats.items()
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values with the fitted column mean, if there is one."""
        imputed_cols = {
            name: expr(f"coalesce({quoted(name)}, {double(stats.mean)})")
            for name, stats in self.stats.items()
            if stats.mean is not None
        }
        return to_numbers(df, list(self.stats)).withColumns(imputed_cols)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores, which are never null."""
        return df.withColumns(self.z_scores(df))

    def to_dict(self) -> dict:
        """Return the statistics as a JSON-serializable dict."""
        return {name: stats._asdict() for name, stats in self.stats.items()}

    @classmethod
    def from_dict(cls, data: Mapping) -> Scaler:
        """Deserialize a scaler from the output of ``to_dict``."""
        return cls({name: ColumnStats(**stats) for name, stats in data.items()})

"""Label visits with boarding counts, and deduplicate late-arriving counts and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from stopcast.functions.numbers import to_number
from stopcast.operators.columns import keep_columns
from stopcast.operators.ordering import latest_per_key
from stopcast.schema import KEY, ROW_ID, TARGET
from stopcast.validation import require_columns

# Sort columns for selecting the latest record; null timestamps sort as oldest.
COUNT_ORDER = ("counted_at", "count_id")
REPORT_ORDER = ("reported_at", ROW_ID)


def filter_labelled(visits: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the visits with a valid numeric target."""
    require_columns(visits, [target])
    return visits.filter(to_number(visits.schema[target]).isNotNull())


def winning_counts(counts: DataFrame, *extra: Column) -> DataFrame:
    """Return the latest of each visit's non-null counts, plus ``extra`` aggregates over them."""
    valid_df = keep_columns(counts, [ROW_ID, *COUNT_ORDER, TARGET]).dropna(
        subset=[ROW_ID, TARGET]
    )
    return latest_per_key(valid_df, ROW_ID, COUNT_ORDER, *extra)


def with_counts(visits: DataFrame, counts: DataFrame, how: str = "inner") -> DataFrame:
    """Label visits with their latest non-null count. A left join keeps unmatched visits."""
    return visits.join(winning_counts(counts).select(ROW_ID, TARGET), ROW_ID, how)


def current_reports(visits: DataFrame) -> DataFrame:
    """Return the latest report for each visit key, dropping reports with a null key."""
    return latest_per_key(visits.dropna(subset=[KEY]), KEY, REPORT_ORDER)

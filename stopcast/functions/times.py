"""Time-of-day and date expressions. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    regexp_extract,
    regexp_replace,
    rpad,
    trim,
    when,
)

from stopcast.functions.sql_text import quoted

# H:MM or H:MM:SS on a 24-hour clock, with optional space padding.
_CLOCK_TIME_PATTERN = r"^ *+(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])? *\z"
_DATE_PREFIX_PATTERN = r"^ *+([0-9]{4}-[0-9]{2}-[0-9]{2})[ T](?=[0-9])"
_SECONDS_PER_DAY = 86_400


def is_clock_time(name: str) -> Column:
    """Check for a valid time of day. ``24:10:00``, ``07:61:00`` and null all return false."""
    return expr(f"coalesce({quoted(name)} RLIKE r'{_CLOCK_TIME_PATTERN}', false)")


def clock_hour(name: str) -> Column:
    """Extract the hour (0-23) from a time string; return null if the time is invalid."""
    return when(
        is_clock_time(name), expr(f"int(substring_index({quoted(name)}, ':', 1))")
    )


def clock_text(name: str) -> Column:
    """Normalize a time string to ``HH:MM:SS``; return null if the time is invalid."""
    zero_padded = regexp_replace(trim(quoted(name)), "^(?=[0-9]:)", "0")
    return when(is_clock_time(name), rpad(zero_padded, len("HH:MM:SS"), ":00"))


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp. Timestamps without a time zone are treated as UTC."""
    column = quoted(name)
    days = f"floor(unix_seconds(CAST({column} AS timestamp_ltz)) / {_SECONDS_PER_DAY})"
    return expr(
        f"if(typeof({column}) = 'timestamp_ntz', date({column}), date_from_unix_date(int({days})))"
    )


def strip_date_prefix(name: str) -> Column:
    """Strip a valid leading ``YYYY-MM-DD`` and its space or ``T`` separator, if present."""
    date_part = regexp_extract(quoted(name), _DATE_PREFIX_PATTERN, 1).try_cast("date")
    time_part = regexp_replace(quoted(name), _DATE_PREFIX_PATTERN, "")
    return when(date_part.isNotNull(), time_part).otherwise(col(quoted(name)))

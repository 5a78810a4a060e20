"""Date parsing and arithmetic for ERP data. All helpers are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from millrace.functions.text import column_as_string

# Sentinel dates that the ERP uses for "not yet" and "never".
MIN_DATE = date(1, 1, 1)
MAX_DATE = date(9999, 12, 31)

_DATE_PATTERN = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"
_SECONDS_PER_DAY = 86_400


def day(value: date) -> Column:
    """Create a date literal. The value is passed as a string to avoid calendar rebasing of very old dates."""
    return lit(value.isoformat()).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start).cast("long")


def month_start(value: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(value, "month")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def parse_day(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` or `YYYYMMDD` format, returning null if it is invalid."""
    return when(
        text.rlike(_DATE_PATTERN),
        regexp_replace(text, _DATE_PATTERN, "$1-$3-$4").try_cast("date"),
    )


def column_as_date(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp, numeric or string column to a date."""
    source_type = df.select(name).schema[0].dataType
    if isinstance(source_type, DateType | TimestampNTZType):
        return col(name).cast("date")
    if isinstance(source_type, TimestampType):
        return to_utc_date(name)
    return parse_day(column_as_string(df, name))

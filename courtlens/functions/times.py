"""Helpers for wall-clock timestamps, with no time zone or daylight saving.

Jobs work in *epoch seconds*: whole seconds since 1970-01-01 00:00:00 on the same wall clock.
Nothing here depends on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    weekday,
    when,
)
from pyspark.sql.types import TimestampNTZType

from courtlens.functions.text import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def date_to_epoch_seconds(day: date) -> int:
    """Return the start of ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


MIN_EPOCH_SECONDS = date_to_epoch_seconds(date.min)
MAX_EPOCH_SECONDS = date_to_epoch_seconds(date.max) + DAY


def exact_date(column: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid input."""
    text = as_column(column)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(column: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    text = as_column(column)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast(TimestampNTZType()),
    )


def to_moment(column: ColumnOrName) -> Column:
    """Convert a timestamp string to epoch seconds, or null if :func:`parse_strict_timestamp` rejects it."""
    return (parse_strict_timestamp(column) - _epoch()).cast("bigint")


def format_epoch_seconds(epoch_seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``. This is the inverse of :func:`to_moment`."""
    return timestamp_add("SECOND", epoch_seconds, _epoch()).cast("string")


def epoch_seconds_to_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a calendar date."""
    return date_from_unix_date(period(epoch_seconds, DAY).cast("int"))


def period(epoch_seconds: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the tumbling window of ``window_seconds`` that contains ``epoch_seconds``."""
    return floor(as_column(epoch_seconds) / window_seconds)


def hour_of_day(epoch_seconds: ColumnOrName) -> Column:
    """Extract the hour of day (0-23) from epoch seconds."""
    return pmod(period(epoch_seconds, HOUR), lit(24))


def format_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return as_column(timestamp).cast("date").cast("string")


def start_of_day(day: date) -> Column:
    """Return midnight as a timestamp literal. Comparisons with it are pushed down to Parquet and JDBC scans."""
    return lit(day.isoformat()).cast(TimestampNTZType())


def is_weekend(day: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5


def _epoch() -> Column:
    return start_of_day(date(1970, 1, 1))

"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    rpad,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(as_utc(dt))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def periods_between(start: Column, end: Column, period_seconds: int) -> Column:
    """Return the fractional number of periods from `start` to `end`."""
    return micros_between(start, end) / (period_seconds * MICROS_PER_SECOND)


def whole_periods_between(start: Column, end: Column, period_seconds: int) -> Column:
    """Return the number of whole periods from `start` to `end`, truncated toward zero."""
    return call_function(
        "div", micros_between(start, end), lit(period_seconds * MICROS_PER_SECOND)
    )


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC as `2023-05-25 08:30:00`, appending six microsecond digits only if nonzero."""
    micros = unix_micros(timestamp)
    formatted = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    padded = rpad(formatted, len("2023-05-25 08:30:00.000000"), "0")
    return when(micros % MICROS_PER_SECOND == 0, formatted).otherwise(padded)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")

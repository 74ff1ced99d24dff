"""Date and time helpers for UTC values stored as ``TIMESTAMP_NTZ``."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    expr,
    floor,
    substring_index,
    timestamp_add,
    when,
)

from ratingloop.functions.columns import as_column

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def is_valid_epoch(seconds: Column | str) -> Column:
    """Check whether epoch seconds fall in the years 1 to 9999. Epoch milliseconds usually do not."""
    return as_column(seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(
        is_valid_epoch(seconds),
        timestamp_add("SECOND", seconds, timestamp_literal(datetime(1970, 1, 1))),
    )


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date, or null if out of range."""
    days = floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")
    return when(is_valid_epoch(seconds), date_from_unix_date(days))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def is_within_lookback(
    timestamp: Column | str, lookback: timedelta, as_of: datetime
) -> Column:
    """Check whether a timestamp is strictly after ``as_of - lookback``. There is no upper bound."""
    return as_column(timestamp) > timestamp_literal(as_of - lookback)


def ceil_to_date(timestamp: Column | str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its own date."""
    return date_add(
        (as_column(timestamp) - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )


def format_to_minute(timestamp: Column | str) -> Column:
    """Format a timestamp to minute precision, like ``2024-01-30 09:05``."""
    # Avoid date_format, which converts through the session time zone and shifts timestamps in a DST gap.
    return substring_index(as_column(timestamp).cast("string"), ":", 2)

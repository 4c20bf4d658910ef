"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

MINUTE = 60
HOUR = 3600
DAY = 86400


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``step``, using 64-bit arithmetic."""
    long_value = as_column(value).cast("long")
    return long_value - pmod(long_value, lit(step))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_seconds(seconds)


def hour_start(seconds: Column | str) -> Column:
    return epoch_to_timestamp(floor_to(seconds, HOUR))


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / DAY).cast("int"))


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_utc_date(unix_seconds(timestamp))


def midnight(date: Column | str) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return unix_date(date).cast("long") * DAY


def arrival_epoch_seconds() -> Column:
    """Return ``arrived_at`` in epoch seconds, rounded down."""
    return unix_seconds("arrived_at")

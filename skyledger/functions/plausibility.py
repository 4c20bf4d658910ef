"""Data quality checks for readings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from skyledger.functions.clock import arrival_epoch_seconds

# Inclusive physical ranges. Units, in order: degrees, degrees, kelvin, hPa and percent.
VALID_RANGES = {
    "lon": (-180, 180),
    "lat": (-90, 90),
    "temp": (180, 340),
    "pressure": (500, 1100),
    "humidity": (1, 100),
}
# Allowed clock skew: how far a station's clock may run ahead of the broker's.
CLOCK_TOLERANCE_SECONDS = 60


def in_range(field: str) -> Column:
    """Check whether a field is within its valid range. Returns null for null input."""
    return col(field).between(*VALID_RANGES[field])


def null_if_out_of_range(field: str) -> Column:
    """Replace out-of-range values with null so that aggregates ignore them."""
    return when(in_range(field), col(field))


def has_valid_position() -> Column:
    """Check whether ``lon`` and ``lat`` are valid coordinates. NaN fails because it sorts above every number."""
    return in_range("lon") & in_range("lat")


def has_station_and_time() -> Column:
    """Check whether station id and event time are present. Loaders have written missing fields as both null and 0."""
    return (col("id") != 0) & (col("datetime") != 0)


def is_usable(field: str = "temp") -> Column:
    """Check whether a reading has a non-null station id and event time, and an in-range value for ``field``."""
    return col("id").isNotNull() & col("datetime").isNotNull() & in_range(field)


def is_within_clock_tolerance() -> Column:
    """Check whether a reading's event time is no later than its arrival time plus the allowed clock skew."""
    return col("datetime") <= arrival_epoch_seconds() + CLOCK_TOLERANCE_SECONDS

"""Temperature unit conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_subtract

from skyledger.functions.clock import as_column

# The measures tables store integer degrees, and their consumers expect 273 rather than 273.15.
KELVIN_OFFSET = 273


def to_celsius(kelvin: Column | str) -> Column:
    """Convert kelvin to integer degrees Celsius. Returns null on overflow so that one outlier cannot fail a stream."""
    return try_subtract(kelvin, lit(KELVIN_OFFSET))


def to_kelvin(celsius: Column | str) -> Column:
    """Convert degrees Celsius to kelvin as a 64-bit integer."""
    return as_column(celsius).cast("long") + KELVIN_OFFSET

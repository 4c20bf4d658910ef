"""Filter and deduplicate archived readings.

Deduplication uses aggregations, so duplicates are combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from skyledger.functions.clock import HOUR, floor_to
from skyledger.functions.plausibility import null_if_out_of_range, is_usable
from skyledger.sizing import aggregate_in_bounded_tasks


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``reading_id`` and ``columns``, dropping duplicates caused by retried loads."""
    return aggregate_in_bounded_tasks(
        readings.select("reading_id", *columns),
        ["reading_id"],
        lambda df: df.distinct(),
    )


def get_usable_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated readings with a station, timestamp and in-range temperature, plus any extra ``columns``."""
    return deduplicate_readings(
        readings.filter(is_usable()), "id", "datetime", "temp", *columns
    )


def nullify_out_of_range(readings: DataFrame, *fields: str) -> DataFrame:
    """Replace out-of-range values in ``fields`` with null so that aggregations ignore them."""
    return readings.withColumns({name: null_if_out_of_range(name) for name in fields})


def get_usable_weather(readings: DataFrame, *columns: str) -> DataFrame:
    """Return :func:`get_usable_readings` with pressure and humidity, each set to null if out of range."""
    return nullify_out_of_range(
        get_usable_readings(readings, "pressure", "humidity", *columns),
        "pressure",
        "humidity",
    )


def deduplicate_by_station_second(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id`` and ``datetime``, taking ``columns`` from the row with the highest ``reading_id``."""
    keys = ["id", "datetime"]
    latest_values = [max_by(name, "reading_id").alias(name) for name in columns]
    return aggregate_in_bounded_tasks(
        readings, keys, lambda df: df.groupBy(*keys).agg(*latest_values)
    )


def get_temperature_series(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one in-range temperature per station and second, plus any extra ``columns``."""
    return deduplicate_by_station_second(readings.filter(is_usable()), "temp", *columns)


def compute_hourly_max_temps(readings: DataFrame) -> DataFrame:
    """Compute ``max_temp`` per ``id`` and ``hour`` (epoch seconds). A maximum needs no prior deduplication."""
    usable_df = readings.filter(is_usable())
    return usable_df.groupBy("id", floor_to("datetime", HOUR).alias("hour")).agg(
        F.max("temp").alias("max_temp")
    )

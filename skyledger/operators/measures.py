"""Map window statistics to the output schemas used downstream. See ``compute_window_stats`` for ``updates``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions.units import to_celsius
from skyledger.operators.windows import Windows, compute_window_stats

MEASURE_COLUMNS = (
    "idcity",
    "maxtemp",
    "mintemp",
    "avghumed",
    "avgpres",
    "start_window",
)


def measure_columns() -> list[Column]:
    """Return expressions mapping window statistics to the six measures table columns, in Celsius and 32-bit floats."""
    return [
        col("id").alias("idcity"),
        to_celsius("max_temp").alias("maxtemp"),
        to_celsius("min_temp").alias("mintemp"),
        col("avg_humidity").cast("float").alias("avghumed"),
        col("avg_pressure").cast("float").alias("avgpres"),
        col("window_start").alias("start_window"),
    ]


def measures(readings: DataFrame, windows: Windows, updates: bool = False) -> DataFrame:
    """Compute the six measure columns per station position and window, followed by ``lon`` and ``lat``."""
    return compute_window_stats(readings, windows, updates=updates).select(
        *measure_columns(), "lon", "lat"
    )


def counted_measures(
    readings: DataFrame, windows: Windows, updates: bool = False
) -> DataFrame:
    """Compute measures with the key columns first and the reading count last."""
    measures_df = compute_window_stats(readings, windows, updates=updates).select(
        *measure_columns(), "lon", "lat", "n_readings"
    )
    return measures_df.select(
        "idcity",
        "lon",
        "lat",
        "start_window",
        "maxtemp",
        "mintemp",
        "avghumed",
        "avgpres",
        "n_readings",
    )


def legacy_measures(
    readings: DataFrame, windows: Windows, updates: bool = False
) -> DataFrame:
    """Reproduce the legacy measures table, including its mislabelled columns.

    The legacy job's field names were off by one, so it grouped by ``temp_max`` instead of ``lat``, and stored
    the minimum latitude as ``mintemp`` and the mean temperature as ``avghumed``.
    """
    mislabelled = readings.withColumns({"temp": col("lat"), "humidity": col("temp")})
    stats = compute_window_stats(
        mislabelled, windows, keys=("id", "lon", "temp_max"), updates=updates
    )
    return stats.withColumn("max_temp", col("temp_max")).select(
        *measure_columns(), "lon", "temp_max"
    )


def documents(
    readings: DataFrame, windows: Windows, updates: bool = False
) -> DataFrame:
    """Build flat documents with coordinates and temperatures in kelvin. Consumers expect the longitude as ``log``."""
    return compute_window_stats(readings, windows, updates=updates).select(
        col("max_temp").alias("maxtemp"),
        "lat",
        col("id").alias("idcity"),
        col("lon").alias("log"),
        col("min_temp").alias("mintemp"),
        col("avg_humidity").alias("avghumed"),
        col("avg_pressure").alias("avgpres"),
        col("window_start").alias("start_window"),
    )


@dataclass(frozen=True)
class TableLayout:
    """An output table's transformation, its key columns, and the key columns hidden from readers."""

    compute: Callable[[DataFrame, Windows, bool], DataFrame]
    keys: tuple[str, ...]
    hidden: tuple[str, ...] = ()


MEASURES_LAYOUT = TableLayout(
    measures, keys=("idcity", "lon", "lat", "start_window"), hidden=("lon", "lat")
)
COUNTED_MEASURES_LAYOUT = TableLayout(
    counted_measures, keys=("idcity", "lon", "lat", "start_window")
)
LEGACY_MEASURES_LAYOUT = TableLayout(
    legacy_measures,
    keys=("idcity", "lon", "temp_max", "start_window"),
    hidden=("lon", "temp_max"),
)
DOCUMENTS_LAYOUT = TableLayout(documents, keys=("idcity", "log", "lat", "start_window"))

"""Clean the archive by correcting or nulling individual fields instead of dropping entire readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, floor, struct, when

from skyledger.folders import create_temp_dir
from skyledger.functions.plausibility import (
    VALID_RANGES,
    has_valid_position,
    null_if_out_of_range,
)
from skyledger.functions.units import KELVIN_OFFSET
from skyledger.operators.cleaning import deduplicate_readings
from skyledger.operators.stations import with_station
from skyledger.schemas import MEASURED_FIELDS, READING_FIELDS
from skyledger.sinks.batch_tables import SnapshotTable
from skyledger.sources.tables import read_table

_PASCALS_PER_HPA = 100


def _normalize_units(readings: DataFrame) -> DataFrame:
    """Convert Celsius to kelvin and Pa to hPa, and wrap longitudes above 180. A temperature of 0 means missing."""
    temp = col("temp")
    pressure = col("pressure")
    lon = col("lon")
    is_celsius = temp.between(
        *(kelvin - KELVIN_OFFSET for kelvin in VALID_RANGES["temp"])
    ) & (temp != 0)
    is_pascals = pressure.between(
        *(hpa * _PASCALS_PER_HPA for hpa in VALID_RANGES["pressure"])
    )
    return readings.withColumns(
        {
            "temp": when(is_celsius, temp + KELVIN_OFFSET).otherwise(temp),
            "pressure": when(
                is_pascals, floor(pressure / _PASCALS_PER_HPA).cast("int")
            ).otherwise(pressure),
            "lon": when(lon.between(181, 360), lon - 360).otherwise(lon),
        }
    )


def _clean_invalid_values(readings: DataFrame) -> DataFrame:
    """Set out-of-range values to null, and swap ``temp_min`` and ``temp_max`` if they are reversed."""
    temp_min, temp_max = (
        when(col(name).between(*VALID_RANGES["temp"]), col(name))
        for name in ("temp_min", "temp_max")
    )
    is_swapped = temp_min > temp_max
    ordered_temps = {
        "temp_min": when(is_swapped, temp_max).otherwise(temp_min),
        "temp_max": when(is_swapped, temp_min).otherwise(temp_max),
    }
    return readings.withColumns(
        {name: null_if_out_of_range(name) for name in VALID_RANGES} | ordered_temps
    )


def _fill_missing_positions(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace incomplete positions with the coordinates from the stations table."""
    axes = ("lon", "lat")
    position_cols = (col(axis).cast("int").alias(f"listed_{axis}") for axis in axes)
    station_positions = stations.filter(has_valid_position()).select(
        "station_id", *position_cols
    )
    should_fill = (col("lon").isNull() | col("lat").isNull()) & col(
        "listed_lon"
    ).isNotNull()
    return with_station(readings, station_positions, "id", "reading_id").withColumns(
        {
            axis: when(should_fill, col(f"listed_{axis}")).otherwise(col(axis))
            for axis in axes
        }
    )


def repaired(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate and repair deliveries, listing the modified fields in ``changed``. The repair is idempotent."""
    deduplicated = deduplicate_readings(
        readings, *READING_FIELDS, "arrived_at"
    ).withColumn("given", struct(*MEASURED_FIELDS))
    cleaned = _fill_missing_positions(
        _clean_invalid_values(_normalize_units(deduplicated)), stations
    )
    changed_fields = (
        when(~col(name).eqNullSafe(col("given")[name]), name)
        for name in MEASURED_FIELDS
    )
    return cleaned.select(
        "reading_id",
        *READING_FIELDS,
        "arrived_at",
        concat_ws(",", *changed_fields).alias("changed"),
    )


def repair_archive(
    readings: DataFrame, stations: DataFrame, target: str
) -> SnapshotTable:
    """Write a copy of the archive with units normalized, out-of-range values nulled and missing positions filled."""
    return SnapshotTable(readings.sparkSession, target).replace(
        repaired(readings, stations)
    )


def job_readings_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired archive, including which fields changed in each reading."""
    readings, stations = (
        read_table(spark, data_dir, name) for name in ("readings", "stations")
    )
    return (
        repair_archive(readings, stations, str(create_temp_dir(spark, "repaired")))
        .read()
        .drop("arrived_at")
    )

"""Detection of gaps, stuck sensors, frost spells and spikes in station time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, struct

from skyledger.functions.clock import HOUR, epoch_to_timestamp
from skyledger.functions.plausibility import is_within_clock_tolerance
from skyledger.functions.units import to_celsius
from skyledger.operators.cleaning import get_temperature_series
from skyledger.operators.series import (
    OUTAGE_THRESHOLD_SECONDS,
    find_runs,
    spans,
    with_lag_lead,
)
from skyledger.sources.tables import read_table


def find_gaps(
    readings: DataFrame, threshold_seconds: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a station's readings, ignoring invalid timestamps."""
    valid_readings = readings.filter(
        (col("id") != 0) & (col("datetime") > 0) & is_within_clock_tolerance()
    )
    next_start = lead("first").over(Window.partitionBy("id").orderBy("first"))
    gaps = spans(valid_readings, threshold_seconds).select(
        "id",
        epoch_to_timestamp("last").alias("gap_start"),
        epoch_to_timestamp(next_start).alias("gap_end"),
        (next_start.cast("long") - col("last")).alias("gap_seconds"),
    )
    return gaps.filter(col("gap_seconds") > threshold_seconds)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station outages, defined as more than four hours without a reading."""
    return find_gaps(read_table(spark, data_dir, "readings"))


def find_stuck_runs(
    readings: DataFrame, min_seconds: int = 6 * HOUR, min_readings: int = 3
) -> DataFrame:
    """Find runs of consecutive readings with constant temperature, pressure and humidity."""
    sensor_cols = ["temp", "pressure", "humidity"]
    complete_readings = get_temperature_series(readings, "pressure", "humidity").dropna(
        subset=sensor_cols
    )
    is_long_run = (col("n_readings") >= min_readings) & (
        col("last").cast("long") - col("first") >= min_seconds
    )
    return find_runs(complete_readings, sensor_cols, keep=is_long_run).select(
        "id",
        epoch_to_timestamp("first").alias("run_start"),
        epoch_to_timestamp("last").alias("run_end"),
        "n_readings",
        *sensor_cols
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which a station's sensor values did not change for at least six hours."""
    return find_stuck_runs(read_table(spark, data_dir, "readings"))


def find_frost_spells(
    readings: DataFrame, max_gap: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Find outage-free runs below 0 degrees Celsius, with each run's minimum and the time it first occurred."""
    series = get_temperature_series(readings).withColumn(
        "is_frosty", to_celsius("temp") < 0
    )
    temp_and_time = struct(to_celsius("temp").alias("celsius"), "datetime")
    return find_runs(
        series,
        ["is_frosty"],
        max_gap,
        lowest={"coldest": temp_and_time},
        keep=col("is_frosty"),
    ).select(
        "id",
        epoch_to_timestamp("first").alias("spell_start"),
        epoch_to_timestamp("last").alias("spell_end"),
        "n_readings",
        col("coldest.celsius").alias("lowest_celsius"),
        epoch_to_timestamp("coldest.datetime").alias("lowest_at"),
    )


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's continuous periods below freezing."""
    return find_frost_spells(read_table(spark, data_dir, "readings"))


def find_spikes(
    readings: DataFrame, min_delta: int = 10, max_gap: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Find readings at least ``min_delta`` kelvin above both the previous and next readings, or below both."""
    series = with_lag_lead(
        get_temperature_series(readings, "reading_id"), ["temp"], max_gap
    )
    prev_delta = col("temp") - col("prev_temp")
    next_delta = col("temp") - col("next_temp")
    is_spike = ((prev_delta >= min_delta) & (next_delta >= min_delta)) | (
        (prev_delta <= -min_delta) & (next_delta <= -min_delta)
    )
    return series.filter(is_spike).select(
        "id", "datetime", "reading_id", "temp", "prev_temp", "next_temp"
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated outliers that would distort their windows' minimum or maximum temperature."""
    return find_spikes(read_table(spark, data_dir, "readings"))

"""Individual steps and metrics of the window statistics, for tracing a result back to its source readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from skyledger.functions.clock import epoch_to_timestamp
from skyledger.functions.units import to_celsius
from skyledger.operators.windows import POSITION_KEYS, TWO_SECONDS, compute_window_stats
from skyledger.plans.windows.statistics import shape_measure_rows, station_window_stats
from skyledger.sinks.base import repartition_for_writers
from skyledger.sinks.jdbc import DEFAULT_WRITERS
from skyledger.sources.tables import read_table, read_zero_filled


def epoch_to_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived reading's epoch seconds to a timestamp."""
    readings_df = read_table(spark, data_dir, "readings")
    return readings_df.select(
        "reading_id", "datetime", epoch_to_timestamp("datetime").alias("measured_at")
    )


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived temperature to whole degrees Celsius."""
    return read_table(spark, data_dir, "readings").select(
        "reading_id", "temp", to_celsius("temp").alias("celsius")
    )


def sliding_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the two sliding windows that contain it."""
    windowed_df = TWO_SECONDS.assign(read_zero_filled(spark, data_dir))
    window_end = epoch_to_timestamp(unix_seconds("window_start") + TWO_SECONDS.size)
    return windowed_df.select(
        "reading_id", "datetime", "window_start", window_end.alias("window_end")
    )


def _select_statistic(
    spark: SparkSession, data_dir: str, stat_column: str
) -> DataFrame:
    """Select a single window statistic. Column pruning removes the others all the way down to the scan."""
    return compute_window_stats(read_zero_filled(spark, data_dir)).select(
        *POSITION_KEYS, "window_start", stat_column
    )


def avg_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean humidity per station position and window."""
    return _select_statistic(spark, data_dir, "avg_humidity")


def avg_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean pressure per station position and window."""
    return _select_statistic(spark, data_dir, "avg_pressure")


def min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum measured temperature per station position and window."""
    return _select_statistic(spark, data_dir, "min_temp")


def max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum measured temperature per station position and window."""
    return _select_statistic(spark, data_dir, "max_temp")


def project_window_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics in the column order that positional row writers expect."""
    stats_df = station_window_stats(spark, data_dir)
    return stats_df.select(
        "id",
        "max_temp",
        "lon",
        "lat",
        "min_temp",
        "avg_pressure",
        "avg_humidity",
        "window_start",
    )


def narrow_sink_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means as 32-bit floats, matching the measures table schema."""
    return shape_measure_rows(spark, data_dir).select(
        "idcity", "start_window", "avghumed", "avgpres"
    )


def rebalance_for_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the measure rows evenly across database writers, with a bounded partition size."""
    return repartition_for_writers(shape_measure_rows(spark, data_dir), DEFAULT_WRITERS)

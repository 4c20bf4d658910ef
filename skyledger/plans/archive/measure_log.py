"""Compact, migrate and report on the append-only table written by the legacy job.

That job reinserted all its windows on every trigger, and its columns are mislabelled: see
:func:`skyledger.operators.measures.legacy_measures`. This module never modifies the source table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dayofmonth,
    max_by,
    month,
    when,
    year,
)

from skyledger.folders import create_temp_dir
from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.functions.plausibility import VALID_RANGES, null_if_out_of_range
from skyledger.functions.units import to_kelvin
from skyledger.operators.stations import with_station
from skyledger.sinks.batch_tables import SnapshotTable
from skyledger.sources.tables import read_table


def get_latest_snapshots(measure_log: DataFrame) -> DataFrame:
    """Return the latest row and the row count for each window. The legacy job also grouped by ``maxtemp``."""
    return measure_log.groupBy("idcity", "start_window", "maxtemp").agg(
        F.max("row_id").alias("row_id"),
        *(
            max_by(name, "row_id").alias(name)
            for name in ("mintemp", "avghumed", "avgpres")
        ),
        count("*").alias("n_copies"),
    )


def measure_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the measure log into a table with only the latest snapshot of each window."""
    table = SnapshotTable(spark, create_temp_dir(spark, "compacted"))
    return table.replace(
        get_latest_snapshots(read_table(spark, data_dir, "measure_log"))
    ).read()


def relabel_legacy_columns(measure_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Correct the mislabelled columns. ``lat_matches`` compares the recovered latitude with the stations table."""
    station_lats = stations.select(
        "station_id", null_if_out_of_range("lat").cast("long").alias("listed_lat")
    )
    return with_station(measure_log, station_lats, "idcity", "row_id").select(
        "row_id",
        col("idcity").alias("id"),
        col("start_window").alias("window_start"),
        to_kelvin("mintemp").alias("lat"),
        to_kelvin("maxtemp").alias("temp_max"),
        col("avghumed").alias("avg_temp"),
        col("avgpres").alias("avg_pressure"),
        (to_kelvin("mintemp") == col("listed_lat")).alias("lat_matches"),
    )


def measure_log_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the measure log with corrected column names. Humidity was never stored."""
    migrated = relabel_legacy_columns(
        read_table(spark, data_dir, "measure_log"),
        read_table(spark, data_dir, "stations"),
    )
    return (
        SnapshotTable(spark, create_temp_dir(spark, "migrated"))
        .replace(migrated)
        .read()
    )


def build_daily_extract(measure_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate per station and day: row and window counts, highest valid ``maxtemp``, and mean latest-snapshot pressure."""
    latest_snapshots = get_latest_snapshots(measure_log.filter(col("idcity") != 0))
    daily_stats = latest_snapshots.groupBy(
        "idcity", timestamp_to_utc_date("start_window").alias("day")
    ).agg(
        F.sum("n_copies").alias("n_log_rows"),
        count_distinct("start_window").alias("n_windows"),
        F.max(
            when(to_kelvin("maxtemp").between(*VALID_RANGES["temp"]), col("maxtemp"))
        ).alias("top_maxtemp"),
        avg(
            when(col("avgpres").between(*VALID_RANGES["pressure"]), col("avgpres"))
        ).alias("avg_pressure"),
    )
    station_names = stations.select(col("station_id").alias("idcity"), "name")
    return daily_stats.join(station_names, "idcity", "left").select(
        "idcity", "day", "name", *daily_stats.columns[2:]
    )


def measure_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily per-station dashboard table from deduplicated snapshots."""
    extract = build_daily_extract(
        read_table(spark, data_dir, "measure_log"),
        read_table(spark, data_dir, "stations"),
    )
    return (
        SnapshotTable(spark, create_temp_dir(spark, "dashboard"))
        .replace(extract)
        .read()
    )


def write_partitioned_by_date(
    measure_log: DataFrame, table: SnapshotTable
) -> SnapshotTable:
    """Write the measure log partitioned by the UTC year, month and day of the window start."""
    window_date = timestamp_to_utc_date("start_window")
    partition_cols = {
        "year": year(window_date),
        "month": month(window_date),
        "day": dayofmonth(window_date),
    }
    return table.replace(
        measure_log.withColumns(partition_cols), split_by=list(partition_cols)
    )


def window_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day partition values for each row of the measure log."""
    table = SnapshotTable(spark, create_temp_dir(spark, "filed"))
    write_partitioned_by_date(read_table(spark, data_dir, "measure_log"), table)
    return table.read().select(
        "row_id", "idcity", "start_window", "year", "month", "day"
    )

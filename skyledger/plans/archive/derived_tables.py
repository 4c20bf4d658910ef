"""Backfill and incrementally refresh aggregate tables derived from the archive."""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds

from skyledger.folders import materialize, create_temp_dir
from skyledger.functions.clock import (
    DAY,
    floor_to,
    hour_start,
    epoch_to_utc_date,
    timestamp_to_utc_date,
)
from skyledger.operators.cleaning import get_usable_weather
from skyledger.operators.measures import measure_columns
from skyledger.operators.windows import (
    HALF_HOURS,
    merge_aggregates,
    statistics_from_totals,
    partial_aggregates,
    compute_window_stats,
)
from skyledger.sinks.batch_tables import DatedTable
from skyledger.sizing import aggregate_in_bounded_tasks
from skyledger.sources.tables import read_table

_LOAD_TOKEN_PREFIX = "load-"


def _to_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY


def backfill_measures(
    readings: DataFrame,
    target: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DatedTable:
    """Compute half-hour measures per station for a date range, and overwrite the matching date partitions."""
    if first_date:
        readings = readings.filter(col("datetime") >= _to_epoch_seconds(first_date))
    if last_date:
        readings = readings.filter(
            col("datetime") < _to_epoch_seconds(last_date + timedelta(days=1))
        )
    # A reading's duplicates and window share a station and day, so one shuffle covers deduplication and aggregation.
    keys = ["id", "_day"]
    stats = aggregate_in_bounded_tasks(
        readings.withColumn("_day", floor_to("datetime", DAY)),
        keys,
        lambda df: compute_window_stats(
            get_usable_weather(df, "_day"), HALF_HOURS, keys
        ),
    )
    measures = stats.select(
        *measure_columns(), timestamp_to_utc_date("window_start").alias("window_date")
    )
    table = DatedTable(readings.sparkSession, target, "window_date")
    table.replace_dates(
        measures.select(
            "idcity",
            "start_window",
            "window_date",
            "maxtemp",
            "mintemp",
            "avghumed",
            "avgpres",
        )
    )
    return table


def measures_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of half-hour measures into a date-partitioned table."""
    return backfill_measures(
        read_table(spark, data_dir, "readings"), str(create_temp_dir(spark, "measures"))
    ).read()


def get_pending_readings(
    readings: DataFrame, applied_dates: Iterable[date], complete_through: date
) -> DataFrame:
    """Select arrivals through the end of ``complete_through``, excluding ``applied_dates``, using pushdown filters."""

    def start_of_day(day: date, offset_days: int = 0) -> Column:
        return timestamp_seconds(lit(_to_epoch_seconds(day) + offset_days * DAY))

    arrived_at = col("arrived_at")
    pending = readings.filter(arrived_at < start_of_day(complete_through, 1))
    for _, date_run in groupby(
        enumerate(sorted(applied_dates)), key=lambda pair: pair[1].toordinal() - pair[0]
    ):
        days = [day for _, day in date_run]
        pending = pending.filter(
            (arrived_at < start_of_day(days[0]))
            | (arrived_at >= start_of_day(days[-1], 1))
        )
    return pending


def apply_daily_loads(
    readings: DataFrame, target: str, complete_through: date
) -> DatedTable:
    """Merge each UTC arrival date through ``complete_through`` into the hourly totals at ``target`` exactly once.

    Applied dates are final and never reread, so ``complete_through`` must be a date whose readings have all arrived;
    later dates are left for the next run. Each load rewrites only the partitions for its readings' event dates and
    records its token in the same atomic write, so an interrupted run is safe to retry.
    """
    table = DatedTable(readings.sparkSession, target, "hour_date")
    applied_dates = [
        date.fromisoformat(token.removeprefix(_LOAD_TOKEN_PREFIX))
        for token in table.tokens()
        if token.startswith(_LOAD_TOKEN_PREFIX)
    ]
    readings = get_pending_readings(readings, applied_dates, complete_through)
    hourly_groups = get_usable_weather(readings, "arrived_at").groupBy(
        "id",
        hour_start("datetime").alias("hour_start"),
        epoch_to_utc_date("datetime").alias("hour_date"),
        timestamp_to_utc_date("arrived_at").alias("last_load"),
    )
    loads = materialize(
        hourly_groups.agg(*partial_aggregates(), lit(1).alias("n_loads")),
        split_by=["last_load"],
    )
    table.create(loads.schema)

    # One row per arrival date.
    partitions_by_load = loads.groupBy("last_load").agg(
        collect_set(col("hour_date").cast("string")).alias("dates")
    )
    for load_date, partition_dates in sorted(partitions_by_load.collect()):
        combined = table.read(partition_dates).unionByName(
            loads.filter(col("last_load") == load_date)
        )
        merged = combined.groupBy("id", "hour_start", "hour_date").agg(
            F.max("last_load").alias("last_load"),
            *merge_aggregates(),
            F.sum("n_loads").cast("int").alias("n_loads"),
        )
        table.replace_dates(merged, token=f"{_LOAD_TOKEN_PREFIX}{load_date}")
    return table


def hourly_statistics(table: DatedTable) -> DataFrame:
    """Derive hourly statistics from the partial aggregates maintained by :func:`apply_daily_loads`."""
    return table.read().select(
        "id", "hour_start", *statistics_from_totals(), "n_loads", "last_load"
    )


def hourly_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all daily loads and return hourly station statistics. Late-arriving readings update earlier hours."""
    readings = read_table(spark, data_dir, "readings")
    return hourly_statistics(
        apply_daily_loads(
            readings, str(create_temp_dir(spark, "hours")), complete_through=date.max
        )
    )

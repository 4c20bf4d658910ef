"""Additional streaming aggregation and monitoring jobs on the Avro topic."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.streams.backlog import Backlog
from skyledger.sources.tables import read_table
from skyledger.streaming.station_state import (
    start_frost_alerts,
    start_latest_conditions,
    start_sessions,
)
from skyledger.streaming.window_jobs import (
    start_bounded_stats,
    start_change_feed,
    start_country_hours,
    start_cutoff_stats,
    start_distinct_stats,
)


def stream_changed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of 30-minute statistics: the windows updated by each day's arrivals."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    change_feed = backlog.table("feed")
    backlog.run_by_day(
        lambda topic, settings: start_change_feed(spark, topic, change_feed, settings)
    )
    return change_feed.read()


def stream_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-minute statistics over deduplicated readings."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    target = backlog.table("statistics")
    start_distinct_stats(spark, backlog.topic, target, backlog.settings).wait()
    return target.read()


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-minute statistics finalized 10 minutes after each window ends, with a count of late readings."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    target = backlog.table("statistics")
    start_cutoff_stats(
        spark, backlog.topic, target, backlog.table("late"), backlog.settings
    ).wait()
    return target.read()


def stream_watermark_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-minute statistics with a watermark that evicts each window's state 10 minutes after it ends."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    target = backlog.table("statistics")
    dropped_table = backlog.table("dropped")
    backlog.run_by_day(
        lambda topic, settings: start_bounded_stats(
            spark, topic, target, dropped_table, settings
        )
    )
    return target.read()


def stream_country_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per country, looking up each reading's country in the stations table."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    target = backlog.table("statistics")
    start_country_hours(
        spark,
        backlog.topic,
        read_table(spark, data_dir, "stations"),
        target,
        backlog.settings,
    ).wait()
    return target.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading and whether the station has been inactive for more than six hours."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    target = backlog.table("conditions")
    start_latest_conditions(spark, backlog.topic, target, backlog.settings).wait()
    return target.read()


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings, starting a new session after a gap of more than four hours."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    target = backlog.table("sessions")
    start_sessions(spark, backlog.topic, target, backlog.settings).wait()
    return target.read()


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's frost alert transitions (raised or cleared), with the triggering reading."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    alerts_table = backlog.table("alerts")
    start_frost_alerts(
        spark, backlog.topic, alerts_table, backlog.table("state"), backlog.settings
    ).wait()
    return alerts_table.read()

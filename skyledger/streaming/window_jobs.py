"""Windowed aggregations over the Avro topic with alternative deduplication, late-data and output policies."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when, window

from skyledger.functions.clock import (
    arrival_epoch_seconds,
    epoch_to_timestamp,
    floor_to,
    hour_start,
    timestamp_to_utc_date,
)
from skyledger.functions.plausibility import (
    CLOCK_TOLERANCE_SECONDS,
    is_within_clock_tolerance,
    in_range,
)
from skyledger.operators.cleaning import nullify_out_of_range
from skyledger.operators.messages import decode_valid_readings, with_datetime
from skyledger.operators.stations import normalize_country_code, with_station
from skyledger.operators.windows import (
    HALF_HOURS,
    POSITION_KEYS,
    Windows,
    statistics,
    compute_window_stats,
)
from skyledger.schemas import AVRO_MESSAGE_SCHEMA, READING_FIELDS
from skyledger.sinks.base import Table
from skyledger.sources.topics import Topic
from skyledger.streaming.measures import read_readings
from skyledger.streaming.runtime import (
    Job,
    RunSettings,
    start_append_sink,
    start_upsert_sink,
)

ALLOWED_LATENESS = 600

_GROUP_KEYS = (*POSITION_KEYS, "window_start")


def start_change_feed(
    spark: SparkSession,
    source: Topic,
    feed: Table,
    settings: RunSettings,
    windows: Windows = HALF_HOURS,
) -> Job:
    """Append the current statistics of every window updated by a micro-batch.

    ``batch_date`` is the date of the window's latest arrival, and ``is_new`` marks its first appearance.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    readings = read_readings(spark, source, settings).withColumn(
        "batch_time", current_timestamp()
    )
    changes = (
        windows.assign(readings)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *statistics(),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            timestamp_to_utc_date(F.max("arrived_at")).alias("batch_date"),
        )
    )
    return start_append_sink(
        changes.select("batch_date", *changes.columns[:-1]), feed, settings, "update"
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on all nine reading fields, across micro-batches and restarts.

    Streaming deduplication shuffles all copies of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    projected = readings.select(*READING_FIELDS)
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates()


def start_distinct_stats(
    spark: SparkSession,
    source: Topic,
    target: Table,
    settings: RunSettings,
    windows: Windows = HALF_HOURS,
) -> Job:
    """Maintain window statistics over deduplicated readings."""
    readings = deduplicate_readings(read_readings(spark, source, settings))
    return start_upsert_sink(
        compute_window_stats(readings, windows, updates=True),
        target,
        settings,
        _GROUP_KEYS,
    )


def _is_late(size: int, allowed_lateness: int) -> Column:
    """Check whether a reading arrived at least ``allowed_lateness`` seconds after its tumbling window ended."""
    return (
        arrival_epoch_seconds() >= floor_to("datetime", size) + size + allowed_lateness
    )


def _read_messages_with_datetime(
    spark: SparkSession, source: Topic, settings: RunSettings
) -> DataFrame:
    return with_datetime(source.read(spark, AVRO_MESSAGE_SCHEMA, settings.limit))


def start_cutoff_stats(
    spark: SparkSession,
    source: Topic,
    target: Table,
    late: Table,
    settings: RunSettings,
    size: int = HALF_HOURS.size,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> Job:
    """Maintain per-station statistics that become final ``allowed_lateness`` seconds after their window ends.

    A late reading only increments ``n_late`` and is written to ``late``. Lateness is based on the message's
    own arrival time rather than a watermark, so a replay produces the same tables.
    """
    readings = read_readings(spark, source, settings)
    is_late = _is_late(size, allowed_lateness)
    on_time_cols = {
        name: when(~is_late, col(name)) for name in ("temp", "pressure", "humidity")
    }
    _, *measurement_aggs = statistics()
    stats = (
        Windows(size, size)
        .assign(readings.withColumns(on_time_cols))
        .groupBy("id", "window_start")
        .agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            *measurement_aggs,
        )
    )
    job = start_upsert_sink(
        stats, target, settings.for_stage("statistics"), ("id", "window_start")
    )
    # The second query decodes only late messages.
    late_readings = decode_valid_readings(
        _read_messages_with_datetime(spark, source, settings)
        .filter(is_late)
        .drop("datetime")
    )
    return job.along_with(
        lambda: start_append_sink(late_readings, late, settings.for_stage("late"))
    )


def start_bounded_stats(
    spark: SparkSession,
    source: Topic,
    target: Table,
    dropped: Table,
    settings: RunSettings,
    size: int = HALF_HOURS.size,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> Job:
    """Maintain window statistics with watermark-bounded state, so the job can run indefinitely.

    A window expires ``allowed_lateness`` seconds after it ends. ``dropped`` counts the readings that arrive
    after that, per arrival hour. Messages must be in arrival order; otherwise the watermark can drop additional
    rows, which Spark reports as ``numRowsDroppedByWatermark`` in the query progress.
    """
    # A single station clock running ahead would advance the watermark past every other station's windows.
    readings = read_readings(spark, source, settings).filter(
        is_within_clock_tolerance()
    )
    is_late = _is_late(size, allowed_lateness)
    stats = (
        readings.filter(~is_late)
        .withColumn("measured_at", epoch_to_timestamp("datetime"))
        .withWatermark(
            "measured_at", f"{allowed_lateness + CLOCK_TOLERANCE_SECONDS} seconds"
        )
        .groupBy(*POSITION_KEYS, window("measured_at", f"{size} seconds"))
        .agg(*statistics())
    )
    stats = stats.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
    drop_counts = (
        _read_messages_with_datetime(spark, source, settings)
        .filter(is_within_clock_tolerance() & is_late)
        .groupBy(hour_start(arrival_epoch_seconds()).alias("arrival_hour"))
        .agg(count("*").alias("n_dropped"))
    )
    job = start_upsert_sink(
        stats, target, settings.for_stage("statistics"), _GROUP_KEYS
    )
    return job.along_with(
        lambda: start_upsert_sink(
            drop_counts, dropped, settings.for_stage("dropped"), ["arrival_hour"]
        )
    )


def start_country_hours(
    spark: SparkSession,
    source: Topic,
    stations: DataFrame,
    target: Table,
    settings: RunSettings,
) -> Job:
    """Maintain hourly statistics per country over readings with an in-range temperature."""
    valid_readings = read_readings(spark, source, settings).filter(in_range("temp"))
    readings = nullify_out_of_range(valid_readings, "pressure", "humidity")
    enriched = with_station(
        readings, stations.select("station_id", "country"), "id", "msg_id"
    )
    grouped = enriched.groupBy(
        normalize_country_code().alias("country"),
        hour_start("datetime").alias("hour_start"),
    )
    return start_upsert_sink(
        grouped.agg(*statistics()), target, settings, ("country", "hour_start")
    )

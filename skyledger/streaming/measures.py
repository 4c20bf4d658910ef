"""Measures jobs: compute sliding-window statistics per station from the Avro topic and write them to a table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.folders import persisted
from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.operators.measures import MEASURES_LAYOUT, TableLayout, measure_columns
from skyledger.operators.messages import decode_avro, decode_valid_readings, undecodable
from skyledger.operators.windows import POSITION_KEYS, TWO_SECONDS, Windows, statistics
from skyledger.schemas import AVRO_MESSAGE_SCHEMA
from skyledger.sinks.base import Table
from skyledger.sources.topics import Topic
from skyledger.streaming.bridge import start_bridge
from skyledger.streaming.runtime import (
    MicroBatch,
    Job,
    RunSettings,
    start_append_sink,
    start_foreach_batch,
    start_upsert_sink,
)


def read_readings(
    spark: SparkSession, source: Topic, settings: RunSettings
) -> DataFrame:
    """Stream readings from an Avro topic, dropping messages that cannot be decoded."""
    return decode_valid_readings(
        source.read(spark, AVRO_MESSAGE_SCHEMA, settings.limit)
    )


def start_dead_letter_sink(
    spark: SparkSession, source: Topic, rejects: Table, settings: RunSettings
) -> Job:
    """Write undecodable Avro messages to ``rejects`` with their raw bytes. Can run alongside any job on the topic."""
    messages = source.read(spark, AVRO_MESSAGE_SCHEMA, settings.limit)
    return start_append_sink(
        undecodable(messages), rejects, settings.for_stage("rejects")
    )


def start_measures(
    spark: SparkSession,
    source: Topic,
    target: Table,
    rejects: Table,
    settings: RunSettings,
    windows: Windows = TWO_SECONDS,
    layout: TableLayout = MEASURES_LAYOUT,
) -> Job:
    """Upsert one row per station position and window into ``target``.

    There is no watermark, so arbitrarily late readings still update their windows. Each batch writes only the groups
    it changed. ``layout`` defines the output columns; undecodable messages go to ``rejects``.
    """
    measures_df = layout.compute(
        read_readings(spark, source, settings), windows, updates=True
    )
    job = start_upsert_sink(
        measures_df, target, settings.for_stage("measures"), layout.keys, layout.hidden
    )
    return job.along_with(
        lambda: start_dead_letter_sink(spark, source, rejects, settings)
    )


def start_end_to_end(
    spark: SparkSession,
    source: Topic,
    encoded: Topic,
    target: Table,
    rejects: Table,
    settings: RunSettings,
    windows: Windows = TWO_SECONDS,
) -> Job:
    """Run the bridge and measures stages as a single job, connected by the ``encoded`` topic.

    Their checkpoints are ``<checkpoint>/bridge`` and ``<checkpoint>/statistics``, so either can be run alone.
    """
    bridge_job = start_bridge(spark, source, encoded, settings.for_stage("bridge"))
    if settings.interval is None:
        bridge_job.wait()
    # The rate limit applies only at ingestion; the second stage consumes everything the first publishes.
    downstream_settings = replace(settings.for_stage("statistics"), limit=None)
    return bridge_job.along_with(
        lambda: start_measures(
            spark, encoded, target, rejects, downstream_settings, windows
        )
    )


def start_snapshots(
    spark: SparkSession,
    source: Topic,
    target: Table,
    settings: RunSettings,
    windows: Windows = TWO_SECONDS,
) -> Job:
    """Write a full snapshot of the measures to an append-only table after every micro-batch.

    ``batch_date`` is the latest arrival date seen so far. Every batch writes the complete result, so use this
    only for consumers that require an append-only table; otherwise prefer :func:`start_measures`.
    """
    # Undecodable messages form one group with a null station. It is not written, but it counts toward batch_date.
    messages = decode_avro(source.read(spark, AVRO_MESSAGE_SCHEMA, settings.limit))
    grouped = windows.assign(messages).groupBy(*POSITION_KEYS, "window_start")
    stats = grouped.agg(*statistics(), F.max("arrived_at").alias("last_arrival"))
    measures_df = stats.select(
        timestamp_to_utc_date("last_arrival").alias("batch_date"), *measure_columns()
    )
    target.create(measures_df.schema)

    def append_snapshot(batch: MicroBatch) -> None:
        with persisted(batch.rows) as snapshot:
            batch_date = snapshot.agg(F.max("batch_date")).first()[0]
            output_df = snapshot.withColumn("batch_date", lit(batch_date).cast("date"))
            target.write(output_df.filter(col("idcity").isNotNull()), batch.token)

    return start_foreach_batch(measures_df, append_snapshot, settings, "complete")

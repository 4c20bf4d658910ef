"""Pass-through jobs that write a stream to a date-partitioned archive or to a caller-supplied row writer."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import epoch_to_utc_date
from skyledger.schemas import READING_FIELDS
from skyledger.sinks.base import Table
from skyledger.sinks.jdbc import DEFAULT_WRITERS
from skyledger.sinks.row_writers import RowWriter, deliver, failure_log_schema
from skyledger.sources.topics import Topic
from skyledger.streaming.measures import read_readings, start_dead_letter_sink
from skyledger.streaming.runtime import (
    MicroBatch,
    Job,
    RunSettings,
    start_foreach_batch,
    start_writer,
)


def start_archiving(
    spark: SparkSession,
    source: Topic,
    archive: str,
    rejects: Table,
    settings: RunSettings,
) -> Job:
    """Write decoded readings to the Parquet directory ``archive``, partitioned by measurement date."""
    readings = read_readings(spark, source, settings)
    df = readings.select(
        "msg_id",
        "arrived_at",
        *READING_FIELDS,
        epoch_to_utc_date("datetime").alias("reading_date")
    )
    # Each date gets write tasks in proportion to its row count: nearly all for today, and one for a few late readings.
    df = df.repartitionByRange("reading_date", "msg_id")
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("reading_date")
        .option("path", archive)
    )
    job = start_writer(spark, writer, settings.for_stage("archive"))
    return job.along_with(
        lambda: start_dead_letter_sink(spark, source, rejects, settings)
    )


def _repartition_by_content(df: DataFrame, writers: int) -> DataFrame:
    """Hash-partition on all columns so that each writer receives the same rows when a batch is retried."""
    return df.repartition(writers, *df.columns)


def start_row_delivery(
    df: DataFrame,
    writer: RowWriter,
    failure_log: Table,
    settings: RunSettings,
    writers: int = DEFAULT_WRITERS,
) -> Job:
    """Send each row of a stream to one of ``writers`` copies of ``writer``, and log the rows that fail."""
    failure_log.create(failure_log_schema(df.schema))

    def deliver_batch(batch: MicroBatch) -> None:
        failure_log.write(
            deliver(_repartition_by_content(batch.rows, writers), writer, batch.number),
            batch.token,
        )

    return start_foreach_batch(df, deliver_batch, settings)


def start_foreach(
    df: DataFrame,
    writer: object,
    settings: RunSettings,
    output_mode: str = "append",
    writers: int = DEFAULT_WRITERS,
) -> Job:
    """Run a Spark ``foreach`` writer with ``open``, ``process`` and ``close``. An error on any row fails the batch."""
    stream_writer = (
        _repartition_by_content(df, writers)
        .writeStream.outputMode(output_mode)
        .foreach(writer)
    )
    return start_writer(df.sparkSession, stream_writer, settings)

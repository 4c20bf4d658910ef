"""Pass-through streaming jobs that write to another topic, an archive or a row writer."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath
from skyledger.plans.ingest.codecs import with_hex_payload
from skyledger.plans.streams.backlog import Backlog
from skyledger.schemas import AVRO_MESSAGE_SCHEMA, READING_SCHEMA, TABLE_SCHEMAS
from skyledger.sinks.row_writers import ParquetRowWriter
from skyledger.streaming.bridge import start_publishing
from skyledger.streaming.delivery import (
    start_archiving,
    start_foreach,
    start_row_delivery,
)
from skyledger.streaming.runtime import start_append_sink

_MEASURE_LOG_SCHEMA = TABLE_SCHEMAS["measure_log"]


def source_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the Avro topic and return each message's partition, offset and payload."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    received_table = backlog.table("received")
    start_append_sink(
        backlog.topic.read(spark, AVRO_MESSAGE_SCHEMA), received_table, backlog.settings
    ).wait()
    return with_hex_payload(
        received_table.read(), "msg_id", "partition_no", "msg_offset"
    )


def sink_keyed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the Avro topic, preserving message keys, and return the published messages."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    mirror_topic = backlog.output_topic()
    start_publishing(
        backlog.topic.read(spark, AVRO_MESSAGE_SCHEMA), mirror_topic, backlog.settings
    ).wait()
    return with_hex_payload(
        mirror_topic.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id", "key"
    )


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Avro topic to a date-partitioned archive and summarize it by date and station."""
    backlog = Backlog(spark, data_dir, "avro_messages")
    archive_path = str(backlog.workspace / "archive")
    start_archiving(
        spark, backlog.topic, archive_path, backlog.table("rejects"), backlog.settings
    ).wait()
    archived_df = spark.read.schema(f"{READING_SCHEMA}, reading_date DATE").parquet(
        archive_path
    )
    return archived_df.groupBy("reading_date", "id").agg(
        count("*").alias("n_readings"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.sum("temp").alias("sum_temp"),
    )


def _read_stored_measures(path: HadoopPath) -> DataFrame:
    return path.spark.read.schema(_MEASURE_LOG_SCHEMA).parquet(str(path))


def sink_row_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the measure log to a row writer that requires a station ID and return each row's outcome."""

    def validate_station_id(row: Row) -> None:
        if row.idcity == 0:
            raise ValueError("the measure names no station")

    backlog = Backlog(spark, data_dir, "measure_log")
    output_dir = (backlog.workspace / "store").create()
    failures_table = backlog.table("failures")
    writer = ParquetRowWriter(
        str(output_dir),
        StructType.fromDDL(_MEASURE_LOG_SCHEMA),
        check=validate_station_id,
    )
    start_row_delivery(
        backlog.topic.read(spark, _MEASURE_LOG_SCHEMA),
        writer,
        failures_table,
        backlog.settings,
    ).wait()
    failed_df = failures_table.read().drop("error").withColumn("outcome", lit("failed"))
    return (
        _read_stored_measures(output_dir)
        .withColumn("outcome", lit("stored"))
        .union(failed_df)
    )


def sink_foreach_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the measure log row by row through Spark's ``foreach`` sink and return the stored rows."""
    backlog = Backlog(spark, data_dir, "measure_log")
    output_dir = (backlog.workspace / "store").create()
    writer = ParquetRowWriter(str(output_dir), StructType.fromDDL(_MEASURE_LOG_SCHEMA))
    start_foreach(
        backlog.topic.read(spark, _MEASURE_LOG_SCHEMA), writer, backlog.settings
    ).wait()
    return _read_stored_measures(output_dir)

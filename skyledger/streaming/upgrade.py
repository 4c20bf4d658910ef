"""Migrate the Avro topic to schema version 2 while keeping version 1 messages readable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath, persisted
from skyledger.functions.avro import is_valid_reading
from skyledger.functions.avro_records import encode_record
from skyledger.operators.versions import parse_json_v2, store_schemas, version_headers
from skyledger.schemas import (
    AVRO_MESSAGE_SCHEMA,
    AVRO_SCHEMAS,
    ENVELOPE_FIELDS,
    JSON_MESSAGE_SCHEMA,
)
from skyledger.sinks.base import Table
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.intake import Transform, start_consumer
from skyledger.streaming.runtime import MicroBatch, Job, RunSettings


def resolve_schema_folder(
    spark: SparkSession, topic: Topic, folder: str | None = None
) -> HadoopPath:
    """Return the topic's schema location: ``folder`` if given, otherwise ``_schemas`` inside a folder topic."""
    if folder:
        return HadoopPath(spark, folder)
    if not isinstance(topic, FolderTopic):
        raise ValueError("a topic on a broker needs a folder for its schemas")
    return HadoopPath(spark, topic.path) / "_schemas"


def _encode_v1(messages: DataFrame) -> DataFrame:
    return messages.withColumn("datum", when(is_valid_reading("value"), col("value")))


def _encode_v2(messages: DataFrame) -> DataFrame:
    # Keep the raw text only for unparseable messages, so the cached batch shared by both writes stays small.
    raw_text = when(~col("is_readable"), col("value"))
    datum = when(col("is_readable"), encode_record(AVRO_SCHEMAS[2]))
    return parse_json_v2(messages).select(
        *ENVELOPE_FIELDS, raw_text.alias("value"), datum.alias("datum")
    )


def start_schema_upgrade(
    spark: SparkSession,
    source: Topic,
    encoded: Topic,
    target: Topic,
    unreadable: Table,
    undecodable: Table,
    settings: RunSettings,
    schemas: str | None = None,
) -> Job:
    """Publish the JSON ``source`` to ``target`` as version 2, and the legacy ``encoded`` topic unchanged as version 1.

    Version 2 preserves fractional values, nulls and wind speed. Both schemas are written to the ``schemas`` folder
    (optional for a folder topic) before the first message is published. Rejected messages go unchanged to dead-letter
    tables: ``unreadable`` for text that is not a JSON object, ``undecodable`` for payloads that are not valid readings.
    """
    store_schemas(resolve_schema_folder(spark, target, schemas))
    target.create(spark)

    def start_publisher(
        version: int, topic: Topic, schema: str, encode: Transform, dead_letters: Table
    ) -> Job:
        dead_letters.create(StructType.fromDDL(schema))
        output_cols = col("datum").alias("value"), version_headers(version).alias(
            "headers"
        )

        def route_batch(batch: MicroBatch) -> None:
            with persisted(batch.rows) as messages:
                target.publish(
                    messages.filter(isnotnull("datum")).select(
                        *ENVELOPE_FIELDS, *output_cols
                    ),
                    batch.token,
                )
                dead_letters.write(
                    messages.filter(isnull("datum")).drop("datum"), batch.token
                )

        return start_consumer(
            spark,
            topic,
            schema,
            route_batch,
            settings.for_stage(f"version-{version}"),
            encode,
        )

    v1_job = start_publisher(1, encoded, AVRO_MESSAGE_SCHEMA, _encode_v1, undecodable)
    return v1_job.along_with(
        lambda: start_publisher(2, source, JSON_MESSAGE_SCHEMA, _encode_v2, unreadable)
    )

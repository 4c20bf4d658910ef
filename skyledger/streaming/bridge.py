"""Jobs that consume the JSON topic. They are stateless and shuffle-free, so they scale with its partition count."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath, persisted
from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.operators.messages import encode_avro, parse_json, transcode
from skyledger.operators.offsets import (
    build_commits,
    get_group_positions,
    load_or_init_positions,
)
from skyledger.schemas import (
    AVRO_MESSAGE_SCHEMA,
    ENVELOPE_FIELDS,
    JSON_MESSAGE_SCHEMA,
    READING_FIELDS,
    TABLE_SCHEMAS,
)
from skyledger.sinks.base import Table
from skyledger.sinks.folder_tables import FolderTable
from skyledger.sources.topics import Topic
from skyledger.streaming.intake import start_consumer
from skyledger.streaming.runtime import (
    MicroBatch,
    Job,
    RunSettings,
    start_foreach_batch,
)

BRIDGE_GROUP = "bridge"
ACCEPTED = "accepted"
# Stored in the checkpoint directory. Like Kafka's starting offsets, the positions are fixed on the first run.
START_POSITIONS = "start-positions.json"

_PROGRESS_SCHEMA = (
    "batch_no BIGINT, batch_date DATE, partition_no BIGINT, group_name STRING, next_offset BIGINT, "
    "n_published BIGINT, n_unreadable BIGINT"
)


def create_publisher(
    spark: SparkSession, target: Topic
) -> Callable[[MicroBatch], None]:
    """Initialize the target topic and return a handler that publishes a micro-batch to it."""
    target.create(spark)
    return lambda batch: target.publish(batch.rows, batch.token)


def start_publishing(messages: DataFrame, target: Topic, settings: RunSettings) -> Job:
    """Publish a stream of messages, preserving their keys."""
    return start_foreach_batch(
        messages, create_publisher(messages.sparkSession, target), settings
    )


def start_bridge(
    spark: SparkSession, source: Topic, target: Topic, settings: RunSettings
) -> Job:
    """Transcode JSON readings to Avro, one output message per input. Malformed messages become zero-filled records."""
    return start_consumer(
        spark,
        source,
        JSON_MESSAGE_SCHEMA,
        create_publisher(spark, target),
        settings,
        transcode,
    )


def start_bridge_from_commits(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    commits: DataFrame,
    reached: FolderTable,
    settings: RunSettings,
    group: str = BRIDGE_GROUP,
) -> Job:
    """Resume the bridge from a consumer group's committed offsets, transcoding only unconsumed messages.

    After each published batch, the new offsets are appended to ``reached``. They are combined with ``commits``
    at startup, so even a run with a new checkpoint publishes no duplicates.
    """
    target.create(spark)
    reached.create(StructType.fromDDL(TABLE_SCHEMAS["offset_commits"]))
    path = HadoopPath(spark, settings.checkpoint) / START_POSITIONS
    positions = load_or_init_positions(
        path, lambda: get_group_positions(commits.unionByName(reached.read()), group)
    )

    def publish_and_commit(batch: MicroBatch) -> None:
        with persisted(batch.rows) as messages:
            target.publish(messages, batch.token)
            reached.write(build_commits(messages, group, batch.number), batch.token)

    return start_consumer(
        spark,
        source.starting_at(positions),
        JSON_MESSAGE_SCHEMA,
        publish_and_commit,
        settings,
        transcode,
    )


def start_bridge_with_progress(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    log: Table,
    settings: RunSettings,
    group: str = BRIDGE_GROUP,
    begin_at: str = "earliest",
) -> Job:
    """Run the bridge, committing its offsets to ``log`` and to the consumer group after each published batch.

    A commit has a row for every partition seen so far, with the batch's latest arrival date and counts of
    published and malformed messages. Offsets never decrease, and external tools can monitor or resume from them.
    """
    target.create(spark)
    schema = StructType.fromDDL(_PROGRESS_SCHEMA)
    log.create(schema)
    committed_df = (
        log.read()
        .filter(col("group_name") == group)
        .groupBy("partition_no")
        .agg(F.max("next_offset"))
    )
    # Safe to collect: like the connector's own offsets, positions and counts have only one entry per partition.
    positions = dict(committed_df.collect())

    def publish_and_commit(batch: MicroBatch) -> None:
        with persisted(batch.rows) as messages:
            target.publish(messages.drop("is_readable"), batch.token)
            progress_aggs = F.max("msg_offset") + 1, timestamp_to_utc_date(
                F.max("arrived_at")
            )
            metrics = count("*"), count_if(~col("is_readable"))
            partition_stats = (
                messages.groupBy("partition_no").agg(*progress_aggs, *metrics).collect()
            )
        if not partition_stats:
            return
        counts = {}
        batch_date = max(row[2] for row in partition_stats)
        for partition, next_offset, _, *metrics in partition_stats:
            positions[partition], counts[partition] = (
                max(next_offset, positions.get(partition, next_offset)),
                metrics,
            )
        rows = [
            (
                batch.number,
                batch_date,
                partition,
                group,
                offset,
                *counts.get(partition, (0, 0)),
            )
            for partition, offset in positions.items()
        ]
        commits = pa.table(dict(zip(schema.names, zip(*rows))))
        log.write(spark.createDataFrame(commits, schema).coalesce(1), batch.token)
        source.commit(spark, group, positions)

    def encode_messages(messages: DataFrame) -> DataFrame:
        return encode_avro(parse_json(messages)).select(
            *ENVELOPE_FIELDS, "value", "is_readable"
        )

    topic = source.beginning_at(
        begin_at, HadoopPath(spark, settings.checkpoint) / START_POSITIONS
    )
    return start_consumer(
        spark, topic, JSON_MESSAGE_SCHEMA, publish_and_commit, settings, encode_messages
    )


def verdict() -> Column:
    """Return the rejection reason for a parsed message, or 'accepted' if it is a valid reading."""
    return (
        when(~col("is_readable"), "unreadable")
        .when(col("bad_fields") != "", "bad_field")
        .when(coalesce("id", lit(0)) == 0, "no_id")
        .when(coalesce("datetime", lit(0)) == 0, "no_time")
        .otherwise(ACCEPTED)
    )


def start_validation(
    spark: SparkSession,
    source: Topic,
    accepted: Table,
    quarantine: Table,
    settings: RunSettings,
) -> Job:
    """Store valid messages as typed readings, and quarantine the rest with their raw payload and rejection reason."""
    is_accepted = col("verdict") == ACCEPTED

    def validate_messages(messages: DataFrame) -> DataFrame:
        validated_df = parse_json(messages).withColumn("verdict", verdict())
        # Keep the raw payload only for quarantined messages, so the cached batch shared by both writes stays small.
        return validated_df.withColumn("value", when(~is_accepted, col("value")))

    empty_df = validate_messages(spark.createDataFrame([], JSON_MESSAGE_SCHEMA))
    outputs = [
        (accepted, is_accepted, [*ENVELOPE_FIELDS, *READING_FIELDS]),
        (
            quarantine,
            ~is_accepted,
            [*ENVELOPE_FIELDS, "value", "verdict", "bad_fields", "id", "datetime"],
        ),
    ]
    for table, _, columns in outputs:
        table.create(empty_df.select(*columns).schema)

    def route_batch(batch: MicroBatch) -> None:
        with persisted(batch.rows) as messages:
            for table, condition, columns in outputs:
                table.write(messages.filter(condition).select(*columns), batch.token)

    return start_consumer(
        spark, source, JSON_MESSAGE_SCHEMA, route_batch, settings, validate_messages
    )


def start_forwarding(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    settings: RunSettings,
    encoding: str = "json",
) -> Job:
    """Copy a 'json' or 'avro' topic, rate-limited by ``settings.limit``, tagging each message with its ``batch_no``."""
    schema = {"json": JSON_MESSAGE_SCHEMA, "avro": AVRO_MESSAGE_SCHEMA}[encoding]
    target.create(spark)

    def forward_batch(batch: MicroBatch) -> None:
        target.publish(
            batch.rows.withColumn("batch_no", lit(batch.number).cast("long")),
            batch.token,
        )

    return start_consumer(spark, source, schema, forward_batch, settings)

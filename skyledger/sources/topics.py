"""Message topics backed by Kafka or by a directory of Parquet files.

Both are read as a stream of ``msg_id, partition_no, msg_offset, arrived_at, key, value``. Messages may also have
``headers``, which are returned only if the read schema includes that column.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    shiftleft,
    struct,
)
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath, escape_glob
from skyledger.operators.offsets import (
    collect_positions,
    get_next_offsets,
    load_or_init_positions,
    with_position,
)
from skyledger.sinks.commits import append_once

DEFAULT_ROWS_PER_FILE = 1_000_000
_ROWS_PER_FILE_NAME = "_rows_per_file"


class Topic(Protocol):
    def read(
        self, spark: SparkSession, schema: str, limit: int | None = None
    ) -> DataFrame:
        """Stream the topic from its earliest message, at most ``limit`` messages per micro-batch."""

    def create(self, spark: SparkSession) -> None:
        """Initialize the topic so that consumers can start before the first message is published."""

    def publish(self, messages: DataFrame, token: str) -> None:
        """Publish one batch of messages."""

    def starting_at(self, positions: Mapping[int, int]) -> "Topic":
        """Return a copy that reads only the given partitions, starting at the given offsets."""

    def skipping(self, positions: Mapping[int, int]) -> "Topic":
        """Return a copy that skips offsets below ``positions``, an earlier result of :meth:`end_positions`."""

    def beginning_at(self, position: str, record: HadoopPath) -> "Topic":
        """Return the topic configured to start at the 'earliest' or 'latest' offsets.

        The latest offsets are resolved once. A topic that cannot checkpoint them stores them in the file ``record``.
        """

    def end_positions(self, spark: SparkSession) -> dict[int, int]:
        """Return each partition's end offset, which is one past its last message."""

    def commit(
        self, spark: SparkSession, group: str, positions: Mapping[int, int]
    ) -> None:
        """Commit a consumer group's offsets to the topic's broker, if it has one."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or a directory tree of them. Batches are published exactly once.

    ``rows_per_file`` is the maximum row count per file. Publishing enforces and stores it, so consumers can omit it.
    :meth:`read` consumes whole files, so it needs this value for rate limiting and fails any batch with a larger
    file. ``min_partitions`` repartitions each micro-batch into that many tasks, like the Kafka option of that name.
    """

    path: str
    rows_per_file: int | None = None
    min_partitions: int | None = None
    positions: Mapping[int, int] | None = None
    other_partitions: bool = False

    def starting_at(self, positions: Mapping[int, int]) -> "FolderTopic":
        return replace(self, positions=positions, other_partitions=False)

    def skipping(self, positions: Mapping[int, int]) -> "FolderTopic":
        return replace(self, positions=positions, other_partitions=True)

    def beginning_at(self, position: str, record: HadoopPath) -> "FolderTopic":
        if position == "latest":
            return self.skipping(
                load_or_init_positions(record, lambda: self.end_positions(record.spark))
            )
        if position != "earliest":
            raise ValueError(
                f"a reader begins at the 'earliest' or the 'latest' message, not at {position!r}"
            )
        return self

    def end_positions(self, spark: SparkSession) -> dict[int, int]:
        return collect_positions(
            get_next_offsets(
                self.published(spark, "partition_no BIGINT, msg_offset BIGINT")
            )
        )

    def commit(
        self, spark: SparkSession, group: str, positions: Mapping[int, int]
    ) -> None:
        """No-op: folder topics have no consumer groups."""

    def read(
        self, spark: SparkSession, schema: str, limit: int | None = None
    ) -> DataFrame:
        if limit is None:
            return self._spread(self._pending(self._stream(spark, schema)))
        max_rows = self.rows_per_file or self._recorded_size(spark)
        if not max_rows or max_rows > limit:
            raise ValueError(
                f"a limit of {limit} needs files known to hold at most that many messages"
            )
        messages = self._stream(spark, schema, maxFilesPerTrigger=limit // max_rows)
        error_message = concat(
            "_metadata.file_path", lit(f" holds more than {max_rows} messages")
        )
        validated_df = messages.filter(
            assert_true(col("_metadata.row_index") < max_rows, error_message).isNull()
        )
        return self._spread(self._pending(validated_df))

    def read_places(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream each message's location: ``partition_no``, ``msg_offset``, ``file`` and ``file_row``."""
        location_cols = col("_metadata.file_path").alias("file"), col(
            "_metadata.row_index"
        ).alias("file_row")
        return self._pending(
            self._stream(spark, schema).select(
                "partition_no", "msg_offset", *location_cols
            )
        )

    def read_ranges(self, ranges: DataFrame, schema: str) -> DataFrame:
        """Read one batch's offset ranges, opening only their files and pushing the offset bounds down to the scan."""
        bound_aggs = (
            F.min("partition_no"),
            F.max("partition_no"),
            F.min("first.msg_offset"),
            F.max("last.msg_offset"),
        )
        files, *bounds = (
            ranges.coalesce(1).agg(collect_set("file"), *bound_aggs).first()
        )
        df = ranges.sparkSession.read.schema(schema).parquet(
            *(escape_glob(unquote(file)) for file in files)
        )
        # A file reported under a different path would match no range, silently dropping its messages.
        df = df.filter(
            assert_true(
                col("_metadata.file_path").isin(files), "a file has no range"
            ).isNull()
        )
        pruned_df = df.filter(
            col("partition_no").between(*bounds[:2])
            & col("msg_offset").between(*bounds[2:])
        )
        location = struct("msg_offset", col("_metadata.row_index").alias("file_row"))
        candidates_df = pruned_df.withColumns(
            {"_file": col("_metadata.file_path"), "_place": location}
        )
        join_conditions = [
            candidates_df["partition_no"] == ranges["partition_no"],
            candidates_df["_file"] == ranges["file"],
            candidates_df["_place"].between(ranges["first"], ranges["last"]),
        ]
        return self._spread(
            candidates_df.join(ranges, join_conditions, "left_semi").drop(
                "_file", "_place"
            )
        )

    def create(self, spark: SparkSession) -> None:
        folder = HadoopPath(spark, self.path).create()
        if not (folder / _ROWS_PER_FILE_NAME).exists():
            (folder / _ROWS_PER_FILE_NAME).write_text(
                str(self.rows_per_file or DEFAULT_ROWS_PER_FILE)
            )

    def publish(self, messages: DataFrame, token: str) -> None:
        spark = messages.sparkSession
        self.create(spark)
        stored_max_rows = self._recorded_size(spark)
        max_rows = min(stored_max_rows, self.rows_per_file or stored_max_rows)
        append_once(
            messages,
            HadoopPath(spark, self.path),
            token,
            maxRecordsPerFile=str(max_rows),
        )

    def published(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def _recorded_size(self, spark: SparkSession) -> int | None:
        metadata_path = HadoopPath(spark, self.path) / _ROWS_PER_FILE_NAME
        return int(metadata_path.read_text()) if metadata_path.exists() else None

    def _stream(self, spark: SparkSession, schema: str, **options: int) -> DataFrame:
        parent, separator, name = self.path.rpartition("/")
        # The streaming file source accepts a directory or a glob pattern, but not a single file.
        path = (
            f"{parent}{separator}{{{name}}}"
            if HadoopPath(spark, self.path).is_file()
            else self.path
        )
        return (
            spark.readStream.schema(schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(path)
        )

    def _pending(self, messages: DataFrame) -> DataFrame:
        if self.positions is None:
            return messages
        is_pending = coalesce(
            col("msg_offset") >= col("_position"), lit(self.other_partitions)
        )
        return (
            with_position(messages, self.positions, "_position")
            .filter(is_pending)
            .drop("_position")
        )

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.min_partitions, messages.columns[0])
            if self.min_partitions
            else messages
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Batches are published at least once.

    ``options`` are passed to the connector, for example ``startingOffsets``, ``minPartitions`` or ``kafka.*`` settings.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    positions: Mapping[int, int] | None = None
    other_partitions: bool = False

    def starting_at(self, positions: Mapping[int, int]) -> "KafkaTopic":
        return replace(self, positions=positions, other_partitions=False)

    def skipping(self, positions: Mapping[int, int]) -> "KafkaTopic":
        return replace(self, positions=positions, other_partitions=True)

    def beginning_at(self, position: str, record: HadoopPath) -> "KafkaTopic":
        return replace(self, options={"startingOffsets": position, **self.options})

    def end_positions(self, spark: SparkSession) -> dict[int, int]:
        java = spark._jvm.java
        kafka = spark._jvm.org.apache.kafka
        offset_specs = java.util.HashMap()
        with self._admin(spark) as admin:
            for info in (
                admin.describeTopics([self.name])
                .allTopicNames()
                .get()
                .get(self.name)
                .partitions()
            ):
                partition = kafka.common.TopicPartition(self.name, info.partition())
                offset_specs.put(partition, kafka.clients.admin.OffsetSpec.latest())
            end_offsets = admin.listOffsets(offset_specs).all().get()
            return {
                partition.partition(): end_offsets.get(partition).offset()
                for partition in end_offsets
            }

    def client_settings(self) -> dict[str, str]:
        """Return the Kafka client config: the bootstrap servers and the ``kafka.*`` options without their prefix."""
        config = {
            key.removeprefix("kafka."): value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {"bootstrap.servers": self.servers, **config}

    def commit(
        self, spark: SparkSession, group: str, positions: Mapping[int, int]
    ) -> None:
        """Commit offsets via the admin client, since Spark's connector never commits. The group must be inactive."""
        java = spark._jvm.java
        kafka = spark._jvm.org.apache.kafka
        offsets = java.util.HashMap()
        for partition, offset in positions.items():
            position = kafka.clients.consumer.OffsetAndMetadata(offset)
            offsets.put(kafka.common.TopicPartition(self.name, partition), position)
        with self._admin(spark) as admin:
            admin.alterConsumerGroupOffsets(group, offsets).all().get()

    @contextmanager
    def _admin(self, spark: SparkSession) -> Iterator:
        settings = spark._jvm.java.util.HashMap(self.client_settings())
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(settings)
        try:
            yield admin
        finally:
            admin.close()

    def read_options(self, limit: int | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            **self.options,
        }
        if self.positions is None or self.other_partitions:
            options["subscribe"] = self.name
        else:
            options["assign"] = json.dumps({self.name: sorted(self.positions)})
        if self.positions is not None:
            options["startingOffsets"] = json.dumps({self.name: dict(self.positions)})
        if limit is not None:
            options["maxOffsetsPerTrigger"] = str(limit)
        return options

    def read(
        self, spark: SparkSession, schema: str, limit: int | None = None
    ) -> DataFrame:
        options = {
            "includeHeaders": "headers" in StructType.fromDDL(schema).names,
            **self.read_options(limit),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load(), schema
        )

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are created on the brokers."""

    def publish(self, messages: DataFrame, token: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        kafka_columns = [
            name for name in messages.columns if name in ("key", "value", "headers")
        ]
        messages.select(*kafka_columns).write.format("kafka").options(**options).save()


def from_kafka_records(records: DataFrame, schema: str) -> DataFrame:
    """Rename and cast the Kafka source columns to the message schema."""
    partition = col("partition").cast("long")
    target_schema = StructType.fromDDL(schema)
    return records.select(
        # Unique for offsets below 2^48, and monotonically increasing within a partition.
        (shiftleft(partition, 48) + col("offset")).alias("msg_id"),
        partition.alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("key"),
        col("value").cast(target_schema["value"].dataType).alias("value"),
        *(name for name in target_schema.names if name == "headers"),
    )

"""Topic migrations: schema upgrades and repartitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull

from skyledger.folders import HadoopPath, create_temp_dir
from skyledger.operators.routing import (
    migrate_commits,
    repartitioned,
    with_old_positions,
)
from skyledger.operators.versions import decode_versions, load_schemas
from skyledger.plans.streams.backlog import Backlog
from skyledger.schemas import ENVELOPE_FIELDS, READING_FIELDS, VERSIONED_MESSAGE_SCHEMA
from skyledger.sinks.commits import get_batch_folder
from skyledger.sinks.folder_tables import FolderTable
from skyledger.sizing import sized_shuffles, choose_num_tasks
from skyledger.sources.tables import read_table
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.bridge import BRIDGE_GROUP
from skyledger.streaming.upgrade import resolve_schema_folder, start_schema_upgrade

_REPARTITION_TOKEN = "repartitioned"


def job_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Avro messages as schema v1 and JSON messages as v2 to one topic, then read them all as v2."""
    json_backlog = Backlog(spark, data_dir, "json_messages")
    avro_backlog = Backlog(spark, data_dir, "avro_messages")
    target = json_backlog.output_topic()
    rejects = (json_backlog.table("unreadable"), json_backlog.table("undecodable"))
    start_schema_upgrade(
        spark,
        json_backlog.topic,
        avro_backlog.topic,
        target,
        *rejects,
        json_backlog.settings,
    ).wait()
    decoded_df = decode_versions(
        target.published(spark, VERSIONED_MESSAGE_SCHEMA),
        load_schemas(resolve_schema_folder(spark, target)),
    )
    datum_hex = F.hex("value").alias("datum_hex")
    return decoded_df.select(
        "schema_version", "msg_id", "key", datum_hex, *READING_FIELDS, "wind_speed"
    )


def repartition_topic(
    source: DataFrame, commits: DataFrame, target: str, partitions: int
) -> DataFrame:
    """Copy a stored topic to a folder topic with balanced ``partitions``, preserving per-key ordering.

    Three outputs are written to ``target``, each atomically and in this order: the new topic (``messages``), the
    key-to-partition mapping for producers (``routes``), and a committed offset for every consumer group and
    partition (``positions``). Rerunning after an interruption writes only the missing outputs, deriving them from
    the stored messages. Stop all producers and consumers first. Returns the messages as stored in the new topic.
    """
    spark = source.sparkSession
    target_dir = HadoopPath(spark, target)
    batch_dir = get_batch_folder(target_dir / "messages", _REPARTITION_TOKEN)
    partitions_file = target_dir / "_partitions"
    if partitions_file.exists() and int(partitions_file.read_text()) != partitions:
        raise ValueError(
            f"{target} was begun with {partitions_file.read_text()} partitions"
        )
    if not batch_dir.exists():
        messages_df = repartitioned(source, partitions).sortWithinPartitions(
            "partition_no", "msg_offset"
        )
        if not partitions_file.exists():
            partitions_file.write_text(str(partitions))
        FolderTopic(str(target_dir / "messages")).publish(
            messages_df, _REPARTITION_TOKEN
        )
    schema = source.select(*ENVELOPE_FIELDS, "value").schema.toDDL()
    migrated_df = FolderTopic(str(target_dir / "messages")).published(
        spark, f"{schema}, old_partition BIGINT, old_offset BIGINT"
    )

    def write_table_once(name: str, df: DataFrame) -> None:
        table = FolderTable(spark, target_dir / name)
        table.create(df.schema)
        if not table.has_written(_REPARTITION_TOKEN):
            with sized_shuffles(spark, choose_num_tasks(migrated_df)):
                table.write(df, _REPARTITION_TOKEN)

    write_table_once(
        "routes",
        migrated_df.filter(isnotnull("key")).select("key", "partition_no").distinct(),
    )
    write_table_once("positions", migrate_commits(migrated_df, commits, partitions))
    return migrated_df


def job_topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON topic rebalanced over twice as many partitions, with the bridge group's resume offsets."""
    messages_df, commits_df = (
        read_table(spark, data_dir, name)
        for name in ("json_messages", "offset_commits")
    )
    num_partitions = max(2 * messages_df.select("partition_no").distinct().count(), 1)
    target_dir = create_temp_dir(spark, "repartitioned")
    migrated_df = repartition_topic(
        messages_df, commits_df, str(target_dir), num_partitions
    )

    is_bridge_group = col("group_name") == BRIDGE_GROUP
    offsets_df = (
        FolderTable(spark, target_dir / "positions").read().filter(is_bridge_group)
    )
    resume_offsets_df = broadcast(
        offsets_df.select("partition_no", col("next_offset").alias("resume_offset"))
    )
    partition_counts_df = broadcast(migrated_df.groupBy("partition_no").count())
    flagged_df = with_old_positions(
        migrated_df, commits_df.filter(is_bridge_group), "left"
    )
    return (
        flagged_df.join(resume_offsets_df, "partition_no", "left")
        .join(partition_counts_df, "partition_no")
        .select(
            "msg_id",
            "key",
            "value",
            col("partition_no").alias("new_partition"),
            col("msg_offset").alias("new_offset"),
            "unread",
            coalesce("resume_offset", "count").alias("resume_offset"),
        )
    )

"""Cut over to a new bridge on an active topic: go live from the latest offsets, then backfill the history.

When a consumer group first joins, each partition's end offset is stored as its start offset. The live run reads from
that offset onward and the backfill reads everything below it, so together they publish every message once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.folders import HadoopPath
from skyledger.operators.messages import transcode
from skyledger.operators.offsets import load_or_init_positions, with_position
from skyledger.schemas import JSON_MESSAGE_SCHEMA
from skyledger.sources.topics import Topic
from skyledger.streaming.bridge import BRIDGE_GROUP, START_POSITIONS, create_publisher
from skyledger.streaming.intake import start_consumer
from skyledger.streaming.runtime import Job, RunSettings


def start_cutover(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    settings: RunSettings,
    group: str = BRIDGE_GROUP,
    backfill: bool = False,
) -> Job:
    """Run the bridge from the end offsets recorded when ``group`` joined, or backfill the history before them.

    Use the same checkpoint for both runs; they can run concurrently. A restart resumes from the checkpoint and never
    skips to the latest offsets again. A backfill stops when complete, and rerunning it publishes nothing. In a folder
    topic, each message also includes its ``route`` and its partition's ``start_offset``, which is null for partitions
    that were empty when the group joined.
    """
    settings = settings.for_stage(group)
    path = HadoopPath(spark, settings.checkpoint) / START_POSITIONS

    def init_group_offsets() -> dict[int, int]:
        if backfill:
            raise ValueError(
                f"group {group!r} has not gone live with the checkpoint {settings.checkpoint}"
            )
        end_offsets = source.end_positions(spark)
        source.commit(spark, group, end_offsets)
        return end_offsets

    start_offsets = load_or_init_positions(path, init_group_offsets)
    route = "backfill" if backfill else "live"

    def transform(messages: DataFrame) -> DataFrame:
        routed_df = with_position(
            transcode(messages), start_offsets, "start_offset"
        ).withColumn("route", lit(route))
        return (
            routed_df.filter(col("msg_offset") < col("start_offset"))
            if backfill
            else routed_df
        )

    topic, run_settings = (
        (source, settings.once())
        if backfill
        else (source.skipping(start_offsets), settings)
    )
    return start_consumer(
        spark,
        topic,
        JSON_MESSAGE_SCHEMA,
        create_publisher(spark, target),
        run_settings.for_stage(route),
        transform,
    )

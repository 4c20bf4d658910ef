"""Streaming jobs that consume the JSON topic."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyledger.functions.clock import DAY, arrival_epoch_seconds, floor_to
from skyledger.operators.offsets import (
    collect_positions,
    get_next_offsets,
    with_position,
)
from skyledger.plans.ingest.codecs import with_hex_payload
from skyledger.plans.streams.backlog import Backlog
from skyledger.schemas import AVRO_MESSAGE_SCHEMA, JSON_MESSAGE_SCHEMA
from skyledger.sources.replay import DailyReplay, Replay
from skyledger.sources.tables import get_json_partitions, read_table
from skyledger.streaming.bridge import (
    ACCEPTED,
    start_bridge,
    start_bridge_from_commits,
    start_bridge_with_progress,
    start_forwarding,
    start_validation,
)
from skyledger.streaming.cutover import start_cutover
from skyledger.streaming.measures import start_end_to_end
from skyledger.streaming.runtime import start_append_sink

_BATCHES_PER_BACKLOG = 4


def source_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the JSON topic and return each message's key and raw value."""
    backlog = Backlog(spark, data_dir, "json_messages")
    received_table = backlog.table("received")
    messages_df = replace(backlog.topic, min_partitions=None).read(
        spark, JSON_MESSAGE_SCHEMA
    )
    start_append_sink(
        messages_df.select("msg_id", "key", "value"), received_table, backlog.settings
    ).wait()
    return received_table.read()


def job_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bridge and return its output: one Avro message per JSON message, with the same key."""
    backlog = Backlog(spark, data_dir, "json_messages")
    avro_topic = backlog.output_topic()
    start_bridge(spark, backlog.topic, avro_topic, backlog.settings).wait()
    return with_hex_payload(
        avro_topic.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id", "key"
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bridge once per arrival date, resuming from its checkpoint, and return the published messages."""
    backlog = Backlog(spark, data_dir, "json_messages")
    avro_topic = backlog.output_topic()
    messages_df = read_table(spark, data_dir, "json_messages")
    replay = DailyReplay(messages_df, get_json_partitions(spark))
    for _ in replay.release():
        start_bridge(spark, replay.topic, avro_topic, backlog.settings).wait()
    return with_hex_payload(
        avro_topic.published(spark, AVRO_MESSAGE_SCHEMA), "msg_id", "key"
    )


def job_bridge_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the bridge from its consumer group's committed offsets and return the published messages."""
    backlog = Backlog(spark, data_dir, "json_messages")
    avro_topic = backlog.output_topic()
    commits_df = read_table(spark, data_dir, "offset_commits")
    start_bridge_from_commits(
        spark,
        backlog.topic,
        avro_topic,
        commits_df,
        backlog.table("positions"),
        backlog.settings,
    ).wait()
    return with_hex_payload(
        avro_topic.published(spark, AVRO_MESSAGE_SCHEMA),
        "msg_id",
        "partition_no",
        "msg_offset",
        "key",
    )


def job_bridge_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets the bridge commits for its consumer group, with one micro-batch per arrival date."""
    backlog = Backlog(spark, data_dir, "json_messages")
    avro_topic = backlog.output_topic()
    commit_log = backlog.table("commits")
    backlog.run_by_day(
        lambda topic, settings: start_bridge_with_progress(
            spark, topic, avro_topic, commit_log, settings
        )
    )
    return commit_log.read().drop("batch_no")


def job_live_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of a new bridge that cuts over at the start of the last day, stops at noon, then backfills."""
    backlog = Backlog(spark, data_dir, "json_messages")
    messages_df = read_table(spark, data_dir, "json_messages")
    cutover_time = (
        messages_df.agg(floor_to(F.max(arrival_epoch_seconds()), DAY)).first()[0] or 0
    )
    end_offsets = collect_positions(
        get_next_offsets(messages_df.filter(arrival_epoch_seconds() < cutover_time))
    )
    is_history = col("msg_offset") < col("end")
    is_morning = arrival_epoch_seconds() < cutover_time + DAY // 2
    step = (
        when(is_history, "history").when(is_morning, "morning").otherwise("afternoon")
    )
    replay = Replay(
        with_position(messages_df, end_offsets, "end"), step, get_json_partitions(spark)
    )

    avro_topic = backlog.output_topic()
    live_settings = replace(backlog.settings, interval="0 seconds")
    replay.release_step("history")
    with start_cutover(spark, replay.topic, avro_topic, live_settings) as job:
        replay.release_step("morning")
        job.catch_up()
    replay.release_step("afternoon")
    live_job = start_cutover(spark, replay.topic, avro_topic, backlog.settings)
    live_job.along_with(
        lambda: start_cutover(
            spark, replay.topic, avro_topic, backlog.settings, backfill=True
        )
    ).wait()
    published_df = avro_topic.published(
        spark, f"{AVRO_MESSAGE_SCHEMA}, start_offset BIGINT, route STRING"
    )
    return with_hex_payload(
        published_df, "msg_id", "partition_no", "key", "start_offset", "route"
    )


def job_json_to_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON topic through the bridge and the measures job and return the measures table."""
    backlog = Backlog(spark, data_dir, "json_messages")
    target = backlog.sql_table("measures")
    start_end_to_end(
        spark,
        backlog.topic,
        backlog.output_topic(),
        target,
        backlog.table("rejects"),
        backlog.settings,
    ).wait()
    return target.read()


def job_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON message's validation result, read from the accepted and quarantine tables."""
    backlog = Backlog(spark, data_dir, "json_messages")
    accepted_table = backlog.table("accepted")
    quarantine_table = backlog.table("quarantine")
    start_validation(
        spark, backlog.topic, accepted_table, quarantine_table, backlog.settings
    ).wait()
    columns = ["msg_id", "verdict", "bad_fields", "id", "datetime"]
    valid_df = accepted_table.read().withColumns(
        {"verdict": lit(ACCEPTED), "bad_fields": lit("")}
    )
    return valid_df.select(*columns).union(quarantine_table.read().select(*columns))


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the JSON topic, forwarded with a rate limit of a quarter of the backlog per micro-batch."""
    backlog = Backlog(spark, data_dir, "json_messages")
    max_batch_size = max(
        math.ceil(
            read_table(spark, data_dir, "json_messages").count() / _BATCHES_PER_BACKLOG
        ),
        1,
    )
    mirror_topic = backlog.output_topic()
    start_forwarding(
        spark,
        backlog.topic,
        mirror_topic,
        replace(backlog.settings, limit=max_batch_size),
    ).wait()
    return mirror_topic.published(
        spark, f"{JSON_MESSAGE_SCHEMA}, batch_no BIGINT"
    ).drop("arrived_at")

"""Message transport metrics: arrival delay, consumer lag, topic-to-archive reconciliation and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lag,
    least,
    lit,
    max_by,
    shiftright,
    unix_seconds,
    when,
)

from skyledger.folders import materialize
from skyledger.functions.clock import HOUR, arrival_epoch_seconds, floor_to, hour_start
from skyledger.functions.plausibility import (
    is_within_clock_tolerance,
    has_station_and_time,
)
from skyledger.operators.cleaning import deduplicate_readings
from skyledger.operators.messages import decode_valid_readings, zero_fill
from skyledger.operators.offsets import commit_sort_key
from skyledger.operators.series import with_cumulative_aggregate
from skyledger.schemas import READING_FIELDS
from skyledger.sources.tables import read_table

DELAY_PERCENTILES = (50, 95, 99)
# Minimum fraction of a partition's messages for a key to be reported as hot.
HOT_KEY_FRACTION = 0.001

_CONSUMER_KEYS = ["group_name", "partition_no"]
# A bucket spans 2 ** _BUCKET_BITS offsets.
_BUCKET_BITS = 16


def _compute_delay_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per arrival hour, using counts per distinct delay to avoid a full sort."""
    counts = readings.groupBy(
        "hour_start", (arrival_epoch_seconds() - col("datetime")).alias("delay")
    ).count()
    distribution = with_cumulative_aggregate(
        counts, "n_below", F.sum, "count", ["hour_start"], "delay", total="n_readings"
    )
    cumulative_count = col("n_below") + col("count")
    return distribution.groupBy("hour_start", "n_readings").agg(
        *(
            F.min(
                when(
                    100 * cumulative_count >= percentile * col("n_readings"),
                    col("delay"),
                )
            ).alias(f"p{percentile}_s")
            for percentile in DELAY_PERCENTILES
        ),
        F.max("delay").alias("max_s"),
    )


def _find_out_of_order_deliveries(readings: DataFrame) -> DataFrame:
    """Return readings that arrived after a newer reading from the same station.

    The newer reading only counts if its event time is within the clock tolerance.
    """
    first_arrival = F.min(when(is_within_clock_tolerance(), col("arrived_at"))).alias(
        "first_arrival"
    )
    arrivals = readings.groupBy("id", "datetime").agg(
        first_arrival, F.max("arrived_at").alias("last_arrival")
    )
    with_newer_arrival = with_cumulative_aggregate(
        arrivals,
        "newer_arrived_at",
        F.min,
        "first_arrival",
        ["id"],
        "datetime",
        descending=True,
    )
    affected = with_newer_arrival.filter(
        col("newer_arrived_at") < col("last_arrival")
    ).drop("first_arrival", "last_arrival")
    return readings.join(affected, ["id", "datetime"]).filter(
        col("newer_arrived_at") < col("arrived_at")
    )


def profile_delays(readings: DataFrame) -> DataFrame:
    """Compute delay percentiles in seconds and the number of out-of-order readings per arrival hour."""
    deduplicated = deduplicate_readings(
        readings.filter(has_station_and_time()), "id", "datetime", "arrived_at"
    ).drop("reading_id")
    deduplicated = materialize(deduplicated).withColumn(
        "hour_start", hour_start(arrival_epoch_seconds())
    )
    out_of_order = (
        _find_out_of_order_deliveries(deduplicated)
        .groupBy("hour_start")
        .agg(count("*").alias("n_out_of_order"))
    )
    return (
        _compute_delay_percentiles(deduplicated)
        .join(out_of_order, "hour_start", "left")
        .fillna({"n_out_of_order": 0})
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order readings to help choose a watermark delay."""
    return profile_delays(read_table(spark, data_dir, "readings"))


def _compute_positions_and_rewinds(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset and the rewind count per consumer group and partition.

    Consecutive commits are compared first within each hour, then across hour boundaries.
    """
    distinct_commits = commits.distinct().withColumn(
        "hour", floor_to(unix_seconds("committed_at"), HOUR)
    )
    commit_window = Window.partitionBy(*_CONSUMER_KEYS, "hour").orderBy(
        "committed_at", "commit_id"
    )
    hourly = (
        distinct_commits.withColumn(
            "steps_back", col("next_offset") < lag("next_offset").over(commit_window)
        )
        .groupBy(*_CONSUMER_KEYS, "hour")
        .agg(
            F.min(commit_sort_key())["next_offset"].alias("opening"),
            F.max(commit_sort_key())["next_offset"].alias("closing"),
            count_if("steps_back").alias("n_rewinds"),
        )
    )
    hour_window = Window.partitionBy(*_CONSUMER_KEYS).orderBy("hour")
    return (
        hourly.withColumn(
            "steps_back", col("opening") < lag("closing").over(hour_window)
        )
        .groupBy(*_CONSUMER_KEYS)
        .agg(
            max_by("closing", "hour").alias("next_offset"),
            (F.sum("n_rewinds") + count_if("steps_back")).alias("n_rewinds"),
        )
    )


def _add_pending(
    consumers: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update each consumer's backlog with ``n`` and ``oldest`` from the ``counts`` at or after its ``position``."""
    descending_window = Window.partitionBy(*keys).orderBy(desc("position"))
    backlog = {
        "n_pending": col("n_pending")
        + coalesce(F.sum("n").over(descending_window), lit(0)),
        "oldest_pending": least(
            "oldest_pending", F.min("oldest").over(descending_window)
        ),
    }
    combined = consumers.unionByName(counts, allowMissingColumns=True).withColumns(
        backlog
    )
    return combined.filter(col("group_name").isNotNull()).select(*consumers.columns)


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the committed offset, rewind count and backlog per consumer group and partition.

    Offsets have gaps, so messages must be counted. Counts are pre-aggregated per offset bucket and shared by all
    groups; only buckets containing a committed offset are processed message by message.
    """
    bucket_keys = ["partition_no", "bucket"]
    consumers = _compute_positions_and_rewinds(commits).withColumns(
        {
            "n_pending": lit(0),
            "oldest_pending": lit(None).cast("timestamp"),
            "bucket": shiftright("next_offset", _BUCKET_BITS),
        }
    )
    message_offsets = messages.select(
        "partition_no",
        shiftright("msg_offset", _BUCKET_BITS).alias("bucket"),
        col("msg_offset").alias("position"),
        lit(1).alias("n"),
        col("arrived_at").alias("oldest"),
    )
    current_bucket_offsets = message_offsets.join(consumers, bucket_keys, "left_semi")
    bucket_counts = message_offsets.groupBy(
        "partition_no", col("bucket").alias("position")
    ).agg(count("*").alias("n"), F.min("oldest").alias("oldest"))
    consumers = _add_pending(
        consumers.withColumn("position", col("next_offset")),
        current_bucket_offsets,
        bucket_keys,
    )
    consumers = _add_pending(
        consumers.withColumn("position", col("bucket") + 1),
        bucket_counts,
        ["partition_no"],
    )
    return consumers.drop("bucket", "position")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag on the JSON topic, for review before a restart."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "json_messages"),
    )


def reconcile(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Count ``(id, datetime)`` keys per hour that are topic-only, archive-only, matching or mismatched."""
    topic = decode_valid_readings(messages).select(
        *READING_FIELDS, lit(True).alias("from_topic")
    )
    archive = zero_fill(readings).select(
        *READING_FIELDS, lit(False).alias("from_topic")
    )
    in_topic = col("in_topic")
    in_archive = col("in_archive")
    versions = (
        archive.union(topic)
        .filter(has_station_and_time())
        .groupBy(*READING_FIELDS)
        .agg(
            bool_or("from_topic").alias("in_topic"),
            bool_or(~col("from_topic")).alias("in_archive"),
        )
    )
    key_status = versions.groupBy("id", "datetime").agg(
        bool_or(in_topic).alias("in_topic"),
        bool_or(in_archive).alias("in_archive"),
        bool_and(in_topic & in_archive).alias("is_same"),
    )
    return key_status.groupBy(hour_start("datetime").alias("hour_start")).agg(
        count_if(~in_archive).alias("n_topic_only"),
        count_if(~in_topic).alias("n_archive_only"),
        count_if("is_same").alias("n_same"),
        count_if(in_topic & in_archive & ~col("is_same")).alias("n_different"),
    )


def topic_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the Avro topic with the archive by hour to find lost, unarchived or altered readings."""
    return reconcile(
        read_table(spark, data_dir, "avro_messages"),
        read_table(spark, data_dir, "readings"),
    )


def find_hot_keys(
    messages: DataFrame, min_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Find keys with at least ``min_fraction`` of a partition's messages, using one fixed-size sketch per partition.

    Counts are never underestimated, and the overestimate is less than ``min_fraction / 2`` of the partition's messages.
    """
    sketch_size = round(8 / min_fraction)
    top_k = expr(f"approx_top_k(key, {sketch_size}, {sketch_size})")
    partitions = (
        messages.filter(col("key").isNotNull())
        .groupBy("partition_no")
        .agg(top_k.alias("top"), count("*").alias("n_partition"))
    )
    key_counts = partitions.select(
        "partition_no", inline("top").alias("key", "approx_messages"), "n_partition"
    )
    return key_counts.filter(
        col("approx_messages") / col("n_partition") >= min_fraction
    )


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys in each partition of the Avro topic, with approximate message counts."""
    return find_hot_keys(read_table(spark, data_dir, "avro_messages"))

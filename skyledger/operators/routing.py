"""Rebalance a topic's keys across new partitions and migrate offsets and consumer positions.

Hot keys are assigned greedily, largest first, to the least-loaded partition. The remaining keys are ordered by hash
and split into ranges that fill the partitions to a common target load. In both cases a key goes to a partition whose
load does not yet exceed the mean. So, excluding its largest key, no partition holds more than an even share of messages.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from skyledger.folders import materialize
from skyledger.operators.offsets import get_latest_commits
from skyledger.operators.skew import (
    broadcast_if_small,
    join_salted,
    numbered_in_order,
    with_running_totals,
    aggregate_salted,
)
from skyledger.sizing import repartition_by_keys, sized_shuffles, choose_num_tasks

MAX_NEW_PARTITIONS = 10_000
# Number of hot keys to assign greedily, per partition. Any other key is below an eighth of the mean partition load.
_HOT_KEYS = 8
_NUM_BUCKETS = 1 << 16
# Each task sorts its payloads twice: by id to join their new positions, and by position for the write.
_REPARTITION_WEIGHT = 2


def _routing_key() -> Column:
    """Return the routing key: the message key, hashed to bound its size, or ``msg_id`` if the key is null."""
    return coalesce(
        unhex(sha2("key", 256)), col("msg_id").cast("string").cast("binary")
    )


def _assign_largest_first(
    sizes: Sequence[int], partitions: int
) -> tuple[list[int], list[int]]:
    """Assign each of the descending ``sizes`` to the least-loaded partition. Return the assignments and final loads."""
    load_heap = [(0, partition) for partition in range(partitions)]
    assignments = []
    for size in sizes:
        load, partition = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, partition))
        assignments.append(partition)
    return assignments, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def _compute_balanced_boundaries(loads: Sequence[int], remaining: int) -> list[int]:
    """Split ``remaining`` messages into ranges that fill partitions to a common load, and return the upper bounds."""

    def get_capacities(target_load: int) -> list[int]:
        return [max(target_load - load, 0) for load in loads]

    target_load = bisect_left(
        range(sum(loads) + remaining + 1),
        remaining,
        key=lambda load: sum(get_capacities(load)),
    )
    return list(accumulate(get_capacities(target_load)))


def _search_boundaries(boundaries: Sequence[int], position: Column) -> Column:
    """Count the sorted ``boundaries`` at or below ``position`` using binary search."""
    bounds = from_json(lit(str(list(boundaries))), "ARRAY<BIGINT>")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) <= position, acc + step
        ).otherwise(acc),
    )


def _assign_partitions(key_counts: DataFrame, partitions: int) -> DataFrame:
    """Assign a ``new_partition`` to each routing key (``unit``) based on its message count ``n``."""
    hot_keys = (
        key_counts.orderBy(desc("n"), "unit")
        .select("unit", "n")
        .limit(_HOT_KEYS * partitions)
        .toArrow()
    )
    assignments, loads = _assign_largest_first(hot_keys["n"].to_pylist(), partitions)
    hot_routes = hot_keys.select(["unit"]).append_column(
        "new_partition", pa.array(assignments, pa.int64())
    )
    hot_routes = broadcast(key_counts.sparkSession.createDataFrame(hot_routes))

    boundaries = _compute_balanced_boundaries(
        loads, (key_counts.agg(F.sum("n")).first()[0] or 0) - sum(loads)
    )
    bucket = pmod(xxhash64("unit"), lit(_NUM_BUCKETS))
    cold_keys = with_running_totals(
        key_counts.join(hot_routes, "unit", "left_anti"),
        [],
        bucket,
        ["unit"],
        {"end": col("n")},
    )
    cold_routes = cold_keys.withColumn(
        "new_partition",
        _search_boundaries(boundaries, col("end") - col("n")).cast("long"),
    )
    return key_counts.join(hot_routes, "unit").unionByName(cold_routes.drop("end"))


def repartitioned(messages: DataFrame, partitions: int) -> DataFrame:
    """Assign new partitions and offsets to messages, keeping the originals as ``old_partition`` and ``old_offset``.

    Equal keys share a partition, and each null key is routed independently. Offsets start at 0, ordered by arrival
    time, old offset and ``msg_id``, which must be unique. The assignment is deterministic. Keys and payloads are
    shuffled once, by id; everything else is computed on a narrow projection.
    """
    if not 0 < partitions <= MAX_NEW_PARTITIONS:
        raise ValueError(
            f"the number of partitions must be in 1..{MAX_NEW_PARTITIONS}, not {partitions}"
        )
    order = ["arrived_at", "msg_offset", "msg_id"]
    num_tasks = choose_num_tasks(messages, _REPARTITION_WEIGHT)
    projected = messages.select(_routing_key().alias("unit"), *order)
    with sized_shuffles(messages.sparkSession, num_tasks):
        key_counts = materialize(
            aggregate_salted(projected, ["unit"], ["msg_id"], count("*").alias("n"))
        )
        routes = materialize(_assign_partitions(key_counts, partitions).drop("n"))
        routed = join_salted(projected, routes, ["unit"], ["msg_id"], num_tasks).drop(
            "unit"
        )
        new_positions = numbered_in_order(
            routed, "new_partition", order, "new_offset"
        ).drop("arrived_at", "msg_offset")
    messages, new_positions = (
        repartition_by_keys(df, ["msg_id"], num_tasks)
        for df in (messages, new_positions)
    )
    return messages.join(new_positions, "msg_id").select(
        "msg_id",
        col("new_partition").alias("partition_no"),
        col("new_offset").alias("msg_offset"),
        "arrived_at",
        "key",
        "value",
        col("partition_no").alias("old_partition"),
        col("msg_offset").alias("old_offset"),
    )


def with_old_positions(
    rebalanced: DataFrame, commits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`repartitioned` messages with each ``group_name`` that has committed in their old partition.

    ``unread`` is true if the consumer group had not yet consumed the message.
    """
    positions = get_latest_commits(commits).withColumnRenamed(
        "partition_no", "old_partition"
    )
    joined = rebalanced.join(broadcast_if_small(positions), "old_partition", how)
    return joined.withColumn(
        "unread", coalesce(col("old_offset") >= col("next_offset"), lit(False))
    )


def migrate_commits(
    rebalanced: DataFrame, commits: DataFrame, partitions: int
) -> DataFrame:
    """Build a commit per consumer group and new partition, at the first unread offset or else the end offset.

    This gives at-least-once delivery: no unread message is skipped, but consumed messages may be redelivered.
    """
    unread = with_old_positions(rebalanced, commits).filter("unread")
    first_unread = unread.groupBy("group_name", "partition_no").agg(
        F.min("msg_offset").alias("first_unread")
    )
    sizes = broadcast(rebalanced.groupBy("partition_no").agg(count("*").alias("size")))
    partition_ids = explode(sequence(lit(0).cast("long"), lit(partitions - 1)))
    all_pairs = (
        commits.select("group_name")
        .distinct()
        .withColumn("partition_no", partition_ids)
    )
    joined = all_pairs.join(first_unread, ["group_name", "partition_no"], "left").join(
        sizes, "partition_no", "left"
    )
    return joined.select(
        lit(0).cast("long").alias("commit_id"),
        "group_name",
        "partition_no",
        coalesce("first_unread", "size", lit(0)).alias("next_offset"),
        current_timestamp().alias("committed_at"),
    )

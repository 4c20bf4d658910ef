"""Scale task counts with input size to keep per-task memory usage bounded.

Spark sizes tasks by compressed bytes and available cores. A reading takes about 16 bytes on disk, but hundreds in
the hash tables and sorts of a stage that barely reduces the row count. Such stages get their task count from here.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, when, xxhash64

from skyledger.session import (
    fallback_settings,
    overriding_settings,
    get_shuffle_partitions,
)

# Session setting: target input file bytes per task in such a stage.
TASK_BYTES_SETTING = "spark.skyledger.task.bytes"
_DEFAULT_TASK_BYTES = 8 << 20
# Minimum size assumed per row when sizing tasks by row count, regardless of compression.
_MIN_ROW_BYTES = 16
# Above this limit, shuffle tracking overhead costs more than letting tasks grow and spill.
_MAX_TASKS = 100_000
_UNKNOWN_SIZE = (1 << 63) - 1
_SAMPLE_FRACTION = 0.001
_SKEW_THRESHOLD_ROWS = 250_000
# True while building an aggregation on already repartitioned input, so nested steps don't shuffle it again.
_is_repartitioned = ContextVar("is_shared_out", default=False)


def get_input_bytes(df: DataFrame) -> int:
    """Return the size of the input files of ``df`` without running a job. Streams and other sources count as 0."""
    if df.isStreaming:
        return 0
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _get_task_bytes(spark: SparkSession) -> int:
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    if task_bytes < 1:
        raise ValueError(f"{TASK_BYTES_SETTING} must be positive, not {task_bytes}")
    return task_bytes


def _num_tasks_for_bytes(spark: SparkSession, num_bytes: float) -> int:
    return min(max(math.ceil(num_bytes / _get_task_bytes(spark)), 1), _MAX_TASKS)


def estimate_num_tasks(df: DataFrame, weight: float = 1) -> int:
    """Estimate the task count from the size of the input files of ``df``, multiplied by ``weight``."""
    return _num_tasks_for_bytes(df.sparkSession, get_input_bytes(df) * weight)


def choose_num_tasks(df: DataFrame, weight: float = 1) -> int | None:
    """Return :func:`estimate_num_tasks` for ``df``, or None if Spark's default of about one task per core is enough."""
    tasks = estimate_num_tasks(df, weight)
    return tasks if tasks > df.sparkSession.sparkContext.defaultParallelism else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition into ``tasks`` partitions ahead of a window or join on ``keys``. None leaves the shuffle to Spark."""
    return df.repartition(tasks, *keys) if tasks else df


@contextmanager
def sized_shuffles(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Use at least ``tasks`` partitions for every shuffle executed inside the block. None keeps the current settings.

    AQE still coalesces small partitions, but only up to the target task size, unless the user has set an advisory size.
    """
    if not tasks:
        yield
        return
    num_partitions = str(max(tasks, get_shuffle_partitions(spark)))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    coalesce_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_get_task_bytes(spark))
    }
    with overriding_settings(spark, shuffle_conf), fallback_settings(
        spark, coalesce_conf
    ):
        yield


def aggregate_in_bounded_tasks(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    weight: float = 1,
    aggregate_shuffled: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to ``df`` with bounded task sizes. It must process each value of ``keys`` independently.

    Large inputs are first repartitioned by ``keys``, which is the only shuffle if every grouping includes them. Skewed
    keys that would fill a task are detected by sampling and skip this shuffle, relying on map-side aggregation instead.
    The estimated number of remaining rows raises the task count for highly compressed files. Sampling never affects
    the result.

    ``aggregate_shuffled`` replaces ``aggregate`` for the repartitioned rows and may assume that no key is skewed.
    """
    tasks = None if _is_repartitioned.get() else choose_num_tasks(df, weight)
    if not tasks:
        return aggregate(df)
    key_hash = xxhash64(*keys)
    key_counts_df = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    # Sum the counts of all non-skewed keys under a null key.
    skew_counts_df = key_counts_df.groupBy(
        when(col("count") >= _SKEW_THRESHOLD_ROWS * _SAMPLE_FRACTION, col("key")).alias(
            "key"
        )
    ).sum("count")
    sample_counts = dict(
        skew_counts_df.orderBy(isnotnull("key"), desc("sum(count)"))
        .limit(tasks + 1)
        .collect()
    )
    tasks = max(
        tasks,
        _num_tasks_for_bytes(
            df.sparkSession,
            sample_counts.pop(None, 0) / _SAMPLE_FRACTION * _MIN_ROW_BYTES * weight,
        ),
    )
    skewed_hashes = list(sample_counts)
    context_token = _is_repartitioned.set(True)
    try:
        aggregate_shuffled = aggregate_shuffled or aggregate
        if not skewed_hashes:
            return aggregate_shuffled(df.repartition(tasks, *keys))
        non_skewed_df = aggregate_shuffled(
            df.filter(~key_hash.isin(skewed_hashes)).repartition(tasks, *keys)
        )
        return non_skewed_df.unionByName(
            aggregate(df.filter(key_hash.isin(skewed_hashes)))
        )
    finally:
        _is_repartitioned.reset(context_token)

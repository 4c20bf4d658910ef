"""Consumer positions and offset ranges for a topic's partitions."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
)

from skyledger.folders import HadoopPath, persisted
from skyledger.operators.skew import broadcast_if_small

# Positions are passed to the source as an option, so their number must be bounded. Broker limits are far lower.
MAX_PARTITIONS = 1_000_000

# An inclusive range of a partition's messages in one file. The file row breaks ties between duplicate offsets.
_POSITION_TYPE = "STRUCT<msg_offset: BIGINT, file_row: BIGINT>"
OFFSET_RANGE_SCHEMA = (
    f"partition_no BIGINT, file STRING, first {_POSITION_TYPE}, last {_POSITION_TYPE}"
)
# Messages are counted in blocks of 65,536 offsets.
_BLOCK_BITS = 16
_BLOCK_KEYS = ["partition_no", "block"]


def commit_sort_key() -> Column:
    """Return a struct that orders commits by commit time."""
    return struct("committed_at", "commit_id", "next_offset")


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the most recently committed offset per consumer group and partition, even if that commit was a rewind."""
    return commits.groupBy("group_name", "partition_no").agg(
        F.max(commit_sort_key()).next_offset.alias("next_offset")
    )


def collect_positions(offsets: DataFrame) -> dict[int, int]:
    """Collect a mapping of ``partition_no`` to ``next_offset`` from a DataFrame with one row per partition."""
    rows = (
        offsets.select("partition_no", "next_offset")
        .limit(MAX_PARTITIONS + 1)
        .collect()
    )
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(
            f"there are positions for more than {MAX_PARTITIONS} partitions"
        )
    return dict(rows)


def get_group_positions(commits: DataFrame, group: str) -> dict[int, int]:
    """Return one consumer group's position in each partition, as defined by :func:`get_latest_commits`."""
    return collect_positions(
        get_latest_commits(commits.filter(col("group_name") == group))
    )


def load_or_init_positions(
    path: HadoopPath, initializer: Callable[[], dict[int, int]]
) -> dict[int, int]:
    """Load positions from ``path``. The first call writes the result of ``initializer``, which later calls reuse."""
    if not path.exists():
        path.write_text(json.dumps(initializer()))
    return {
        int(partition): offset
        for partition, offset in json.loads(path.read_text()).items()
    }


def with_position(
    messages: DataFrame, positions: Mapping[int, int], name: str
) -> DataFrame:
    """Add the position of each message's partition, null if it has none. The broadcast has one row per partition."""
    columns = {"partition_no": list(positions), name: list(positions.values())}
    lookup = messages.sparkSession.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )
    return messages.join(broadcast(lookup), "partition_no", "left").select(
        *messages.columns, name
    )


def get_next_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``: one past its highest offset in ``messages``."""
    return messages.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def build_commits(messages: DataFrame, group: str, commit_id: int) -> DataFrame:
    """Build the commits that mark ``messages`` as processed by ``group``, using the current timestamp."""
    return get_next_offsets(messages).select(
        lit(commit_id).cast("long").alias("commit_id"),
        lit(group).alias("group_name"),
        "partition_no",
        "next_offset",
        current_timestamp().alias("committed_at"),
    )


@contextmanager
def offset_ranges(places: DataFrame, limit: int) -> Iterator[DataFrame]:
    """Split messages into batches of ``limit`` and yield the offset ranges of each zero-based ``batch_no``.

    ``places`` has each message's ``partition_no``, ``msg_offset``, ``file`` and ``file_row``. Messages are counted per
    offset block, and blocks are ordered so that all partitions advance at the same relative rate. Only blocks that
    cross a batch boundary are processed row by row. The last batch may be smaller. The result must be used within
    the ``with`` block.
    """
    places = places.withColumn("block", shiftright("msg_offset", _BLOCK_BITS))
    bounds = (
        struct(
            *(agg_func(name).alias(name) for name in ("msg_offset", "file_row"))
        ).alias(bound_name)
        for bound_name, agg_func in (("first", F.min), ("last", F.max))
    )
    with persisted(
        places.groupBy(*_BLOCK_KEYS, "file").agg(count("*").alias("n"), *bounds)
    ) as block_stats:
        if (block_stats.agg(F.sum("n")).first()[0] or 0) <= limit:
            batched = block_stats.withColumn("batch_no", lit(0).cast("long"))
        else:
            batched = _assign_batches(places, block_stats, limit)
        ranges = batched.groupBy("batch_no", "partition_no", "file")
        yield ranges.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _assign_batches(places: DataFrame, block_stats: DataFrame, limit: int) -> DataFrame:
    """Assign ``batch_no`` per row of ``block_stats``, or per message for blocks that cross a batch boundary."""
    partition_window = Window.partitionBy("partition_no")
    running_window = partition_window.orderBy("block")
    block_size = F.sum("n").over(running_window.rangeBetween(0, 0))
    progress = (F.sum("n").over(running_window) - block_size) / F.sum("n").over(
        partition_window
    )
    # This unpartitioned window runs in a single task, but its input is only one row per block and file.
    start = F.sum("n").over(Window.orderBy("progress", *_BLOCK_KEYS)) - col("size")
    ordered_blocks = block_stats.withColumns(
        {"size": block_size, "progress": progress}
    ).withColumn("start", start)

    crosses_boundary = expr(f"start DIV {limit} < (start + size - 1) DIV {limit}")
    split_blocks = broadcast_if_small(
        ordered_blocks.filter(crosses_boundary).select(*_BLOCK_KEYS, "start").distinct()
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*_BLOCK_KEYS).orderBy("msg_offset", "file", "file_row")
        )
        - 1
    )
    position = struct("msg_offset", "file_row")
    split_rows = places.join(split_blocks, _BLOCK_KEYS).withColumn(
        "start", col("start") + row_index
    )
    split_rows = split_rows.withColumns({"first": position, "last": position})
    columns = (
        expr(f"start DIV {limit}").alias("batch_no"),
        "partition_no",
        "file",
        "first",
        "last",
    )
    return (
        ordered_blocks.filter(~crosses_boundary)
        .select(*columns)
        .union(split_rows.select(*columns))
    )

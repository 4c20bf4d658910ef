"""Skew-resistant operators for joining per-key results back to their rows.

A window or a plain join would send all rows of a hot key to one task. Instead, each row gets one of 64 salts, and
each key's result is computed with partial aggregation and replicated only to the salts that its rows actually use.
When a shuffle has many more tasks than salts, hot keys get additional salts in proportion to their row counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from skyledger.folders import materialize
from skyledger.session import get_shuffle_partitions
from skyledger.sizing import repartition_by_keys

# One salt per bit of a BIGINT bitmask.
_NUM_SALTS = 64
# Up to this many tasks, one salt of a key holding a third of all rows is only slightly above the average task load.
_TASKS_FOR_PLAIN_SALTS = 4 * _NUM_SALTS
# For narrow rows (ids and a few numeric columns), this keeps the broadcast hash table below about 100 MB.
BROADCAST_ROWS = 1_000_000
# ``monotonically_increasing_id`` stores the partition id above these low bits.
_ROW_BITS = 33


def _salt(salt_cols: Sequence[str], num_salts: int | Column = _NUM_SALTS) -> Column:
    return pmod(xxhash64(*salt_cols), lit(num_salts)).cast("int")


def aggregate_salted(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, adding a bitmask of used salts for ``join_salted``. ``salt_cols`` vary within a key."""
    salt_mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(salt_cols))
    )
    return rows.groupBy(*keys).agg(*aggregates, salt_mask.alias("_salts"))


def _compute_splits_per_salt(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the splits per salt that each key needs to fit the average task load, or None if no key needs splitting.

    A key is split only if it exceeds 64 times that load, so there is at most one such key for every 64 tasks.
    """
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    if num_tasks <= _TASKS_FOR_PLAIN_SALTS:
        return None
    # The other side of the join may hold the same keys in wider types, which hash differently.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    counts = rows.groupBy(key_hash.alias("key")).count()
    splits = ceil(
        col("count") / counts.agg(F.sum("count")).scalar() * num_tasks / _NUM_SALTS
    ).cast("int")
    hot_keys = (
        counts.select("key", splits.alias("parts")).filter(col("parts") > 1).collect()
    )
    if not hot_keys:
        return None
    return coalesce(
        create_map(*(lit(value) for row in hot_keys for value in row))[key_hash], lit(1)
    )


def join_salted(
    rows: DataFrame,
    aggregated: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    num_tasks: int | None = None,
) -> DataFrame:
    """Inner join ``rows`` with a DataFrame derived from their ``aggregate_salted`` result. Null keys never match.

    If ``num_tasks`` is given, both sides are shuffled into at least that many partitions. Set it for large inputs
    when ``aggregated`` is materialized: Spark estimates the replicated side from the size of those files, up to
    64 times too low, and would otherwise build it in too few tasks or broadcast it.
    """
    aggregated = repartition_by_keys(aggregated, keys, num_tasks)
    salts = explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    replicated = (
        aggregated.withColumn("_salt", salts)
        .filter(bit_get("_salts", "_salt") == 1)
        .drop("_salts")
    )
    salt = _salt(salt_cols)
    if (splits := _compute_splits_per_salt(rows, keys)) is not None:
        salt = _salt(salt_cols, splits * _NUM_SALTS)
        replicated = replicated.withColumn(
            "_salt",
            explode(sequence("_salt", splits * _NUM_SALTS - 1, lit(_NUM_SALTS))),
        )
    salted = rows.withColumn("_salt", salt)
    join_keys = [*keys, "_salt"]
    if num_tasks:
        salted = repartition_by_keys(salted, join_keys, num_tasks)
        replicated = repartition_by_keys(replicated, join_keys, num_tasks).hint("merge")
    return salted.join(replicated, join_keys).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add the per-key ``aggregates`` to each row. Scans ``rows`` twice."""
    return join_salted(
        rows, aggregate_salted(rows, keys, salt_cols, *aggregates), keys, salt_cols
    )


def with_row_number(
    rows: DataFrame,
    key: str,
    id_cols: Sequence[str],
    name: str,
    num_buckets: int = 1024,
) -> DataFrame:
    """Add column ``name`` with consecutive zero-based row numbers per ``key``. Scans ``rows`` twice.

    Rows are hashed on ``id_cols`` into ``num_buckets`` buckets and numbered within each; only the bucket counts of a
    key go to a single task. The numbering is deterministic and independent of the input partitioning.
    """
    bucketed = rows.withColumn("_lane", _salt(id_cols, num_buckets))
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy(key, "_lane")
        .count()
        .select(key, "_lane", preceding_count.alias("_start"))
    )
    row_index = (
        row_number().over(Window.partitionBy(key, "_lane").orderBy(*id_cols)) - 1
    )
    return (
        bucketed.join(offsets, [key, "_lane"])
        .withColumn(name, col("_start") + row_index)
        .drop("_lane", "_start")
    )


def numbered_in_order(
    rows: DataFrame, key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with zero-based row numbers per ``key``, sorted by ``order``, which must have no ties.

    Intended for a few large keys. A distributed sort splits them into evenly sized runs however the ``order`` values
    are distributed, and only the run counts of a key go to a single task.
    """
    ordered = materialize(
        rows.orderBy(key, *order).withColumn("_row", monotonically_increasing_id())
    )
    ordered = ordered.withColumn("_run", shiftright("_row", _ROW_BITS))
    runs = ordered.groupBy(key, "_run").agg(
        count("*").alias("count"), F.min("_row").alias("first")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_run")
    ) - col("count")
    offsets = broadcast_if_small(
        runs.select(key, "_run", (preceding_count - col("first")).alias("_shift"))
    )
    return ordered.join(offsets, [key, "_run"]).select(
        *rows.columns, (col("_row") + col("_shift")).alias(name)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    sums: Mapping[str, Column],
    xors: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key running ``sums`` and bitwise ``xors`` of integer expressions, including the current row.

    Rows are ordered by ``block`` and then ``order``; keys and blocks must not be null. Each task holds one block of
    a key at a time, and only the block totals of a key go to a single task. Scans ``rows`` twice.
    """
    totals = {name: F.sum(value) for name, value in sums.items()}
    totals |= {name: bit_xor(value) for name, value in (xors or {}).items()}
    block_rows = rows.withColumn("_block", block)
    block_totals = block_rows.groupBy(*keys, "_block").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        coalesce((F.sum if name in sums else bit_xor)(name).over(prefix_window), lit(0))
        for name in totals
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = block_rows.withColumns(
        {name: total.over(running_window) for name, total in totals.items()}
    )
    joined = local_totals.join(
        block_totals.select(*keys, "_block", array(*prefix_aggs).alias("_carried")),
        [*keys, "_block"],
    )
    combined = {
        name: (
            col(name) + col("_carried")[i]
            if name in sums
            else col(name).bitwiseXOR(col("_carried")[i])
        )
        for i, name in enumerate(totals)
    }
    return joined.withColumns(combined).drop("_block", "_carried")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` rows. Expects a materialized table of a few numeric columns."""
    return broadcast(df) if df.count() <= limit else df

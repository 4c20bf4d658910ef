"""Order-dependent operations on long time series that never load a whole series into one task.

A window partitioned by ``id`` alone would send the busiest station to a single task. These operators split each
series into one-day blocks instead. At one row per second a block holds at most 86,400 rows, and the only data
shared across blocks is either a copy of the rows near a boundary or one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from skyledger.functions.clock import DAY, HOUR, floor_to
from skyledger.sizing import repartition_by_keys, choose_num_tasks

# Stations report at least every three hours, so a gap longer than this threshold is an outage.
OUTAGE_THRESHOLD_SECONDS = 4 * HOUR


def with_lag_lead(
    series: DataFrame, columns: Sequence[str], max_gap: int, previous: bool = True
) -> DataFrame:
    """Add ``next_<column>`` and ``prev_<column>`` from the adjacent rows of the same ``id``.

    They are null if there is no such row within ``max_gap`` seconds. ``previous=False`` omits ``prev_<column>``.
    """
    if max_gap > DAY:
        raise ValueError("neighbours must lie within one day")
    ts = col("datetime").cast("long")
    # Replicate each row to every block in which it could be adjacent to another row.
    last_block = floor_to(ts + (max_gap if previous else 0), DAY)
    replicated = series.withColumn(
        "_block", explode(sequence(floor_to(ts - max_gap, DAY), last_block, lit(DAY)))
    )

    window = Window.partitionBy("id", "_block").orderBy("datetime")
    new_cols = {}
    for prefix, shift in {"next": lead, **({"prev": lag} if previous else {})}.items():
        is_within_gap = F.abs(shift("datetime").over(window) - ts) <= max_gap
        new_cols.update(
            {
                f"{prefix}_{name}": when(is_within_gap, shift(name).over(window))
                for name in columns
            }
        )
    return (
        replicated.withColumns(new_cols)
        .filter(col("_block") == floor_to(ts, DAY))
        .drop("_block")
    )


def find_runs(
    series: DataFrame,
    value_cols: Sequence[str],
    max_gap: int | None = None,
    lowest: Mapping[str, Column] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of an ``id``'s consecutive rows with equal ``value_cols`` (gaps and islands).

    A gap of more than ``max_gap`` seconds also ends a run. The result has ``id``, the ``value_cols``, ``first`` and
    ``last`` in epoch seconds, ``n_readings``, the minimum of each expression in ``lowest``, and ``next_first``,
    the start of the next run. The ``keep`` predicate filters the result and is applied early where possible.
    """
    lowest = lowest or {}
    keep = lit(True) if keep is None else keep

    def continues_run(window, start_col: str, end_col: str) -> Column:
        conditions = [
            col(name).eqNullSafe(lag(name).over(window)) for name in value_cols
        ]
        gap = col(start_col).cast("long") - lag(end_col).over(window)
        return reduce(
            and_, conditions, gap.isNotNull() if max_gap is None else gap <= max_gap
        )

    def assign_run_ids(df: DataFrame, window, is_continuation: Column) -> DataFrame:
        flagged = df.withColumn("_starts", when(is_continuation, 0).otherwise(1))
        return flagged.withColumn(
            "_run",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )

    block_window = Window.partitionBy("id", "_block").orderBy("datetime")
    df = repartition_by_keys(
        series.withColumn("_block", floor_to("datetime", DAY)),
        ["id", "_block"],
        choose_num_tasks(series),
    )
    df = df.withColumn("_next", lead("datetime").over(block_window))
    block_runs = (
        assign_run_ids(
            df, block_window, continues_run(block_window, "datetime", "datetime")
        )
        .groupBy("id", "_block", "_run", *value_cols)
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            count("*").alias("n_readings"),
            max_by("_next", "datetime").alias("next_first"),
            *(F.min(value).alias(name) for name, value in lowest.items()),
        )
    )

    # Only a block's first and last runs can extend into another block. They are merged in one window partition per
    # station, at most two rows per day; interior runs are already complete and stay partitioned by block.
    is_interior = (col("_run") > 1) & col("next_first").isNotNull()
    merge_window = Window.partitionBy("id", "_inner_of").orderBy("first")
    block_runs = block_runs.filter(~is_interior | keep).withColumn(
        "_inner_of", when(is_interior, col("_block"))
    )
    block_runs = repartition_by_keys(
        block_runs, ["id", "_inner_of"], choose_num_tasks(series, weight=1 / 4)
    )
    block_runs = block_runs.withColumn(
        "next_first", coalesce("next_first", lead("first").over(merge_window))
    )
    can_merge = continues_run(merge_window, "first", "last") & (
        col("_block") != lag("_block").over(merge_window)
    )
    return (
        assign_run_ids(block_runs, merge_window, can_merge)
        .groupBy("id", "_inner_of", "_run", *value_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_readings").alias("n_readings"),
            max_by("next_first", "last").alias("next_first"),
            *(F.min(name).alias(name) for name in lowest),
        )
        .filter(keep)
        .drop("_inner_of", "_run")
    )


def spans(readings: DataFrame, max_gap: int) -> DataFrame:
    """Return the ``first`` and ``last`` timestamps and ``n_readings`` per ``id`` and ``max_gap``-second time bucket.

    No gap within a span exceeds ``max_gap``, so longer gaps can be detected from the spans alone.
    """
    return (
        readings.groupBy("id", floor_to("datetime", max_gap).alias("_block"))
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            count("*").alias("n_readings"),
        )
        .drop("_block")
    )


_PAIRWISE_COMBINERS: dict[Callable, Callable[[Column, Column], Column]] = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
}


def with_cumulative_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    keys: Sequence[str],
    time_col: str,
    descending: bool = False,
    total: str | None = None,
) -> DataFrame:
    """Add column ``name``: the ``F.min``, ``F.max`` or ``F.sum`` of ``value_col`` over each key's preceding rows.

    Rows are ordered by ``time_col``, in reverse if ``descending``. It must be in seconds and unique per key.
    ``total`` names an optional extra column with the same aggregate over all of the key's rows.
    """

    def build_preceding_window(partition_cols: Sequence[str], order_col: str):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order_col) if descending else order_col
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    df = df.withColumn("_block", floor_to(time_col, DAY))
    block_keys = [*keys, "_block"]
    totals = (
        [agg_func(value_col).over(Window.partitionBy(*keys)).alias(total)]
        if total
        else []
    )
    prefix_aggs = (
        df.groupBy(*block_keys)
        .agg(agg_func(value_col).alias(value_col))
        .select(
            *block_keys,
            agg_func(value_col)
            .over(build_preceding_window(keys, "_block"))
            .alias("_carried"),
            *totals,
        )
    )
    local_agg = agg_func(value_col).over(build_preceding_window(block_keys, time_col))
    combined = df.join(prefix_aggs, block_keys).withColumn(
        name, _PAIRWISE_COMBINERS[agg_func](col("_carried"), local_agg)
    )
    return combined.drop("_block", "_carried")

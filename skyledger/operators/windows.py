"""Sliding event-time window aggregations for batch and streaming DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    explode_outer,
    expr,
    floor,
    inline,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    transform,
    try_divide,
    unix_millis,
    unix_seconds,
    when,
)

from skyledger.functions.clock import epoch_to_timestamp, floor_to
from skyledger.sizing import aggregate_in_bounded_tasks, choose_num_tasks

POSITION_KEYS = ("id", "lon", "lat")


@dataclass(frozen=True)
class Windows:
    """End-exclusive windows of ``size`` seconds, starting at every multiple of ``slide``."""

    size: int
    slide: int

    def __post_init__(self):
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must be in 1..{self.size} seconds, not {self.slide}"
            )

    @property
    def weight(self) -> float:
        """Approximate aggregation memory per reading, relative to tumbling windows."""
        return 1 + (self.size / self.slide - 1) / 6

    def assign(self, df: DataFrame, epoch_col: str = "datetime") -> DataFrame:
        """Explode each row into one row per window containing ``epoch_col`` (in seconds), and add ``window_start``.

        ``F.window`` would compile one projection per overlapping window; this uses one loop regardless of overlap.
        Rows with a null event time get a null ``window_start``.
        """
        latest_start = floor_to(epoch_col, self.slide)
        if self.size == self.slide:
            return df.withColumn("window_start", epoch_to_timestamp(latest_start))
        offsets = explode(sequence(lit(0), lit(self.size - 1), lit(self.slide)))
        df = df.withColumn("_start", latest_start).withColumn("_back", offsets)
        start = col("_start") - col("_back")
        if self.size % self.slide:
            df = df.filter(start.isNull() | (start + self.size > col(epoch_col)))
        return df.withColumn("window_start", epoch_to_timestamp(start)).drop(
            "_start", "_back"
        )


TWO_SECONDS = Windows(size=2, slide=1)
SLIDING_HALF_HOURS = Windows(size=1800, slide=60)
HALF_HOURS = Windows(size=1800, slide=1800)

# Output column -> (aggregate function, input expression). Nulls are always ignored.
_STATISTICS = {
    "n_readings": ("count", "1"),
    "min_temp": ("min", "temp"),
    "max_temp": ("max", "temp"),
    "avg_pressure": ("avg", "pressure"),
    "avg_humidity": ("avg", "humidity"),
}
# A larger bundle would exceed Spark's 100-column limit for whole-stage code generation.
_WINDOWS_PER_BUNDLE = 10
# Time block length in window sizes. With N windows per block, at most about 1/N of readings go to two blocks.
_WINDOWS_PER_BLOCK = 16


def statistics() -> list[Column]:
    """Return aggregate expressions for the count, min/max temperature, and average pressure and humidity."""
    return [
        expr(f"{agg_func}({value})").alias(name)
        for name, (agg_func, value) in _STATISTICS.items()
    ]


def compute_window_stats(
    readings: DataFrame,
    windows: Windows = TWO_SECONDS,
    keys: Sequence[str] = POSITION_KEYS,
    updates: bool = False,
) -> DataFrame:
    """Compute :func:`statistics` for each key and non-empty window.

    Set ``updates`` for streams in update output mode only: each micro-batch then emits just the windows its own
    readings fall into. Without it, up to nine unchanged windows on either side may also be emitted.

    Large tables are repartitioned by key and time block before readings are exploded into windows, with the number
    of tasks scaled to the input size.
    """
    if not choose_num_tasks(readings, windows.weight):
        return _compute_grouped_stats(readings, windows, keys, updates)
    # A window belongs to the block it starts in. Replicate each reading to every block that may own one of its windows.
    block_size = _WINDOWS_PER_BLOCK * windows.size
    event_time = col("datetime").cast("long")
    blocks = sequence(
        floor_to(event_time - windows.size + 1, block_size),
        floor_to(event_time, block_size),
        lit(block_size),
    )
    block_keys = [*keys, "_window_block"]

    def filter_to_block(stats: DataFrame) -> DataFrame:
        starts_in_block = floor_to(unix_seconds("window_start"), block_size).eqNullSafe(
            col("_window_block")
        )
        return stats.filter(starts_in_block).drop("_window_block")

    def aggregate_grouped(df: DataFrame) -> DataFrame:
        return filter_to_block(_compute_grouped_stats(df, windows, block_keys, updates))

    def aggregate_sorted(df: DataFrame) -> DataFrame:
        compute_stats = (
            _compute_sweep_line_stats
            if _has_high_overlap(windows)
            else _compute_lookahead_stats
        )
        # Sorting by block first makes adjacent keys repeat the same window starts, which compress well.
        return filter_to_block(compute_stats(df, windows, ["_window_block", *keys]))

    replicated = readings.withColumn("_window_block", explode_outer(blocks))
    can_sort = _has_high_overlap(windows) or windows.size % windows.slide == 0
    return aggregate_in_bounded_tasks(
        replicated,
        block_keys,
        aggregate_grouped,
        windows.weight,
        aggregate_sorted if can_sort else None,
    )


def _has_high_overlap(windows: Windows) -> bool:
    return windows.size >= _WINDOWS_PER_BUNDLE * windows.slide


def _compute_grouped_stats(
    readings: DataFrame, windows: Windows, keys: Sequence[str], updates: bool
) -> DataFrame:
    if _has_high_overlap(windows):
        return _compute_bundled_stats(readings, windows, keys, updates)
    return windows.assign(readings).groupBy(*keys, "window_start").agg(*statistics())


def _compute_lookahead_stats(
    readings: DataFrame, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    """Sort each key's readings by time, and aggregate each window over a forward range frame from its first reading.

    Each reading is sorted once, whereas ``groupBy`` would hold every window in both a partial and a final hash
    table. Intended for low overlap, and requires the window size to be a multiple of the slide.
    """
    size = windows.size
    slide = windows.slide
    latest_start = col("_at")
    frame_index = col("_nth")
    window_spec = Window.partitionBy(*keys).orderBy("_at")
    frames = [
        window_spec.rangeBetween(0, size - 1 - offset)
        for offset in range(0, size, slide)
    ]
    agg_exprs = (
        array(*(expr(f"{agg_func}({value})").over(frame) for frame in frames)).alias(
            name
        )
        for name, (agg_func, value) in _STATISTICS.items()
    )
    is_first = (row_number().over(window_spec) == 1).alias("_is_first")
    prev_start = lag(latest_start).over(window_spec).alias("_before")
    df = readings.withColumn("_at", floor_to("datetime", slide)).select(
        *keys, latest_start, is_first, prev_start, *agg_exprs
    )
    df = df.select(
        "*",
        posexplode(sequence(lit(0), lit(size - 1), lit(slide))).alias("_nth", "_back"),
    )
    start = latest_start - col("_back")
    # Readings with a null event time share one window, and count once per copy that ``Windows.assign`` would produce.
    is_first_in_window = when(
        col("_is_first"), latest_start.isNotNull() | (frame_index == 0)
    ).otherwise(start > col("_before"))
    frame_stats = {name: col(name)[frame_index] for name in _STATISTICS}
    frame_stats["n_readings"] *= when(latest_start.isNull(), len(frames)).otherwise(1)
    return (
        df.filter(is_first_in_window)
        .withColumns(frame_stats)
        .select(*keys, epoch_to_timestamp(start).alias("window_start"), *_STATISTICS)
    )


def _compute_sweep_line_stats(
    readings: DataFrame, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    """Sweep each key's readings in time order, aggregating once per run of consecutive windows with the same readings.

    A run ends at the last window containing a reading, or at the last window before that reading enters. A task
    therefore sorts only two or three narrow event rows per reading, regardless of overlap. The output is sorted,
    which reduces file size.
    """
    size = windows.size
    slide = windows.slide
    event_time = col("datetime").cast("long")
    # The first sweep event is the reading itself, rounded down as far as possible without crossing a window boundary.
    sweep_times = [
        floor_to(event_time, math.gcd(size, slide)),
        floor_to(event_time - size, slide),
    ]
    if size % slide:
        sweep_times.append(floor_to(event_time, slide))
    sweep_events = readings.select(
        "*", posexplode(array(*sweep_times)).alias("_mark", "_at")
    )
    window_spec = Window.partitionBy(*keys).orderBy("_at")
    agg_exprs = (
        expr(f"{agg_func}(IF(_mark = 0, {value}, NULL))")
        .over(window_spec.rangeBetween(0, size - 1))
        .alias(name)
        for name, (agg_func, value) in _STATISTICS.items()
    )
    runs = sweep_events.select(
        *keys,
        "_at",
        (floor_to(lag("_at").over(window_spec), slide) + slide).alias("_first"),
        *agg_exprs,
    )
    runs = runs.filter((col("n_readings") > 0) & (col("_first") <= col("_at")))
    df = runs.withColumn("_start", explode(sequence("_first", "_at", lit(slide))))
    return df.select(
        *keys, epoch_to_timestamp("_start").alias("window_start"), *_STATISTICS
    )


def _with_batch_time(df: DataFrame) -> DataFrame:
    # ``transform`` keeps the timestamp out of the generated code, which would otherwise be recompiled for each batch.
    return df.withColumn(
        "_now", transform(array(current_timestamp()), lambda now: unix_millis(now))[0]
    )


def _track_updated_windows(windows: Windows) -> tuple[list[Column], Column]:
    """Return two aggregates tracking which windows in a bundle the micro-batch updated, and a per-window predicate.

    A window is at least as long as a bundle's span, so a reading updates a prefix or suffix of the bundle's windows.
    The longest run length is packed into the low digits of the batch timestamp. If the clock moves backwards, the only
    effect is that extra windows are emitted.
    """
    event_offset = col("_into")
    window_offset = col("_offset")

    def encode_run(run_length: Column) -> Column:
        return col("_now") * (_WINDOWS_PER_BUNDLE + 1) + least(
            run_length, lit(_WINDOWS_PER_BUNDLE)
        )

    def encode_prefix(offset: Column) -> Column:
        return encode_run(floor(offset / windows.slide) + 1)

    def encode_suffix(offset: Column) -> Column:
        return encode_run(_WINDOWS_PER_BUNDLE - 1 - floor(offset / windows.slide))

    max_prefix = F.max(
        when(event_offset < windows.size, encode_prefix(event_offset))
    ).alias("_front")
    max_suffix = F.max(
        when(event_offset >= windows.size, encode_suffix(event_offset - windows.size))
    ).alias("_back")
    return [max_prefix, max_suffix], (col("_front") >= encode_prefix(window_offset)) | (
        col("_back") >= encode_suffix(window_offset - 1)
    )


def _compute_bundled_stats(
    readings: DataFrame, windows: Windows, keys: Sequence[str], updates: bool
) -> DataFrame:
    """Aggregate each bundle of consecutive windows in a single group, then explode it into one row per window.

    With 30 overlapping windows, each reading is shuffled and looked up in the state store 4 times instead of 30.
    """
    span = _WINDOWS_PER_BUNDLE * windows.slide
    event_time = col("datetime").cast("long")
    bundles = sequence(
        floor_to(event_time - windows.size + windows.slide, span),
        floor_to(event_time, span),
        lit(span),
    )
    readings = _with_batch_time(readings) if updates else readings
    replicated = readings.withColumn("_bundle", explode(bundles)).withColumn(
        "_into", event_time - col("_bundle")
    )

    def build_window_sql(offset: int) -> str:
        in_window = f"_into >= {offset} AND _into < {offset + windows.size}"
        agg_exprs = (
            f"{agg_func}(IF({in_window}, {value}, NULL)) AS {name}"
            for name, (agg_func, value) in _STATISTICS.items()
        )
        return f"struct({offset} AS _offset, {', '.join(agg_exprs)})"

    window_structs = expr(
        f"array({', '.join(map(build_window_sql, range(0, span, windows.slide)))})"
    )
    tracking_aggs, should_emit = (
        _track_updated_windows(windows) if updates else ([], lit(True))
    )
    bundle_stats = replicated.groupBy(*keys, "_bundle").agg(
        window_structs.alias("_windows"), *tracking_aggs
    )
    bundle_stats = _with_batch_time(bundle_stats) if updates else bundle_stats
    df = bundle_stats.select("*", inline("_windows")).filter(
        (col("n_readings") > 0) & should_emit
    )
    return df.select(
        *keys,
        epoch_to_timestamp(col("_bundle") + col("_offset")).alias("window_start"),
        *_STATISTICS,
    )


# Partial aggregates (totals) store sums and counts. Unlike averages they can be merged, so rollups and
# incremental loads do not need to rescan the readings.
_AVERAGED_FIELDS = ("pressure", "humidity")


def partial_aggregates() -> list[Column]:
    """Return expressions that compute partial aggregates from readings."""
    return [
        count("*").alias("n_readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        *(F.sum(name).alias(f"sum_{name}") for name in _AVERAGED_FIELDS),
        *(count(name).alias(f"n_{name}") for name in _AVERAGED_FIELDS),
    ]


def merge_aggregates() -> list[Column]:
    """Return expressions that merge rows of partial aggregates."""
    additive_cols = [
        f"{prefix}_{name}" for prefix in ("sum", "n") for name in _AVERAGED_FIELDS
    ]
    return [
        F.sum("n_readings").alias("n_readings"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        *(F.sum(name).alias(name) for name in additive_cols),
    ]


def statistics_from_totals() -> list[Column]:
    """Derive the :func:`statistics` columns from one row of partial aggregates."""
    averages = [
        try_divide(f"sum_{name}", f"n_{name}").alias(f"avg_{name}")
        for name in _AVERAGED_FIELDS
    ]
    return [col("n_readings"), col("min_temp"), col("max_temp"), *averages]

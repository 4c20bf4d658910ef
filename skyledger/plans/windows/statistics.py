"""Batch sliding-window statistics at one or more window resolutions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, explode, lit, sequence, unix_seconds

from skyledger.functions.clock import floor_to
from skyledger.functions.plausibility import is_usable
from skyledger.operators.cleaning import get_usable_weather
from skyledger.operators.measures import MEASURE_COLUMNS, legacy_measures, measures
from skyledger.operators.windows import (
    SLIDING_HALF_HOURS,
    TWO_SECONDS,
    Windows,
    merge_aggregates,
    statistics_from_totals,
    partial_aggregates,
    compute_window_stats,
)
from skyledger.session import get_shuffle_partitions
from skyledger.sizing import (
    aggregate_in_bounded_tasks,
    get_input_bytes,
    choose_num_tasks,
)
from skyledger.sources.tables import read_table, read_zero_filled

WINDOW_RESOLUTIONS = (Windows(600, 600), Windows(1500, 600), Windows(86400, 21600))
# A task holds its readings twice: once for deduplication and once as pane aggregates.
_PANES_WEIGHT = 2
# Time block length as a multiple N of the longest window. About 1 in N panes is replicated to a second block.
_LONGEST_WINDOWS_PER_BLOCK = 16


def station_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min/max temperature and mean pressure and humidity per station position and two-second window."""
    return compute_window_stats(read_zero_filled(spark, data_dir), TWO_SECONDS).drop(
        "n_readings"
    )


def sliding_window_30m_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station statistics over 30-minute windows with a one-minute slide."""
    return compute_window_stats(
        read_zero_filled(spark, data_dir), SLIDING_HALF_HOURS
    ).drop("n_readings")


def shape_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-second statistics in the six-column schema of the measures table."""
    return measures(read_zero_filled(spark, data_dir), TWO_SECONDS).select(
        *MEASURE_COLUMNS
    )


def measures_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy job's output for the archive, including its mislabelled columns."""
    return legacy_measures(read_zero_filled(spark, data_dir), TWO_SECONDS).select(
        *MEASURE_COLUMNS
    )


def _compute_pane_totals(readings_df: DataFrame, pane_seconds: int) -> DataFrame:
    """Deduplicate and aggregate by ``id`` and ``_pane``. Duplicates share a pane, so one shuffle covers both steps."""
    keys = ["id", "_pane"]
    usable_df = readings_df.filter(is_usable()).withColumn(
        "_pane", floor_to("datetime", pane_seconds)
    )
    return aggregate_in_bounded_tasks(
        usable_df,
        keys,
        lambda df: get_usable_weather(df, "_pane")
        .groupBy(*keys)
        .agg(*partial_aggregates()),
        _PANES_WEIGHT,
    )


def _estimate_window_tasks(
    readings_df: DataFrame, resolutions: Sequence[Windows]
) -> int:
    """Estimate the task count assuming no readings share a window. AQE would coalesce on pane bytes alone."""
    spark = readings_df.sparkSession
    max_overlap = max(windows.size / windows.slide for windows in resolutions)
    if not get_input_bytes(readings_df):
        return get_shuffle_partitions(spark)
    return (
        choose_num_tasks(readings_df, max_overlap)
        or spark.sparkContext.defaultParallelism
    )


def compute_multi_resolution_stats(
    readings_df: DataFrame, resolutions: Sequence[Windows] = WINDOW_RESOLUTIONS
) -> DataFrame:
    """Compute per-station statistics at several window resolutions in a single pass over the readings.

    Readings are pre-aggregated into panes short enough that none crosses a window boundary (Li et al., "No Pane,
    No Gain", 2005). The panes are shuffled once for all resolutions, by station and time block, with the task count
    sized for the resulting windows. The number of panes per block is bounded, which limits skew from busy stations.
    """
    pane_seconds = math.gcd(
        *(
            seconds
            for windows in resolutions
            for seconds in (windows.size, windows.slide)
        )
    )
    max_window_size = max(windows.size for windows in resolutions)
    # A window belongs to the block in which it starts. Replicate each pane to every block that may own one of its windows.
    block_size = _LONGEST_WINDOWS_PER_BLOCK * max_window_size
    keys = ["id", "_block"]
    block_starts = sequence(
        floor_to(col("_pane") - max_window_size + 1, block_size),
        floor_to("_pane", block_size),
        lit(block_size),
    )
    panes_df = _compute_pane_totals(readings_df, pane_seconds).withColumn(
        "_block", explode(block_starts)
    )
    panes_df = panes_df.repartition(
        _estimate_window_tasks(readings_df, resolutions), *keys
    )
    # Check block ownership after aggregating: filtering the panes would force a separate shuffle per resolution.
    starts_in_block = every(
        floor_to(unix_seconds("window_start"), block_size) == col("_block")
    )
    stats_dfs = [
        windows.assign(panes_df, "_pane")
        .groupBy(*keys, "window_start")
        .agg(*merge_aggregates(), starts_in_block.alias("_is_own"))
        .filter("_is_own")
        .select(
            lit(windows.size).alias("size_s"),
            lit(windows.slide).alias("slide_s"),
            "id",
            "window_start",
            *statistics_from_totals(),
        )
        for windows in resolutions
    ]
    return reduce(DataFrame.union, stats_dfs)


def multi_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station statistics over 10-minute, 25-minute and one-day windows for dashboard drill-down."""
    return compute_multi_resolution_stats(read_table(spark, data_dir, "readings"))

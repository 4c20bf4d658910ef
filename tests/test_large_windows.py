"""Tests for window statistics on an archive that needs more partitions than there are cores."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators.windows import (
    SLIDING_HALF_HOURS,
    Windows,
    compute_window_stats,
)
from skyledger.plans import discover_plans
from skyledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.feed import INT_MAX, INT_MIN, reading, collect_sorted_rows, write_tables
from tests.shuffles import get_physical_plan, get_shuffle_partition_counts


def assert_one_shuffle_and_same_rows(
    spark, plan_name: str, data_dir: str, min_partitions: int
) -> None:
    plan = discover_plans()[plan_name]
    result_df = plan(spark, data_dir)
    (n_partitions,) = get_shuffle_partition_counts(result_df)
    assert n_partitions >= min_partitions
    assert_matches_sql(result_df, plan, data_dir)


@pytest.mark.parametrize("size, slide", [(2, 1), (7, 7), (10, 4), (71, 7), (1800, 60)])
def test_windows_are_not_split_or_duplicated_at_block_boundaries(
    spark, tmp_path, as_if_large, size, slide
):
    rng = random.Random(size)
    windows = Windows(size, slide)
    boundary_times = [
        n * size + offset
        for n in range(-33, 34)
        for offset in (-1, 0, 1, rng.randrange(size))
    ]
    rows = [
        reading(id=rng.choice([1, None]), datetime=t, temp=rng.randint(250, 300))
        for t in boundary_times
    ]
    data_dir = write_tables(
        tmp_path,
        readings=rows + [reading(datetime=t) for t in (INT_MIN, INT_MAX, None)],
    )
    readings = read_table(spark, data_dir, "readings")
    expected = collect_sorted_rows(compute_window_stats(readings, windows))
    min_partitions = as_if_large("readings", data_dir, windows.weight)
    stats = compute_window_stats(readings, windows)
    assert (
        get_shuffle_partition_counts(stats)[0] >= min_partitions
        and collect_sorted_rows(stats) == expected
    )


def test_skewed_window_is_partially_aggregated_before_shuffle(
    spark, tmp_path, as_if_large
):
    columns = [f"INT(IF(id < 1000, id, 0)) AS {name}" for name in reading()]
    spark.range(600_000).selectExpr(*columns).toPandas().to_parquet(
        tmp_path / "zeros.parquet"
    )
    readings = spark.read.parquet(str(tmp_path / "zeros.parquet"))
    expected = collect_sorted_rows(compute_window_stats(readings))
    as_if_large("zeros", str(tmp_path))
    stats = compute_window_stats(readings)
    _, _, pre_shuffle_plan = get_physical_plan(stats).split("Exchange hashpartitioning")
    assert "partial_min" in pre_shuffle_plan and collect_sorted_rows(stats) == expected


@pytest.mark.parametrize("name", ["narrow_sink_types", "station_window_stats"])
def test_two_second_window_partitions_scale_with_archive_size(
    spark, hostile_dir, as_if_large, name
):
    assert_one_shuffle_and_same_rows(spark, name, hostile_dir, as_if_large("readings"))


def test_readings_are_exploded_into_sliding_windows_only_after_shuffle(
    spark, hostile_dir, as_if_large
):
    plan_name = "sliding_window_30m_1m"
    min_partitions = as_if_large("readings", weight=5)
    _, pre_shuffle_plan = get_physical_plan(
        discover_plans()[plan_name](spark, hostile_dir)
    ).split("Exchange hashpartitioning")
    assert "_bundle" not in pre_shuffle_plan
    assert_one_shuffle_and_same_rows(spark, plan_name, hostile_dir, min_partitions)


def test_partitions_scale_with_row_count_for_highly_compressed_archive(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    rows = [
        reading(id=n // 100, datetime=n % 100, humidity=rng.randrange(100))
        for n in range(30_000)
    ]
    data_dir = write_tables(tmp_path, readings=rows)
    assert_one_shuffle_and_same_rows(
        spark, "narrow_sink_types", data_dir, 4 * as_if_large("readings", data_dir)
    )


@pytest.mark.parametrize("size, slide", [(1800, 60), (100, 7), (126, 12)])
def test_sliding_windows_are_sorted_within_partitions_without_hash_aggregate(
    spark, tmp_path, as_if_large, size, slide
):
    rng = random.Random(size)
    windows = Windows(size, slide)
    rows = [
        reading(
            id=rng.randrange(40),
            datetime=rng.randrange(size, 15 * size),
            **{
                name: rng.choice([None, rng.randint(1, 999)])
                for name in ("temp", "pressure", "humidity")
            },
        )
        for _ in range(400)
    ]
    data_dir = write_tables(tmp_path, readings=rows + rows[:50])
    readings = read_table(spark, data_dir, "readings")
    expected = collect_sorted_rows(compute_window_stats(readings, windows))
    as_if_large("readings", data_dir, windows.weight)
    stats = compute_window_stats(readings, windows)
    assert (
        "HashAggregate" not in get_physical_plan(stats)
        and collect_sorted_rows(stats) == expected
    )
    sort_keys = [
        tuple(row)
        for row in stats.select(spark_partition_id(), "id", "window_start").collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_skewed_sliding_windows_are_partially_aggregated_before_shuffle(
    spark, tmp_path, as_if_large
):
    columns = [f"INT(IF(id < 1000, id, 0)) AS {name}" for name in reading()]
    spark.range(600_000).selectExpr(*columns).toPandas().to_parquet(
        tmp_path / "zeros.parquet"
    )
    readings = spark.read.parquet(str(tmp_path / "zeros.parquet"))
    expected = collect_sorted_rows(compute_window_stats(readings, SLIDING_HALF_HOURS))
    as_if_large("zeros", str(tmp_path), SLIDING_HALF_HOURS.weight)
    stats = compute_window_stats(readings, SLIDING_HALF_HOURS)
    _, _, pre_shuffle_plan = get_physical_plan(stats).split("Exchange hashpartitioning")
    assert "partial_min" in pre_shuffle_plan and collect_sorted_rows(stats) == expected


@pytest.mark.parametrize("size, slide", [(2, 1), (7, 7), (12, 4), (9, 1)])
def test_sort_based_windows_preserve_bursts_duplicates_and_null_timestamps(
    spark, tmp_path, as_if_large, size, slide
):
    rng = random.Random(size)
    windows = Windows(size, slide)
    rows = [
        reading(
            id=rng.choice([None, *range(6)]),
            datetime=None if n % 20 == 0 else rng.randrange(-20 * size, 20 * size),
            **{
                name: rng.choice([None, rng.randint(1, 999)])
                for name in ("temp", "pressure", "humidity")
            },
        )
        for n in range(500)
    ]
    data_dir = write_tables(tmp_path, readings=rows + rows[:100])
    readings = read_table(spark, data_dir, "readings")
    expected_df = compute_window_stats(readings, windows)
    as_if_large("readings", data_dir, windows.weight)
    stats = compute_window_stats(readings, windows)
    assert "HashAggregate" not in get_physical_plan(stats)
    assert stats.dtypes == expected_df.dtypes and collect_sorted_rows(
        stats
    ) == collect_sorted_rows(expected_df)


def test_single_metric_prunes_unused_columns_on_large_archive(
    spark, hostile_dir, as_if_large
):
    as_if_large("readings")
    plan = get_physical_plan(discover_plans()["avg_pressure"](spark, hostile_dir))
    assert "pressure#" in plan and "humidity#" not in plan and "temp#" not in plan

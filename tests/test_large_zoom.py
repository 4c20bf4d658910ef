"""Tests for multi-resolution window statistics on an archive that needs more partitions than there are cores."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators.windows import Windows
from skyledger.plans.windows.statistics import (
    WINDOW_RESOLUTIONS,
    multi_window_stats,
    compute_multi_resolution_stats,
)
from skyledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.feed import (
    INT_MAX,
    INT_MIN,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    reading,
    collect_sorted_rows,
    write_tables,
)
from tests.shuffles import get_physical_plan, get_shuffle_partition_counts


def test_all_resolutions_share_two_shuffles_that_scale_with_archive_size(
    spark, hostile_dir, as_if_large
):
    min_partitions = as_if_large("readings", weight=2)
    stats = multi_window_stats(spark, hostile_dir)
    assert min(get_shuffle_partition_counts(stats)) >= min_partitions
    assert_matches_sql(stats, multi_window_stats, hostile_dir)
    final_plan, _ = get_physical_plan(stats).split("== Initial Plan ==")
    assert final_plan.count("- Exchange hashpartitioning") == 2


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    "settings", [WINDOW_RESOLUTIONS, (Windows(7, 7), Windows(10, 4))]
)
def test_each_delivery_is_counted_once_per_window_across_blocks(
    spark, tmp_path, as_if_large, settings, is_large
):
    rng = random.Random(0)
    max_size = max(windows.size for windows in settings)
    timestamps = [
        n * max_size + offset
        for n in range(-17, 18)
        for offset in (-1, 0, rng.randrange(max_size))
    ]
    rows = make_archive_rows(
        [
            reading(datetime=t, humidity=rng.choice([None, 50]))
            for t in (0, INT_MIN, INT_MAX, *timestamps)
        ]
    )
    # The same reading_id with a different timestamp is not a duplicate.
    rows.append(rows[0] | {"datetime": 1})
    invalid_rows = [rows[0] | {name: None} for name in ("id", "datetime", "temp")]
    data_dir = write_tables(tmp_path, readings=rows + rows[:30] + invalid_rows)
    if is_large:
        as_if_large("readings", data_dir, weight=2)
    expected = Counter(
        (windows.size, start)
        for windows in settings
        for timestamp in (row["datetime"] for row in rows)
        for start in range(
            timestamp - timestamp % windows.slide,
            timestamp - windows.size,
            -windows.slide,
        )
    )
    stats = compute_multi_resolution_stats(
        read_table(spark, data_dir, "readings"), settings
    )
    assert collect_sorted_rows(stats, "size_s", "window_start", "n_readings") == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_long_station_history_is_spread_across_partitions(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path,
        readings=make_archive_rows(
            [reading(datetime=day * 86400) for day in range(3650)]
        ),
    )
    as_if_large("readings", data_dir, weight=2)
    partition_sizes_df = (
        multi_window_stats(spark, data_dir).groupBy(spark_partition_id()).count()
    )
    window_counts = [row["count"] for row in partition_sizes_df.collect()]
    assert (
        sum(window_counts) == 3650 * 8 and max(window_counts) < sum(window_counts) / 10
    )


def test_skewed_pane_is_spread_across_partitions(spark, tmp_path, as_if_large):
    columns = [
        f"{value} AS {name}"
        for name, value in reading(id="BIGINT(IF(id < 1000, id + 2, 1))").items()
    ]
    spark.range(600_000).selectExpr("id AS reading_id", *columns).toPandas().to_parquet(
        tmp_path / "stuck.parquet"
    )
    as_if_large("stuck", str(tmp_path), weight=2)
    stats = compute_multi_resolution_stats(
        spark.read.parquet(str(tmp_path / "stuck.parquet")), [Windows(600, 600)]
    )
    assert re.search(r"hashpartitioning\([^)]*reading_id", get_physical_plan(stats))
    actual = collect_sorted_rows(stats, "id", "window_start", "n_readings")
    assert len(actual) == 1001 and actual[0] == (1, NEW_YEAR_EPOCH, 599_000)


def test_empty_input_returns_no_windows(spark, tmp_path, as_if_large):
    data_dir = write_tables(tmp_path)
    as_if_large("readings", data_dir, weight=2)
    assert multi_window_stats(spark, data_dir).isEmpty()

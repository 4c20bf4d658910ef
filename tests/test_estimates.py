"""Tests that sketches and samples stay within their error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from skyledger.plans.quality.transport import approx_busiest_keys, find_hot_keys
from skyledger.plans.rollups import summaries
from skyledger.sources.tables import read_table
from tests.comparison import run_sql
from tests.feed import (
    DAY,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    make_dataframe,
    reading,
    collect_sorted_rows,
)

_EXACT_ACTIVITY_SQL = """
    SELECT level, epoch(date_trunc(level, make_timestamp(datetime::BIGINT * 1000000)))::BIGINT,
        count(*), count(DISTINCT id)
    FROM readings, unnest(['hour', 'day', 'month']) AS levels(level)
    WHERE id <> 0 AND datetime <> 0
    GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(params=["hostile", "sf0.1"])
def data_dir(request, data_root, hostile_dir) -> str:
    return hostile_dir if request.param == "hostile" else str(data_root / request.param)


def test_approx_active_stations_is_within_error_bounds(spark, data_dir):
    estimated = collect_sorted_rows(summaries.approx_active_stations(spark, data_dir))
    exact = [
        tuple(row.values())
        for row in run_sql(_EXACT_ACTIVITY_SQL, data_dir).to_pylist()
    ]
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        row[3] >= 1 and abs(row[3] - n) <= max(0.05 * n, 2)
        for row, (*_, n) in zip(estimated, exact)
    )


def test_station_sketches_merge_at_high_cardinality(spark):
    readings_df = spark.range(600_000).selectExpr(
        "1 + id % 250000 AS id", f"{NEW_YEAR_EPOCH} + id DIV 25000 * 3600 AS datetime"
    )
    estimates_df = summaries.estimate_active_stations(
        summaries.build_hourly_station_sketches(readings_df)
    )
    for level, estimate in collect_sorted_rows(
        estimates_df, "level", "approx_stations"
    ):
        assert estimate == pytest.approx(
            25_000 if level == "hour" else 250_000, rel=0.05
        )


def assert_heavy_hitters(actual: list[tuple], keys: list[tuple]) -> None:
    counts = Counter(row for row in keys if row[1] is not None)
    totals = Counter(partition for partition, key in keys if key is not None)
    assert {row[:2] for row in actual} >= {
        row for row, n in counts.items() if n >= 0.001 * totals[row[0]]
    }
    for partition, key, estimate, total in actual:
        assert total == totals[partition]
        assert counts[partition, key] >= 0.0005 * total
        assert abs(estimate - counts[partition, key]) <= 0.0005 * total


def test_hot_key_estimates_are_within_error_bounds(spark, data_dir):
    keys = collect_sorted_rows(
        read_table(spark, data_dir, "avro_messages"), "partition_no", "key"
    )
    assert_heavy_hitters(
        collect_sorted_rows(approx_busiest_keys(spark, data_dir)), keys
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 = 1 THEN '' WHEN id % 2500 = 2 THEN 'rare'
        ELSE string(id) END"""
    messages_df = spark.range(300_000, numPartitions=7).selectExpr(
        "0L AS partition_no", f"{key_expr} AS key"
    )
    assert_heavy_hitters(
        collect_sorted_rows(find_hot_keys(messages_df)),
        collect_sorted_rows(messages_df),
    )


def test_sample_is_drawn_from_each_group_and_weights_sum_to_group_size(
    spark, hostile, hostile_dir
):
    valid_readings = {
        row["reading_id"]: (row["id"], row["datetime"], row["temp"])
        for row in hostile["readings"]
        if None not in (row["id"], row["datetime"], row["temp"])
        and 180 <= row["temp"] <= 340
    }
    group_sizes = Counter(
        (station, timestamp // DAY) for station, timestamp, _ in valid_readings.values()
    )
    samples_by_group = {}
    sample = collect_sorted_rows(summaries.station_day_sample(spark, hostile_dir))
    for station, _, rank, reading_id, timestamp, temp, weight in sample:
        assert valid_readings[reading_id] == (station, timestamp, temp)
        samples_by_group.setdefault((station, timestamp // DAY), []).append(
            (rank, reading_id, weight)
        )
    assert samples_by_group.keys() == group_sizes.keys()
    for group, group_sample in samples_by_group.items():
        ranks, reading_ids, weights = zip(*group_sample)
        assert list(ranks) == list(range(1, min(5, group_sizes[group]) + 1))
        assert list(reading_ids) == sorted(set(reading_ids))
        assert sum(weights) == pytest.approx(group_sizes[group])


def test_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    rows = make_archive_rows(
        [
            reading(id=station, datetime=NEW_YEAR_EPOCH + n)
            for station in range(1000)
            for n in range(10)
        ]
    )
    readings_df = make_dataframe(spark, "readings", rows)
    shuffled_df = make_dataframe(spark, "readings", random.sample(rows, len(rows)))
    sample_df = summaries.sample_station_days(readings_df, size=3, seed=1)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        summaries.sample_station_days(shuffled_df, size=3, seed=1)
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        summaries.sample_station_days(readings_df, size=3, seed=2)
    )
    assert all(
        240 < count < 360
        for _, count in collect_sorted_rows(sample_df.groupBy(col("datetime")).count())
    )

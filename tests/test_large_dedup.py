"""Tests for selecting the current readings from an archive that needs more partitions than there are cores."""

import re

from skyledger.plans.archive.readings import current_readings, readings_dedup
from skyledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.feed import (
    NEW_YEAR_EPOCH,
    make_archive_rows,
    reading,
    collect_sorted_rows,
    write_tables,
)
from tests.shuffles import get_physical_plan, get_shuffle_partition_counts


def test_dedup_version_count_and_latest_record_share_one_shuffle_and_sort(
    spark, hostile_dir, as_if_large
):
    min_partitions = as_if_large("readings", weight=2)
    current_df = current_readings(read_table(spark, hostile_dir, "readings"))
    (n_partitions,) = get_shuffle_partition_counts(current_df)
    assert (
        n_partitions >= min_partitions
        and get_physical_plan(current_df).count("Sort [") == 1
    )
    assert_matches_sql(current_df, readings_dedup, hostile_dir)


def test_nulls_duplicates_and_reused_ids_match_small_archive_counts(
    spark, tmp_path, as_if_large
):
    rows = make_archive_rows(
        [reading(humidity=None), reading(humidity=0), reading(id=None), reading(id=0)]
    )
    rows += [
        rows[0],
        rows[1] | {"datetime": None},
        rows[1] | {"id": 2},
        rows[1] | {"id": 2, "arrived_at": None},
    ]
    data_dir = write_tables(tmp_path, readings=rows)
    readings = read_table(spark, data_dir, "readings")
    small_archive_df = current_readings(readings)
    as_if_large("readings", data_dir, weight=2)
    for current_df in (small_archive_df, current_readings(readings)):
        assert collect_sorted_rows(
            current_df, "id", "reading_id", "n_deliveries", "n_versions"
        ) == [(1, 1, 2, 2), (2, 1, 2, 1)]


def test_skewed_timestamp_is_spread_across_partitions(spark, tmp_path, as_if_large):
    fields = reading(id="BIGINT(IF(id < 1000, id + 2, 1))", temp="INT(280 + id % 3)")
    columns = [f"{value} AS {name}" for name, value in fields.items()]
    skewed_df = spark.range(600_000).selectExpr(
        "id AS reading_id", "id AS arrived_at", *columns
    )
    skewed_df.toPandas().to_parquet(tmp_path / "stuck.parquet")
    as_if_large("stuck", str(tmp_path), weight=2)
    current_df = current_readings(spark.read.parquet(str(tmp_path / "stuck.parquet")))
    assert re.search(
        r"hashpartitioning\([^)]*reading_id", get_physical_plan(current_df)
    )
    actual = collect_sorted_rows(
        current_df, "id", "datetime", "reading_id", "n_deliveries", "n_versions"
    )
    assert len(actual) == 1001 and actual[0] == (1, NEW_YEAR_EPOCH, 599_999, 599_000, 3)


def test_archive_without_valid_keys_returns_no_rows(spark, tmp_path, as_if_large):
    rows = make_archive_rows([reading(id=None), reading(id=0), reading(datetime=0)])
    data_dir = write_tables(tmp_path, readings=[*rows, rows[2] | {"datetime": None}])
    as_if_large("readings", data_dir, weight=2)
    assert readings_dedup(spark, data_dir).isEmpty()

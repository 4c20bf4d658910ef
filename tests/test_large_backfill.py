"""Tests for deduplication and the measures backfill on an archive that needs more partitions than there are cores."""

from skyledger.operators.cleaning import get_usable_weather
from skyledger.plans.archive.derived_tables import measures_backfill
from skyledger.sinks.batch_tables import DatedTable
from skyledger.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.feed import collect_sorted_rows
from tests.shuffles import get_shuffle_partition_counts


def test_dedup_partitions_scale_with_archive_size(spark, hostile_dir, as_if_large):
    readings = read_table(spark, hostile_dir, "readings")
    expected = collect_sorted_rows(get_usable_weather(readings))
    min_partitions = as_if_large("readings")
    usable_df = get_usable_weather(readings)
    assert (
        get_shuffle_partition_counts(usable_df)[0] >= min_partitions
        and collect_sorted_rows(usable_df) == expected
    )


def test_dedup_and_windowing_share_one_shuffle(
    spark, hostile_dir, as_if_large, monkeypatch
):
    min_partitions = as_if_large("readings")
    replace_dates = DatedTable.replace_dates
    partition_counts = []

    def spy_replace_dates(table, df):
        partition_counts.extend(get_shuffle_partition_counts(df))
        replace_dates(table, df)

    monkeypatch.setattr(DatedTable, "replace_dates", spy_replace_dates)
    assert_matches_sql(
        measures_backfill(spark, hostile_dir), measures_backfill, hostile_dir
    )
    assert len(partition_counts) == 1 and partition_counts[0] >= min_partitions

"""Tests for detecting runs of consecutive readings in an archive that needs more partitions than there are cores."""

import pytest

from skyledger.plans.series.episodes import frost_spells, stuck_sensor_runs
from tests.comparison import assert_matches_sql
from tests.shuffles import get_shuffle_partition_counts


@pytest.mark.parametrize("plan", [stuck_sensor_runs, frost_spells])
def test_reading_shuffle_partitions_scale_with_archive_size(
    spark, hostile_dir, as_if_large, plan
):
    min_partitions = as_if_large("readings")
    result_df = plan(spark, hostile_dir)
    *_, day_partitions, second_partitions = get_shuffle_partition_counts(result_df)
    assert min(day_partitions, second_partitions) >= min_partitions
    assert_matches_sql(result_df, plan, hostile_dir)

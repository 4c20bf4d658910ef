"""Physical plan checks for the highest-volume queries: few shuffles, column pruning and no Cartesian joins."""

import re

import pytest

from skyledger.operators.messages import transcode
from skyledger.plans.quality import transport
from skyledger.plans.rollups import dashboards, summaries
from skyledger.plans.series import episodes, trends
from skyledger.plans.spatial import neighbours
from skyledger.plans.windows import statistics, steps
from skyledger.sources.tables import read_table


@pytest.fixture
def explain(capsys):
    def capture_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_physical_plan


@pytest.mark.parametrize(
    "plan", [statistics.station_window_stats, statistics.sliding_window_30m_1m]
)
def test_window_stats_are_partially_aggregated_before_single_shuffle(
    spark, hostile_dir, explain, plan
):
    _, pre_shuffle_plan = explain(plan(spark, hostile_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_min" in pre_shuffle_plan


def test_single_metric_prunes_unused_columns(spark, hostile_dir, explain):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", explain(steps.min_temp(spark, hostile_dir))
    )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "lon",
        "lat",
        "temp",
        "id",
        "datetime",
    ]


def test_transcode_uses_no_shuffle_or_python_udf(spark, hostile_dir, explain):
    assert not re.search(
        "Exchange|Python",
        explain(transcode(read_table(spark, hostile_dir, "json_messages"))),
    )


@pytest.mark.parametrize(
    "plan", [dashboards.daily_extreme_stations, summaries.station_day_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, hostile_dir, explain, plan):
    assert re.search(r"WindowGroupLimit .*Partial", explain(plan(spark, hostile_dir)))


@pytest.mark.parametrize(
    "plan",
    [episodes.temperature_spikes, trends.trailing_day_stats, trends.pressure_tendency],
)
def test_station_history_is_not_sorted_in_single_partition(
    spark, hostile_dir, explain, plan
):
    assert not re.search(
        r"hashpartitioning\(id#\d+L, \d+\)|SinglePartition",
        explain(plan(spark, hostile_dir)),
    )


@pytest.mark.parametrize(
    "plan",
    [neighbours.nearest_stations, neighbours.neighbour_check, transport.consumer_lag],
)
def test_no_nested_loop_or_cartesian_joins(spark, hostile_dir, explain, plan):
    assert not re.search("NestedLoop|Cartesian", explain(plan(spark, hostile_dir)))

"""Tests for day-partitioned time series operators, checked against plain Python on the unpartitioned series."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.operators.series import (
    with_cumulative_aggregate,
    find_runs,
    with_lag_lead,
)
from tests.feed import DAY, HOUR, INT_MAX, INT_MIN, collect_sorted_rows


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[int, int]]]:
    """Generate (epoch seconds, value) rows per station, with runs ranging from a single row to many days."""
    rng = random.Random(3)
    rows_by_station = {9: [(INT_MIN, 1), (INT_MAX, 1)], 10: [(0, 1)]}
    for station, change_probability in enumerate([0, 0.02, 0.3, 0.9]):
        timestamp, value, rows_by_station[station] = -3 * DAY, 0, []
        for _ in range(150):
            timestamp += rng.choice(
                [1, HOUR - 1, HOUR, 4 * HOUR, 4 * HOUR, DAY - timestamp % DAY, 3 * DAY]
            )
            value = rng.randrange(3) if rng.random() < change_probability else value
            rows_by_station[station].append((timestamp, value))
    return rows_by_station


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [(station, *row) for station, points in series.items() for row in points]
    return spark.createDataFrame(records, "id BIGINT, datetime INT, value INT").cache()


@pytest.mark.parametrize("reach", [HOUR, 4 * HOUR, DAY])
def test_lag_lead_matches_reference(rows, series, reach):
    def get_neighbour_value(points, i, j):
        return (
            points[j][1]
            if 0 <= j < len(points) and abs(points[j][0] - points[i][0]) <= reach
            else None
        )

    expected = [
        (
            station,
            row[0],
            get_neighbour_value(points, i, i - 1),
            get_neighbour_value(points, i, i + 1),
        )
        for station, points in sorted(series.items())
        for i, row in enumerate(points)
    ]
    assert (
        collect_sorted_rows(
            with_lag_lead(rows, ["value"], reach),
            "id",
            "datetime",
            "prev_value",
            "next_value",
        )
        == expected
    )


@pytest.mark.parametrize("max_gap, min_rows", [(None, 1), (4 * HOUR, 1), (None, 4)])
def test_find_runs_matches_reference(rows, series, max_gap, min_rows):
    expected = []
    for station, points in sorted(series.items()):
        runs = []
        for _, group in groupby(points, key=lambda row: row[1]):
            runs.append([])
            for timestamp, _ in group:
                if max_gap and runs[-1] and timestamp - runs[-1][-1] > max_gap:
                    runs.append([])
                runs[-1].append(timestamp)
        next_starts = [run[0] for run in runs[1:]] + [None]
        expected += [
            (station, run[0], run[-1], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
            if len(run) >= min_rows
        ]
    runs_df = find_runs(rows, ["value"], max_gap, keep=col("n_readings") >= min_rows)
    assert (
        collect_sorted_rows(runs_df, "id", "first", "last", "n_readings", "next_first")
        == expected
    )


def test_cumulative_aggregate_matches_reference(rows, series):
    summed_df = with_cumulative_aggregate(
        rows, "before", F.sum, "value", ["id"], "datetime", total="all"
    )
    result_df = with_cumulative_aggregate(
        summed_df, "later_low", F.min, "value", ["id"], "datetime", descending=True
    )
    expected = []
    for station, points in sorted(series.items()):
        values = [value for _, value in points]
        expected += [
            (
                station,
                timestamp,
                sum(values[:i]),
                sum(values),
                min(values[i + 1 :], default=None),
            )
            for i, (timestamp, _) in enumerate(points)
        ]
    assert (
        collect_sorted_rows(result_df, "id", "datetime", "before", "all", "later_low")
        == expected
    )

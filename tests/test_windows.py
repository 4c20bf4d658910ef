import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_seconds

from skyledger.operators.measures import MEASURE_COLUMNS, legacy_measures, measures
from skyledger.operators.windows import TWO_SECONDS, Windows, compute_window_stats
from skyledger.schemas import READING_SCHEMA
from tests.feed import DAY, INT_MAX, INT_MIN, reading, collect_sorted_rows

T = 1511211600
READINGS = [
    (3, 43, 279, 1021, 81, 278, 280, 3028258, T),
    (31, -26, 291, 920, 60, 291, 291, 934985, T),
    (3, 43, 281, 1023, 75, 279, 283, 3028258, T + 1),
]


def test_measures(spark):
    assert collect_sorted_rows(
        measures(spark.createDataFrame(READINGS, READING_SCHEMA), TWO_SECONDS),
        *MEASURE_COLUMNS,
    ) == [
        (934985, 18, 18, 60.0, 920.0, T - 1),
        (934985, 18, 18, 60.0, 920.0, T),
        (3028258, 6, 6, 81.0, 1021.0, T - 1),
        (3028258, 8, 6, 78.0, 1022.0, T),
        (3028258, 8, 8, 75.0, 1023.0, T + 1),
    ]


def test_legacy_measures(spark):
    assert collect_sorted_rows(
        legacy_measures(spark.createDataFrame(READINGS, READING_SCHEMA), TWO_SECONDS),
        *MEASURE_COLUMNS,
    ) == [
        (934985, 18, -299, 291.0, 920.0, T - 1),
        (934985, 18, -299, 291.0, 920.0, T),
        (3028258, 7, -230, 279.0, 1021.0, T - 1),
        (3028258, 7, -230, 279.0, 1021.0, T),
        (3028258, 10, -230, 281.0, 1023.0, T),
        (3028258, 10, -230, 281.0, 1023.0, T + 1),
    ]


def test_celsius_overflow_returns_null(spark):
    extreme_temps_df = spark.createDataFrame(
        [reading(temp=INT_MIN), reading(temp=INT_MAX)], READING_SCHEMA
    )
    assert collect_sorted_rows(
        measures(extreme_temps_df, Windows(1, 1)), "maxtemp", "mintemp"
    ) == [(INT_MAX - 273, None)]


@pytest.mark.parametrize(
    "size, slide",
    [(2, 1), (7, 7), (10, 4), (1800, 60), (100, 7), (71, 7), (3 * DAY, 50_000)],
)
def test_window_stats_match_spark_builtin_window(spark, size, slide):
    rng = random.Random(size)
    event_times = [INT_MIN, INT_MAX, -1, 0, DAY - 1, DAY] + [
        rng.randint(-2 * size, 2 * size) for _ in range(60)
    ]
    readings_df = spark.createDataFrame(
        [reading(datetime=ts, temp=rng.randint(250, 300)) for ts in event_times],
        READING_SCHEMA,
    )
    window = F.window(
        timestamp_seconds("datetime"), f"{size} seconds", f"{slide} seconds"
    )
    expected_df = readings_df.groupBy(window).agg(
        count("*").alias("n"), F.min("temp").alias("low")
    )
    stats_df = compute_window_stats(readings_df, Windows(size, slide))
    assert collect_sorted_rows(
        stats_df, "window_start", "n_readings", "min_temp"
    ) == collect_sorted_rows(expected_df, "window.start", "n", "low")


@pytest.mark.parametrize("size, slide", [(1, 2), (0, 0), (2, -1)])
def test_rejects_invalid_window_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        Windows(size, slide)

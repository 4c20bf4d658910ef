"""Tests that evaluate the models on held-out rows. The weather data generated here is synthetic."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from skyledger.operators.learning import StationModel
from skyledger.plans.models import climates, faults, forecast, humidity
from skyledger.session import overriding_settings
from skyledger.sources.tables import read_table
from tests.feed import (
    DAY,
    HOUR,
    NEW_YEAR_EPOCH,
    make_archive_rows,
    make_dataframe,
    reading,
    collect_sorted_rows,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def relative_mae(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (pdf[prediction_col] - pdf.actual).abs().mean() / (
        pdf.baseline - pdf.actual
    ).abs().mean()


def weather(n_stations: int = 6, n_days: int = 4) -> list[dict]:
    """Generate hourly readings with a daily cycle for one region. Every third station is at a higher elevation."""
    rng, rows = random.Random(0), []
    for station_id in range(1, n_stations + 1):
        elevation = rng.uniform(300, 900) if station_id % 3 == 0 else 0
        for hour in range(24 * n_days):
            cycle = math.sin(2 * math.pi * hour / 24)
            rows.append(
                reading(
                    id=station_id,
                    datetime=NEW_YEAR_EPOCH + hour * HOUR,
                    temp=round(285 + 4 * cycle - elevation / 150 + rng.gauss(0, 0.5)),
                    pressure=round(1010 - elevation / 9 + rng.gauss(0, 0.6)),
                    humidity=round(60 - 12 * cycle + rng.gauss(0, 2)),
                )
            )
    return make_archive_rows(rows)


def test_forecast_outperforms_persistence_baseline(spark, data_root):
    assert (
        relative_mae(
            to_pandas(forecast.temp_forecast(spark, str(data_root / "sf0.01"))),
            "forecast",
        )
        < 0.5
    )


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    rows = weather()
    change_time = NEW_YEAR_EPOCH + 3 * DAY + 6 * HOUR
    perturbed_rows = [
        {**row, "temp": 300} if row["datetime"] >= change_time else row for row in rows
    ]

    def run_backtest(name, input_rows):
        result_df = forecast.backtest(
            make_dataframe(spark, "readings", input_rows), str(tmp_path / name)
        )
        return collect_sorted_rows(result_df, "target_hour", "id", "forecast")

    original = run_backtest("plain", rows)
    perturbed = run_backtest("changed", perturbed_rows)
    assert {hour for hour, *_ in original} == set(
        range(NEW_YEAR_EPOCH + 3 * DAY, NEW_YEAR_EPOCH + 4 * DAY, HOUR)
    )
    assert [row == other for row, other in zip(original, perturbed)] == [
        hour < change_time + 3 * HOUR for hour, *_ in original
    ]


def test_saved_forecast_model_generalizes_to_unseen_station(spark, tmp_path):
    rows = weather()
    forecast.backtest(
        make_dataframe(spark, "readings", [row for row in rows if row["id"] != 1]),
        str(tmp_path),
    )
    unseen_df = forecast.compute_hourly_means(
        make_dataframe(spark, "readings", [row for row in rows if row["id"] == 1])
    )
    forecasts = forecast.apply_forecast(
        unseen_df, StationModel.load(spark, str(tmp_path))
    )
    assert relative_mae(to_pandas(forecasts), "forecast") < 0.5


def test_imputation_outperforms_station_mean_baseline(spark, data_root):
    assert (
        relative_mae(
            to_pandas(humidity.humidity_imputation(spark, str(data_root / "sf0.01"))),
            "estimate",
        )
        < 0.45
    )


def test_held_out_humidity_does_not_leak_into_estimates(spark, tmp_path):
    rows = weather()
    perturbed_rows = [
        {**row, "humidity": 99} if row["reading_id"] % 10 == 0 else row for row in rows
    ]
    original, perturbed = (
        collect_sorted_rows(
            humidity.evaluate_imputation(
                make_dataframe(spark, "readings", input_rows), str(tmp_path / name)
            ).drop("actual")
        )
        for name, input_rows in [("plain", rows), ("changed", perturbed_rows)]
    )
    assert original == perturbed


@pytest.mark.parametrize(
    "known, baselines", [([20, 30, 70], [25, 25, 40]), ([0, 0, 0], [50] * 6)]
)
def test_baselines_fall_back_to_global_mean_then_50_percent(
    spark, tmp_path, known, baselines
):
    records = [
        reading(humidity=90),
        *(
            reading(id=station_id, humidity=value)
            for station_id, value in zip([1, 1, 2], known)
        ),
    ]
    rows = make_archive_rows(
        [*records, reading(humidity=None), reading(id=3, humidity=101)]
    )
    imputed_df = humidity.evaluate_imputation(
        make_dataframe(spark, "readings", rows), str(tmp_path)
    )
    assert [
        baseline
        for _, baseline in collect_sorted_rows(imputed_df, "reading_id", "baseline")
    ] == baselines


def test_models_handle_adversarial_input(spark, hostile_dir):
    forecasts = to_pandas(forecast.temp_forecast(spark, hostile_dir))
    assert len(forecasts) and np.isfinite(forecasts.forecast).all()
    assert (
        to_pandas(humidity.humidity_imputation(spark, hostile_dir))
        .estimate.between(1, 100)
        .all()
    )
    assert np.isfinite(
        to_pandas(faults.sensor_fault_scores(spark, hostile_dir)).score
    ).all()


def test_climate_clusters_are_compact_ordered_and_deterministic(spark, data_root):
    readings = read_table(spark, str(data_root / "sf0.01"), "readings")
    clustered_df = climates.cluster_climates(readings)
    stations = to_pandas(clustered_df)
    features = stations[["avg_temp", "sd_temp", "avg_humidity"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(stations.cluster_no).mean()
    squared_distances = np.square(
        scaled_features.values[:, None] - centroids.values
    ).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(scaled_features)), stations.cluster_no - 1
    ]
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_temp.is_monotonic_increasing
    )
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.6 * np.square(scaled_features.values).sum()
    with overriding_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_sorted_rows(
            climates.cluster_climates(readings.repartition(7))
        ) == collect_sorted_rows(clustered_df)


@pytest.mark.parametrize(
    "temps, clusters",
    [
        ([280, 280], [1, 1]),
        ([290, 280, 290, 285], [3, 1, 3, 2]),
        ([200] * 40 + [201, 202, 340], [1] * 40 + [2, 3, 4]),
    ],
)
def test_clustering_handles_few_distinct_climates(spark, temps, clusters):
    rows = [
        reading(id=station_id, temp=temp)
        for station_id, temp in enumerate(temps)
        for _ in range(10)
    ]
    sparse_station_rows = [reading(id=999)] * 9
    clustered_df = climates.cluster_climates(
        make_dataframe(spark, "readings", make_archive_rows(rows + sparse_station_rows))
    )
    assert collect_sorted_rows(clustered_df, "id", "sd_temp", "cluster_no") == [
        (n, 0.0, cluster) for n, cluster in enumerate(clusters)
    ]


def test_injected_faults_rank_above_high_elevation_stations(spark):
    rows = weather(n_stations=30)
    second_day_rows = {row["id"]: [] for row in rows}
    for row in rows:
        if NEW_YEAR_EPOCH + DAY <= row["datetime"] < NEW_YEAR_EPOCH + 2 * DAY:
            second_day_rows[row["id"]].append(row)
    second_day_rows[1][12]["temp"] += 20
    for hour in range(24):
        second_day_rows[2][hour].update(temp=285, pressure=1010, humidity=60)
        second_day_rows[4][hour]["temp"] += 8
        second_day_rows[5][hour]["humidity"] = 150
    stations = make_dataframe(
        spark,
        "stations",
        [dict(station_id=n, lon=3.5, lat=43.5) for n in second_day_rows],
    )
    ranked_pdf = to_pandas(
        faults.rank_station_days(make_dataframe(spark, "readings", rows), stations)
    ).sort_values("rank")
    assert (
        len(ranked_pdf) == 30 * 4
        and ranked_pdf.score.is_monotonic_decreasing
        and ranked_pdf["rank"].iloc[0] == 1
    )
    top_pdf = ranked_pdf.head(4)
    assert set(top_pdf.day.astype(str)) == {"2024-01-02"}
    expected_symptoms = {
        1: "temp_spike",
        2: "frozen_share",
        4: "temp_offset",
        5: "impossible_share",
    }
    assert dict(zip(top_pdf.id, top_pdf.main_symptom)) == expected_symptoms

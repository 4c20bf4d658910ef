"""Rank station-days by anomaly score to detect sensor faults.

Each station-day is described by a few fault features, whose means and covariance are estimated from the
feed itself. Correlations matter: a station on a hill is colder than its region and has lower pressure, which is
normal, whereas a lower temperature alone is not. The score is the Mahalanobis distance from this baseline.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    median,
    sqrt,
    struct,
    when,
)

from skyledger.folders import materialize
from skyledger.functions.clock import HOUR, floor_to, epoch_to_utc_date
from skyledger.functions.geo import grid_cell
from skyledger.functions.plausibility import (
    is_within_clock_tolerance,
    has_valid_position,
    null_if_out_of_range,
    in_range,
    has_station_and_time,
)
from skyledger.operators.cleaning import deduplicate_readings
from skyledger.operators.learning import DIGITS, fit_ridge, moments, predict
from skyledger.operators.series import (
    OUTAGE_THRESHOLD_SECONDS,
    with_cumulative_aggregate,
)
from skyledger.operators.skew import join_salted, aggregate_salted
from skyledger.sources.tables import read_table

_SENSORS = ("temp", "pressure", "humidity")
# Standard deviation floor per feature, in its own unit, so small deviations score low even if it rarely varies.
FAULT_FEATURES = {
    "temp_offset": 0.5,  # kelvin above the regional median, corrected for altitude
    "pressure_drift": 2.0,  # deviation of the regional offset from the station's median offset, in hPa
    "humidity_offset": 2.0,  # percentage points above the regional median
    "temp_spike": 0.5,  # largest spike relative to both adjacent hours, in kelvin
    "humidity_mismatch": 0.5,  # hourly change unexplained by temperature and pressure, in percentage points
    "frozen_share": 0.02,  # fraction of hours in which no sensor value changed
    "impossible_share": 0.02,  # fraction of readings with an out-of-range value
}

_REGION_DEGREES = 5
_MIN_STATIONS_PER_REGION = 3
# Days scoring above this threshold are excluded as outliers when the baseline is refitted.
_MAX_INLIER_SCORE = 4.5
_NUM_REFITS = 2


def _compute_hourly_changes(readings: DataFrame) -> DataFrame:
    """Compute hourly sensor means per station, with changes and temperature spikes relative to adjacent hours."""
    deduplicated = deduplicate_readings(
        readings.filter(has_station_and_time() & is_within_clock_tolerance()),
        "id",
        "datetime",
        *_SENSORS,
    )
    is_out_of_range = ~in_range("temp") | ~in_range("pressure") | ~in_range("humidity")
    hourly = deduplicated.groupBy("id", floor_to("datetime", HOUR).alias("hour")).agg(
        F.count("*").alias("n_readings"),
        count_if(is_out_of_range).alias("n_impossible"),
        F.min(null_if_out_of_range("temp")).alias("low"),
        F.max(null_if_out_of_range("temp")).alias("high"),
        *(avg(null_if_out_of_range(name)).alias(name) for name in _SENSORS),
    )
    station_window = Window.partitionBy("id").orderBy("hour")

    def get_adjacent(shift_fn, name: str) -> Column:
        return when(
            F.abs(shift_fn("hour").over(station_window) - col("hour"))
            <= OUTAGE_THRESHOLD_SECONDS,
            shift_fn(name).over(station_window),
        )

    prev_temp = get_adjacent(lag, "temp")
    next_temp = get_adjacent(lead, "temp")
    spike = greatest(
        col("high") - greatest(prev_temp, next_temp),
        least(prev_temp, next_temp) - col("low"),
        lit(0.0),
    )
    changes = {
        f"{name}_change": col(name) - get_adjacent(lag, name) for name in _SENSORS
    }
    return hourly.withColumns(
        {**changes, "spike": when((prev_temp + next_temp).isNotNull(), spike)}
    )


def _with_regional_offsets(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each sensor's offset from the daily median of its grid cell, or null if the cell has too few stations."""
    region = struct(
        *(
            corner.alias(name)
            for corner, name in zip(grid_cell(_REGION_DEGREES), ("lon", "lat"))
        )
    )
    floored_stations = stations.filter(has_valid_position()).withColumns(
        {name: floor(name) for name in ("lon", "lat")}
    )
    station_regions = floored_stations.select(
        col("station_id").alias("id"), region.alias("region")
    )
    enriched = daily.join(station_regions, "id", "left")
    # Rounding keeps cardinality low, so the exact median needs little memory regardless of region size.
    medians = [median(F.round(name, 1)).alias(f"usual_{name}") for name in _SENSORS]
    matched = enriched.filter(col("region").isNotNull())
    join_keys = ["day", "region"]
    region_stats = aggregate_salted(
        matched, join_keys, ["id"], F.count("*").alias("n"), *medians
    )
    valid_medians = {
        f"usual_{name}": when(
            col("n") >= _MIN_STATIONS_PER_REGION, col(f"usual_{name}")
        )
        for name in _SENSORS
    }
    # Stations without a region bypass the join to avoid skew on the null key.
    joined = join_salted(
        matched, region_stats.withColumns(valid_medians), join_keys, ["id"]
    )
    joined = joined.unionByName(
        enriched.filter(col("region").isNull()), allowMissingColumns=True
    )
    return joined.withColumns(
        {f"{name}_offset": col(name) - col(f"usual_{name}") for name in _SENSORS}
    )


def _correct_for_altitude(daily: DataFrame) -> DataFrame:
    """Remove altitude effects from temperature and pressure, using the pressure offset as a proxy for altitude."""
    altitude_features = {"height": col("pressure_offset")}
    altitude_effect = predict(
        altitude_features, fit_ridge(daily, altitude_features, col("temp_offset"))
    )
    drift = col("pressure_offset") - median("pressure_offset").over(
        Window.partitionBy("id")
    )
    corrected = daily.withColumns(
        {"temp_offset": col("temp_offset") - altitude_effect, "pressure_drift": drift}
    )
    return corrected.select(
        "id",
        "day",
        "n_readings",
        *(F.round(name, DIGITS).alias(name) for name in FAULT_FEATURES),
    )


def build_daily_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``id, day, n_readings`` and the :data:`FAULT_FEATURES`, which are null where they cannot be computed."""
    hourly = materialize(_compute_hourly_changes(readings))
    predictors = {name: col(name) for name in ("temp_change", "pressure_change")}
    residual = col("humidity_change") - predict(
        predictors, fit_ridge(hourly, predictors, col("humidity_change"))
    )
    total_change = reduce(add, (F.abs(f"{name}_change") for name in _SENSORS))
    daily = hourly.groupBy("id", epoch_to_utc_date("hour").alias("day")).agg(
        F.sum("n_readings").alias("n_readings"),
        *(avg(name).alias(name) for name in _SENSORS),
        F.max("spike").alias("temp_spike"),
        avg(F.abs(residual)).alias("humidity_mismatch"),
        # Pseudocounts keep days with few readings from reaching a high fraction by chance.
        (count_if(total_change == 0) / (F.count(total_change) + 4)).alias(
            "frozen_share"
        ),
        (F.sum("n_impossible") / (F.sum("n_readings") + 8)).alias("impossible_share"),
    )
    return _correct_for_altitude(materialize(_with_regional_offsets(daily, stations)))


def _fit_baseline(daily: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and the precision (inverse covariance) matrix."""
    means = np.array(
        daily.agg(*(coalesce(avg(name), lit(0.0)) for name in FAULT_FEATURES)).first()
    ).round(DIGITS)
    count, products = moments(
        daily, [col(name) - mean for name, mean in zip(FAULT_FEATURES, means.tolist())]
    )
    covariance = products / max(count, 1) + np.diag(
        np.square(list(FAULT_FEATURES.values()))
    )
    return means, np.linalg.inv(covariance).round(DIGITS)


def _score_anomalies(
    daily: DataFrame, means: np.ndarray, precision: np.ndarray
) -> DataFrame:
    """Add ``score`` and its top contributing feature as ``main_symptom``. Null features are treated as the mean."""
    deviations = [
        f"coalesce({name} - {mean!r}D, 0)"
        for name, mean in zip(FAULT_FEATURES, means.tolist())
    ]
    contributions = {}
    for name, deviation, row in zip(FAULT_FEATURES, deviations, precision.tolist()):
        weighted_sum = " + ".join(
            f"{weight!r}D * {other}" for weight, other in zip(row, deviations)
        )
        contributions[f"{name}_part"] = expr(f"{deviation} * ({weighted_sum})")
    squared_distance = reduce(add, map(col, contributions))
    top_contributor = greatest(
        *(
            expr(f"struct({name}_part AS part, '{name}' AS name)")
            for name in FAULT_FEATURES
        )
    )
    scores = {
        "score": sqrt(greatest(squared_distance, lit(0.0))),
        "main_symptom": top_contributor["name"],
    }
    return daily.withColumns(contributions).withColumns(scores).drop(*contributions)


def rank_station_days(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station-day with its ``score``, ``rank`` (1 is the most anomalous) and fault features."""
    daily = materialize(build_daily_features(readings, stations))
    scored = _score_anomalies(daily, *_fit_baseline(daily))
    for _ in range(_NUM_REFITS):
        scored = _score_anomalies(
            daily, *_fit_baseline(scored.filter(col("score") <= _MAX_INLIER_SCORE))
        )

    # Derive ranks from counts per distinct score to avoid sorting all rows in a single task.
    scored = scored.withColumn("points", floor(col("score") * 1000))
    cumulative_counts = with_cumulative_aggregate(
        scored.groupBy("points").count(),
        "n_above",
        F.sum,
        "count",
        [],
        "points",
        descending=True,
    )
    return scored.join(cumulative_counts, "points").select(
        "id",
        "day",
        (col("n_above") + 1).alias("rank"),
        (col("points") / 1000).alias("score"),
        "main_symptom",
        "n_readings",
        *FAULT_FEATURES,
    )


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station-days by anomaly score to prioritize sensor inspections."""
    return rank_station_days(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )

"""Forecast each station's temperature three hours ahead.

The three-hour change is dominated by the diurnal cycle. The model fits one global cycle in solar time,
then a per-station correction on the residuals. Unseen stations fall back to the global cycle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, unix_seconds

from skyledger.folders import materialize, create_temp_dir
from skyledger.functions.clock import DAY, HOUR, epoch_to_timestamp, floor_to
from skyledger.functions.geo import encode_solar_time
from skyledger.functions.plausibility import (
    is_within_clock_tolerance,
    null_if_out_of_range,
)
from skyledger.operators.cleaning import get_usable_readings
from skyledger.operators.learning import DIGITS, StationModel, fit_ridge, predict
from skyledger.sources.tables import read_table

HORIZON_SECONDS = 3 * HOUR

# In kelvin. Larger changes come from faulty sensors and are clipped so they do not distort the fit.
_MAX_TEMP_CHANGE = 12.0
# Ridge penalty on per-station coefficients; acts like this many extra hours with zero residual.
_STATION_PENALTY = 1.0


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute mean temperature per station and ``hour`` as ``baseline``, and three hours later as ``actual``."""
    usable = get_usable_readings(readings.filter(is_within_clock_tolerance()), "lon")
    hourly = usable.groupBy("id", floor_to("datetime", HOUR).alias("hour")).agg(
        avg("temp").alias("baseline"), F.max(null_if_out_of_range("lon")).alias("lon")
    )
    horizon_window = (
        Window.partitionBy("id")
        .orderBy("hour")
        .rangeBetween(HORIZON_SECONDS, HORIZON_SECONDS)
    )
    return hourly.withColumn("actual", F.max("baseline").over(horizon_window))


def _common_features() -> dict[str, Column]:
    sine, cosine = encode_solar_time(col("hour"), col("lon"))
    return {"drift": lit(1.0), "solar_sine": sine, "solar_cosine": cosine}


def _station_diurnal_features() -> tuple[Column, Column]:
    return encode_solar_time(col("hour"), lit(0))


def fit_forecast(hourly: DataFrame) -> StationModel:
    """Fit the model on rows from :func:`compute_hourly_means` with a non-null ``actual``."""
    labeled = hourly.filter(col("actual").isNotNull())
    clipped_change = least(
        greatest(col("actual") - col("baseline"), lit(-_MAX_TEMP_CHANGE)),
        lit(_MAX_TEMP_CHANGE),
    )
    weights = fit_ridge(labeled, _common_features(), clipped_change)

    # Each station has only two coefficients, so solve its normal equations in closed form.
    residual = clipped_change - predict(_common_features(), weights)
    sine, cosine = _station_diurnal_features()
    ss = F.sum(sine * sine) + _STATION_PENALTY
    cc = F.sum(cosine * cosine) + _STATION_PENALTY
    sc = F.sum(sine * cosine)
    rs = F.sum(residual * sine)
    rc = F.sum(residual * cosine)
    determinant = ss * cc - sc * sc
    station_weights = labeled.groupBy("id").agg(
        F.round((rs * cc - rc * sc) / determinant, DIGITS).alias("own_sine"),
        F.round((rc * ss - rs * sc) / determinant, DIGITS).alias("own_cosine"),
    )
    return StationModel(weights, station_weights)


def apply_forecast(hourly: DataFrame, model: StationModel) -> DataFrame:
    """Compute a ``forecast`` for each row from :func:`compute_hourly_means`, using only that hour and the model."""
    sine, cosine = _station_diurnal_features()
    station_correction = coalesce(
        col("own_sine") * sine + col("own_cosine") * cosine, lit(0.0)
    )
    forecast = (
        col("baseline")
        + predict(_common_features(), model.parameters)
        + station_correction
    )
    return hourly.join(model.stations, "id", "left").select(
        "id",
        epoch_to_timestamp(col("hour") + HORIZON_SECONDS).alias("target_hour"),
        "actual",
        "baseline",
        forecast.alias("forecast"),
    )


def backtest(readings: DataFrame, model_path: str) -> DataFrame:
    """Train on data before the latest arrival date, save the model, and use it to forecast that day."""
    cutoff = readings.agg(floor_to(unix_seconds(F.max("arrived_at")), DAY)).first()[0]
    hourly = materialize(
        compute_hourly_means(readings).filter(col("actual").isNotNull())
    )
    is_training = col("hour") < lit(cutoff).cast("long") - HORIZON_SECONDS
    fit_forecast(hourly.filter(is_training)).save(model_path)
    return apply_forecast(
        hourly.filter(~is_training),
        StationModel.load(readings.sparkSession, model_path),
    )


def temp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-hour forecasts for the latest day, with actual values and a persistence (no-change) baseline."""
    return backtest(
        read_table(spark, data_dir, "readings"), str(create_temp_dir(spark, "forecast"))
    )

"""Impute missing humidity values, since zero-filling them biases window means downward.

Each estimate starts from the station mean. A linear model adds the effects of time of day and of temperature
and pressure anomalies, followed by a correction from the model's residuals in the same six-hour period.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, when

from skyledger.folders import materialize, create_temp_dir
from skyledger.functions.clock import HOUR, floor_to
from skyledger.functions.geo import encode_solar_time
from skyledger.functions.plausibility import VALID_RANGES
from skyledger.operators.cleaning import get_usable_weather, nullify_out_of_range
from skyledger.operators.learning import DIGITS, StationModel, fit_ridge, predict
from skyledger.operators.stations import with_station
from skyledger.sources.tables import read_table

# Fallback, in percent, when there are no humidity observations at all.
DEFAULT_HUMIDITY = 50.0
# Hold out one in N observed values, selected by reading_id, for evaluation.
HOLD_OUT_ONE_IN = 10

_PERIOD_SECONDS = 6 * HOUR


def prepare_model_inputs(readings: DataFrame) -> DataFrame:
    """Return usable readings with out-of-range longitude, pressure and humidity set to null."""
    return nullify_out_of_range(get_usable_weather(readings, "lon"), "lon")


def _features() -> dict[str, Column]:
    sine, cosine = encode_solar_time(col("datetime"), col("lon"))
    return {
        "solar_sine": sine,
        "solar_cosine": cosine,
        "temp_anomaly": col("temp") - col("mean_temp"),
        "pressure_anomaly": col("pressure") - col("mean_pressure"),
    }


def _with_station_means(inputs: DataFrame, means: DataFrame) -> DataFrame:
    return with_station(
        inputs, means.withColumnRenamed("id", "station_id"), "id", "reading_id"
    )


def fit_humidity(inputs: DataFrame) -> StationModel:
    """Fit the model on rows from :func:`prepare_model_inputs` with a non-null humidity."""
    labeled = inputs.filter(col("humidity").isNotNull())
    means = materialize(
        labeled.groupBy("id").agg(
            *(
                avg(name).alias(f"mean_{name}")
                for name in ("humidity", "temp", "pressure")
            )
        )
    )
    weights = fit_ridge(
        _with_station_means(labeled, means),
        _features(),
        col("humidity") - col("mean_humidity"),
    )
    overall_mean = labeled.agg(
        coalesce(avg("humidity"), lit(DEFAULT_HUMIDITY))
    ).first()[0]
    return StationModel({**weights, "overall_mean": overall_mean}, means)


def impute_humidity(inputs: DataFrame, model: StationModel) -> DataFrame:
    """Return null-humidity rows from :func:`prepare_model_inputs` with their station mean and an ``estimate``."""
    baseline = coalesce("mean_humidity", lit(model.parameters["overall_mean"]))
    predictions = _with_station_means(inputs, model.stations).withColumns(
        {
            "baseline": baseline,
            "expected": baseline + predict(_features(), model.parameters),
            "spell": floor_to("datetime", _PERIOD_SECONDS),
        }
    )
    # Dividing by count + 1 shrinks the correction toward zero for periods with few observations.
    smoothed_residual = F.sum(col("humidity") - col("expected")) / (count("*") + 1)
    period_residuals = (
        predictions.filter(col("humidity").isNotNull())
        .groupBy("id", "spell")
        .agg(smoothed_residual.alias("missed"))
    )
    low, high = (lit(float(bound)) for bound in VALID_RANGES["humidity"])
    estimate = least(
        greatest(col("expected") + coalesce("missed", lit(0.0)), low), high
    )
    missing = predictions.filter(col("humidity").isNull()).join(
        period_residuals, ["id", "spell"], "left"
    )
    return missing.select(
        *inputs.columns, "baseline", F.round(estimate, DIGITS).alias("estimate")
    )


def evaluate_imputation(readings: DataFrame, model_path: str) -> DataFrame:
    """Mask a holdout set, train and save a model on the rest, then impute both held-out and missing values."""
    is_held_out = col("reading_id") % HOLD_OUT_ONE_IN == 0
    holdout_columns = {
        "actual": when(is_held_out, col("humidity")),
        "humidity": when(~is_held_out, col("humidity")),
    }
    inputs = materialize(prepare_model_inputs(readings).withColumns(holdout_columns))
    fit_humidity(inputs).save(model_path)
    imputed = impute_humidity(
        inputs, StationModel.load(readings.sparkSession, model_path)
    )
    return imputed.select("reading_id", "id", "actual", "baseline", "estimate")


def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimates for missing and held-out humidity values, with the station mean as a baseline."""
    return evaluate_imputation(
        read_table(spark, data_dir, "readings"), str(create_temp_dir(spark, "humidity"))
    )

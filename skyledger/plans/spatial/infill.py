"""Imputation of missing hourly temperatures from neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count

from skyledger.folders import materialize
from skyledger.functions.clock import hour_start
from skyledger.operators.cleaning import get_usable_readings
from skyledger.operators.skew import join_salted, aggregate_salted
from skyledger.plans.spatial.neighbours import (
    NEAREST_STATION_RADIUS_M,
    find_nearest_stations,
)
from skyledger.sources.tables import read_table


def fill_outages(
    readings: DataFrame,
    stations: DataFrame,
    k: int = 3,
    radius_m: int = NEAREST_STATION_RADIUS_M,
    min_overlap_hours: int = 12,
) -> DataFrame:
    """Impute the mean temperature, in kelvin, for each hour in which a station has no reading but a neighbour does.

    Neighbours are the ``k`` nearest stations with any usable readings. Each is bias-corrected by its mean difference
    from the station over their overlapping hours, and excluded if there are fewer than ``min_overlap_hours``.
    Imputed values are never used as input to other estimates.
    """
    station_hours = get_usable_readings(readings).groupBy(
        "id", hour_start("datetime").alias("hour_start")
    )
    hourly_means = materialize(station_hours.agg(avg("temp").alias("own")))
    active_stations = materialize(
        stations.join(
            hourly_means.select(col("id").alias("station_id")).distinct(), "station_id"
        )
    )
    pairs = materialize(
        find_nearest_stations(active_stations, k, radius_m).select(
            col("station_id").alias("id"), "neighbour_id"
        )
    )

    # Co-located stations all share the same few neighbours, so salt to handle the skew on neighbour_id.
    neighbour_means = hourly_means.select(
        col("id").alias("neighbour_id"), "hour_start", col("own").alias("lent")
    )
    neighbour_means = aggregate_salted(pairs, ["neighbour_id"], ["id"]).join(
        neighbour_means, "neighbour_id"
    )
    paired_means = join_salted(pairs, neighbour_means, ["neighbour_id"], ["id"]).join(
        hourly_means, ["id", "hour_start"], "left"
    )
    # Each window partition has one row per hour, regardless of reporting frequency.
    pair_window = Window.partitionBy("id", "neighbour_id")
    offset = avg(col("own") - col("lent")).over(pair_window)
    overlap_hours = count("own").over(pair_window)
    estimates = paired_means.withColumns(
        {"estimate": col("lent") + offset, "shared": overlap_hours}
    )
    outage_estimates = estimates.filter(
        col("own").isNull() & (col("shared") >= min_overlap_hours)
    )
    return outage_estimates.groupBy("id", "hour_start").agg(
        count("*").cast("int").alias("n_stand_ins"), avg("estimate").alias("temp")
    )


def outage_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hourly temperatures during station outages from up to three bias-corrected neighbours."""
    return fill_outages(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )

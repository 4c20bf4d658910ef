"""Cluster stations into climate types with k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from skyledger.folders import materialize, persisted
from skyledger.functions.plausibility import in_range
from skyledger.operators.cleaning import get_usable_readings
from skyledger.operators.clustering import assign_cluster, k_means
from skyledger.sources.tables import read_table

_FEATURES = ("avg_temp", "sd_temp", "avg_humidity")


def build_climate_profiles(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute each station's mean temperature, temperature standard deviation and mean humidity.

    The statistics are derived from integer sums, so they are deterministic.
    """
    usable = get_usable_readings(readings.filter(in_range("humidity")), "humidity")
    temp = col("temp")
    n, total, sum_squares = (
        F.sum(term).cast("decimal(19, 0)") for term in (lit(1), temp, temp * temp)
    )
    profiles = usable.groupBy("id").agg(
        count("*").alias("n"),
        avg("temp").alias("avg_temp"),
        (sqrt(n * sum_squares - total * total) / count("*")).alias("sd_temp"),
        avg("humidity").alias("avg_humidity"),
    )
    return profiles.filter(col("n") >= min_readings).drop("n")


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``, a vector of z-scores scaled by 1e6 and rounded to integers. Constant features map to 0."""
    feature_stats = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in _FEATURES
    ]
    # Round to ten significant digits to remove floating-point noise caused by summation order.
    features = [
        (
            (col(name) - float(f"{mean:.10g}")) / float(f"{stddev:.10g}")
            if has_variance
            else lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(
            _FEATURES, profiles.agg(*feature_stats).first()
        )
    ]
    return profiles.withColumn(
        "point", array(*(F.round(feature * 1e6).cast("long") for feature in features))
    )


def cluster_climates(readings: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Return the climate profiles with a ``cluster_no``, numbered from 1 by ascending mean temperature."""
    profiles = materialize(build_climate_profiles(readings))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(1))
    points = _standardize_features(profiles)
    with persisted(points.select("id", "point").repartition("id")) as repartitioned:
        assigned = points.withColumn(
            "cluster",
            assign_cluster(k_means(repartitioned, k, len(_FEATURES), seed=seed)),
        )
    means = assigned.groupBy("cluster").agg(avg("avg_temp")).collect()
    clusters_by_temp = [
        cluster for cluster, _ in sorted(means, key=lambda row: (row[1], row[0]))
    ]
    cluster_no = array_position(lit(clusters_by_temp), col("cluster")).cast("int")
    return assigned.select("id", *_FEATURES, cluster_no.alias("cluster_no"))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types by mean temperature, temperature variability and mean humidity."""
    return cluster_climates(read_table(spark, data_dir, "readings"))

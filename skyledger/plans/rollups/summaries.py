"""Compact summaries of readings: sketches, histograms and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from skyledger.folders import create_temp_dir
from skyledger.functions.clock import (
    HOUR,
    epoch_to_timestamp,
    floor_to,
    midnight,
    epoch_to_utc_date,
)
from skyledger.functions.geo import grid_cell
from skyledger.functions.plausibility import in_range, has_station_and_time
from skyledger.operators.cleaning import get_usable_readings
from skyledger.sinks.batch_tables import SnapshotTable
from skyledger.sources.tables import read_table

# 2^14 registers give a standard error below 1% in at most 16 KB, and are nearly exact at low cardinality.
_SKETCH_PRECISION = 14
TEMP_PERCENTILES = (5, 50, 95)


def build_hourly_station_sketches(readings: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of station ids for each ``hour``."""
    return (
        readings.filter(has_station_and_time())
        .groupBy(floor_to("datetime", HOUR).alias("hour"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("id", _SKETCH_PRECISION).alias("stations"),
        )
    )


def estimate_active_stations(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into row counts and approximate distinct station counts per hour, day and month."""
    day = epoch_to_utc_date("hour")
    period_starts = {
        "hour": col("hour"),
        "day": midnight(day),
        "month": midnight(trunc(day, "month")),
    }
    periods = [
        struct(lit(k).alias("level"), epoch_to_timestamp(v).alias("period_start"))
        for k, v in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("level", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches to a table and use it to estimate active stations per hour, day and month."""
    sketch_table = SnapshotTable(spark, create_temp_dir(spark, "sketches"))
    return estimate_active_stations(
        sketch_table.replace(
            build_hourly_station_sketches(read_table(spark, data_dir, "readings"))
        ).read()
    )


def compute_latitude_band_percentiles(
    readings: DataFrame, band_degrees: int = 10
) -> DataFrame:
    """Compute temperature percentiles per day and latitude band.

    A histogram of the 161 valid temperatures is exact and smaller than a quantile sketch would be.
    """
    _, lat_band = grid_cell(band_degrees)
    usable = get_usable_readings(readings.filter(in_range("lat")), "lat")
    histogram = usable.groupBy(
        epoch_to_utc_date("datetime").alias("day"), lat_band.alias("lat_band"), "temp"
    ).count()
    band_window = Window.partitionBy("day", "lat_band")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(band_window.orderBy("temp")),
            "n_readings": F.sum("count").over(band_window),
        }
    )
    return cumulative_counts.groupBy("day", "lat_band", "n_readings").agg(
        *(
            F.min(
                when(100 * col("up_to") >= percentile * col("n_readings"), col("temp"))
            ).alias(f"p{percentile:02d}")
            for percentile in TEMP_PERCENTILES
        )
    )


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily low, median and high temperature percentiles per latitude band, robust to isolated outliers."""
    return compute_latitude_band_percentiles(read_table(spark, data_dir, "readings"))


def sample_station_days(readings: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` readings per station and day, each weighted by the number of readings it represents.

    Selecting the lowest hashes of ``seed`` and ``reading_id`` makes the sample deterministic across row orders
    and retries, and lets each task keep only its first ``size`` rows per group before the shuffle.
    """
    usable = get_usable_readings(readings).withColumn(
        "day", epoch_to_utc_date("datetime")
    )
    station_day_window = Window.partitionBy("id", "day")
    hash_rank = row_number().over(
        station_day_window.orderBy(
            xxhash64(lit(seed).cast("long"), "reading_id"), "reading_id"
        )
    )
    sampled = usable.withColumn("lot", hash_rank).filter(col("lot") <= size)
    return sampled.join(usable.groupBy("id", "day").count(), ["id", "day"]).select(
        "id",
        "day",
        row_number().over(station_day_window.orderBy("reading_id")).alias("pick_no"),
        "reading_id",
        "datetime",
        "temp",
        (col("count") / least("count", lit(size))).alias("weight"),
    )


def station_day_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five weighted readings per station and day, so high-volume stations do not dominate an extract."""
    return sample_station_days(read_table(spark, data_dir, "readings"))

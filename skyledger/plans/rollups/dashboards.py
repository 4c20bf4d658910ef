"""Exact rollups by calendar period, country and grid cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    inline,
    lit,
    median,
    min_by,
    pmod,
    row_number,
    struct,
    trunc,
    when,
)

from skyledger.functions.clock import (
    DAY,
    epoch_to_timestamp,
    hour_start,
    epoch_to_utc_date,
)
from skyledger.functions.geo import grid_cell
from skyledger.functions.plausibility import has_valid_position, is_usable
from skyledger.functions.units import to_celsius
from skyledger.operators.cleaning import (
    compute_hourly_max_temps,
    get_usable_readings,
    get_usable_weather,
)
from skyledger.operators.stations import normalize_country_code
from skyledger.operators.windows import (
    merge_aggregates,
    statistics_from_totals,
    partial_aggregates,
)
from skyledger.sources.tables import read_table

WORLDWIDE = "all"


def compute_calendar_stats(readings: DataFrame) -> DataFrame:
    """Compute statistics, including exact medians, per station and UTC day, month and year.

    There are only 161 valid temperatures, so the histogram has at most 161 rows per station and day,
    regardless of reporting frequency.
    """
    histogram = (
        get_usable_weather(readings)
        .groupBy("id", epoch_to_utc_date("datetime").alias("day"), "temp")
        .agg(*partial_aggregates())
    )
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
    }
    periods = array(
        *(
            struct(lit(k).alias("level"), v.alias("period_start"))
            for k, v in period_starts.items()
        )
    )
    period_window = Window.partitionBy("id", "level", "period_start")
    # Non-negative once the cumulative count reaches the lower median, and positive once it reaches the upper median.
    rank_offset = 2 * F.sum("n_readings").over(period_window.orderBy("temp")) - F.sum(
        "n_readings"
    ).over(period_window)
    lower_median, upper_median = (
        F.min(when(col("surplus") >= threshold, col("temp"))) for threshold in (0, 1)
    )
    stats = (
        histogram.repartition("id")
        .select("*", inline(periods))
        .withColumn("surplus", rank_offset)
        .groupBy("id", "level", "period_start")
        .agg(
            *merge_aggregates(),
            ((lower_median + upper_median) / 2).alias("median_temp")
        )
    )
    count, min_temp, max_temp, *means = statistics_from_totals()
    extremes = [
        to_celsius(min_temp).alias("min_celsius"),
        to_celsius(max_temp).alias("max_celsius"),
    ]
    return stats.select(
        "id", "level", "period_start", count, *extremes, "median_temp", *means
    )


def station_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, monthly and yearly station statistics in one result for drill-down."""
    return compute_calendar_stats(read_table(spark, data_dir, "readings"))


def compute_daily_country_stats(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily temperature statistics per country and worldwide. The average is the mean of station means."""
    station_days = (
        get_usable_readings(readings)
        .groupBy("id", epoch_to_utc_date("datetime").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.min("temp").alias("low"),
            F.max("temp").alias("high"),
            avg("temp").alias("mean"),
        )
    )
    countries = stations.select(col("station_id").alias("id"), "country")
    return (
        station_days.join(countries, "id", "left")
        .withColumn("country", explode(array(normalize_country_code(), lit(WORLDWIDE))))
        .groupBy("day", "country")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("n").alias("n_readings"),
            F.min("low").alias("min_temp"),
            F.max("high").alias("max_temp"),
            avg("mean").alias("avg_temp"),
        )
    )


def country_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature statistics by country and worldwide, weighting all stations equally."""
    return compute_daily_country_stats(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )


def compute_hourly_grid_stats(readings: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Compute hourly statistics per grid cell of size ``cell_degrees``, using each reading's reported position."""
    located = get_usable_weather(readings.filter(has_valid_position()), "lon", "lat")
    cell_lon, cell_lat = grid_cell(cell_degrees)
    cell_keys = {
        "hour_start": hour_start("datetime"),
        "cell_lon": cell_lon,
        "cell_lat": cell_lat,
    }
    station_totals = (
        located.withColumns(cell_keys)
        .groupBy(*cell_keys, "id")
        .agg(*partial_aggregates())
    )
    cell_totals = station_totals.groupBy(*cell_keys).agg(
        F.count("*").alias("n_stations"), *merge_aggregates()
    )
    return cell_totals.select(*cell_keys, "n_stations", *statistics_from_totals())


def grid_hourly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather statistics on a five-degree grid for maps."""
    return compute_hourly_grid_stats(read_table(spark, data_dir, "readings"))


def find_daily_extremes(
    readings: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` hottest and coldest stations, with the time each first reached its extreme.

    Ties are broken by ascending station id.
    """
    # Lower scores rank first. Packing score and time into one numeric sort key lets Spark use hash aggregation.
    scores = {"hottest": -col("temp"), "coldest": col("temp")}

    def aggregate_extreme(kind: str):
        reached_at = min_by(
            "datetime", scores[kind].cast("long") * 2**32 + col("datetime")
        )
        return struct(
            lit(kind).alias("kind"),
            F.min(scores[kind]).alias("score"),
            reached_at.alias("datetime"),
        )

    station_days = readings.filter(is_usable()).groupBy(
        "id", epoch_to_utc_date("datetime").alias("day")
    )
    extremes = station_days.agg(
        array(*map(aggregate_extreme, scores)).alias("entries")
    ).select("id", "day", inline("entries"))
    # Spark applies the window group limit before the shuffle, so no single task receives all of a day's stations.
    rank = row_number().over(Window.partitionBy("day", "kind").orderBy("score", "id"))
    top_stations = extremes.withColumn("place", rank).filter(col("place") <= top_n)
    station_names = stations.select(col("station_id").alias("id"), "name")
    return top_stations.join(station_names, "id", "left").select(
        "day",
        "kind",
        "place",
        "id",
        to_celsius(F.abs("score")).alias("celsius"),
        epoch_to_timestamp("datetime").alias("reached_at"),
        "name",
    )


def daily_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten hottest and ten coldest stations, with their names."""
    return find_daily_extremes(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )


def compute_temp_anomalies(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Compare each hourly maximum temperature with the station's median maximum for that hour of day."""
    # Each window partition has one row per day, regardless of reporting frequency.
    hour_of_day_window = Window.partitionBy("id", pmod("hour", lit(DAY)))
    n_days = F.count("*").over(hour_of_day_window)
    baseline = when(n_days >= min_days, median("max_temp").over(hour_of_day_window))
    station_hours = compute_hourly_max_temps(readings).select(
        "id",
        epoch_to_timestamp("hour").alias("hour_start"),
        "max_temp",
        n_days.alias("n_days"),
        baseline.alias("usual_temp"),
    )
    return station_hours.withColumn("departure", col("max_temp") - col("usual_temp"))


def diurnal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature anomalies relative to each station's baseline for that hour of day."""
    return compute_temp_anomalies(read_table(spark, data_dir, "readings"))

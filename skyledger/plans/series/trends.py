"""Resampling and trend statistics for irregularly sampled station time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    when,
)

from skyledger.functions.clock import (
    DAY,
    HOUR,
    epoch_to_timestamp,
    floor_to,
    epoch_to_utc_date,
)
from skyledger.functions.plausibility import is_usable
from skyledger.operators.cleaning import (
    deduplicate_by_station_second,
    get_temperature_series,
)
from skyledger.operators.series import OUTAGE_THRESHOLD_SECONDS, with_lag_lead
from skyledger.sources.tables import read_table


def _epoch_seconds() -> Column:
    return col("datetime").cast("long")


def resample(
    readings: DataFrame, step: int = HOUR, max_gap: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Resample each station's temperature at multiples of ``step`` by linear interpolation, skipping outages."""
    series = with_lag_lead(
        get_temperature_series(readings), ["datetime", "temp"], max_gap, previous=False
    )
    # Each reading covers [datetime, next_datetime), or only its own second if none follows within max_gap.
    interval_end = coalesce("next_datetime", _epoch_seconds() + 1)
    first_sample = floor_to(_epoch_seconds() + step - 1, step)
    samples = series.withColumn(
        "at",
        explode(
            when(
                first_sample < interval_end,
                sequence(first_sample, interval_end - 1, lit(step)),
            )
        ),
    )
    elapsed = col("at") - _epoch_seconds()
    interpolated_temp = col("temp") + (col("next_temp") - col("temp")) * elapsed / (
        interval_end - _epoch_seconds()
    )
    return samples.select(
        "id",
        epoch_to_timestamp("at").alias("hour_start"),
        when(elapsed > 0, interpolated_temp).otherwise(col("temp")).alias("temp"),
        (elapsed > 0).alias("interpolated"),
    )


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample station temperatures at the start of each hour."""
    return resample(read_table(spark, data_dir, "readings"))


def compute_time_weighted_means(
    readings: DataFrame, max_fill_seconds: int = 3 * HOUR
) -> DataFrame:
    """Compute time-weighted daily means, forward-filling each temperature for at most ``max_fill_seconds``."""
    series = with_lag_lead(
        get_temperature_series(readings), ["datetime"], max_fill_seconds, previous=False
    )
    interval_end = coalesce("next_datetime", _epoch_seconds() + max_fill_seconds)
    day_starts = sequence(floor_to("datetime", DAY), interval_end - 1, lit(DAY))
    duration = least(interval_end, col("midnight") + DAY) - greatest(
        _epoch_seconds(), col("midnight")
    )
    return (
        series.withColumn("midnight", explode(day_starts))
        .groupBy("id", epoch_to_utc_date("midnight").alias("day"))
        .agg(
            F.sum(duration).alias("covered_seconds"),
            (F.sum(duration * col("temp")) / F.sum(duration)).alias("avg_temp"),
        )
    )


def time_weighted_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily station mean temperatures, unbiased by bursts or uneven polling, with their coverage in seconds."""
    return compute_time_weighted_means(read_table(spark, data_dir, "readings"))


def compute_trailing_stats(readings: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Compute each station's count and min, max and mean temperature over the ``window_seconds`` up to each reading.

    Spark would recompute a sliding frame for every row. With blocks the same length as the frame, each frame is
    a prefix of its own block plus a suffix of the previous one, so two running aggregates suffice (van Herk, 1992).
    Each reading is therefore replicated to the next block, timestamped with the second at which it expires.
    """
    series = get_temperature_series(readings).withColumn(
        "is_own", explode(array(lit(True), lit(False)))
    )
    sort_time = when(col("is_own"), _epoch_seconds()).otherwise(
        _epoch_seconds() + window_seconds
    )
    with_blocks = series.withColumn("at", sort_time).withColumn(
        "block", floor_to("at", window_seconds)
    )
    block_window = Window.partitionBy("id", "block")
    prefix_window = block_window.orderBy("at", "is_own").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("at"), desc("is_own")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_temp = when(col("is_own"), col("temp"))
    suffix_temp = when(~col("is_own"), col("temp"))

    def aggregate_prefix_and_suffix(agg_func) -> tuple[Column, Column]:
        return agg_func(prefix_temp).over(prefix_window), agg_func(suffix_temp).over(
            suffix_window
        )

    prefix_count, suffix_count = aggregate_prefix_and_suffix(count)
    prefix_sum, suffix_sum = aggregate_prefix_and_suffix(F.sum)
    rolling_stats = with_blocks.select(
        "id",
        "datetime",
        "temp",
        "is_own",
        (prefix_count + suffix_count).alias("n_readings"),
        least(*aggregate_prefix_and_suffix(F.min)).alias("min_temp"),
        greatest(*aggregate_prefix_and_suffix(F.max)).alias("max_temp"),
        (prefix_sum + coalesce(suffix_sum, lit(0))).alias("sum_temp"),
    )
    with_mean = rolling_stats.filter("is_own").withColumn(
        "avg_temp", col("sum_temp") / col("n_readings")
    )
    return with_mean.drop("is_own", "sum_temp")


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station's trailing 24-hour minimum, maximum and mean temperature for each reading."""
    return compute_trailing_stats(read_table(spark, data_dir, "readings"))


def compute_pressure_changes(
    readings: DataFrame, min_lookback: int = 3 * HOUR, max_lookback: int = 6 * HOUR
) -> DataFrame:
    """Compare each pressure with the station's latest one from ``min_lookback`` to ``max_lookback`` seconds earlier.

    Rows are partitioned by station and day, and replicated to later days whose lookback range includes them.
    The window frame is expanding rather than sliding, so it is evaluated in linear time.
    """
    series = deduplicate_by_station_second(
        readings.filter(is_usable("pressure")), "pressure"
    )
    day_starts = sequence(
        floor_to("datetime", DAY),
        floor_to(_epoch_seconds() + max_lookback, DAY),
        lit(DAY),
    )
    replicated = series.withColumn("block", explode(day_starts))
    lookback_window = (
        Window.partitionBy("id", "block")
        .orderBy(_epoch_seconds())
        .rangeBetween(Window.unboundedPreceding, -min_lookback)
    )
    with_baseline = replicated.withColumns(
        {
            f"base_{name}": last(name).over(lookback_window)
            for name in ("datetime", "pressure")
        }
    )
    is_recent = _epoch_seconds() - col("base_datetime") <= max_lookback
    return with_baseline.filter(col("block") == floor_to("datetime", DAY)).select(
        "id",
        "datetime",
        "pressure",
        when(is_recent, col("base_datetime")).alias("base_datetime"),
        when(is_recent, col("pressure") - col("base_pressure")).alias("change_hpa"),
    )


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-hour pressure change for each reading, a standard indicator of approaching weather."""
    return compute_pressure_changes(read_table(spark, data_dir, "readings"))

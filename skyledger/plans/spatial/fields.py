"""Spatial interpolation of the temperature field and estimation of per-station bias."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.folders import materialize, persisted
from skyledger.functions.clock import HOUR, floor_to, epoch_to_utc_date
from skyledger.functions.geo import wrap_longitude
from skyledger.functions.plausibility import has_valid_position, in_range
from skyledger.operators.cleaning import get_usable_readings
from skyledger.operators.skew import with_group_totals
from skyledger.sources.tables import read_table

_STATIONS_PER_BUCKET = 10_000


def _filter_located_readings(readings: DataFrame) -> DataFrame:
    return get_usable_readings(readings.filter(has_valid_position()), "lon", "lat")


def interpolate_grid(readings: DataFrame, iterations: int = 3) -> DataFrame:
    """Compute daily mean temperatures per one-degree cell and fill empty cells up to ``iterations`` cells away.

    A daily grid has at most 65,160 cells regardless of the number of readings, so it fits in one partition and
    the iterations need no shuffle.
    """
    cell_keys = [
        epoch_to_utc_date("datetime").alias("day"),
        wrap_longitude(col("lon")).alias("lon"),
        "lat",
    ]
    measured = (
        _filter_located_readings(readings)
        .groupBy(*cell_keys)
        .agg(avg("temp").alias("temp"), lit(0).alias("fill_round"))
    )
    cells = measured.repartition("day")
    offsets = array(
        *(
            expr(f"struct({e} AS east, {n} AS north)")
            for e, n in product((-1, 0, 1), repeat=2)
        )
    )
    target_coords = {
        "lon": wrap_longitude(col("lon") + col("east")),
        "lat": col("lat") + col("north"),
    }
    is_same_cell = (col("east") == 0) & (col("north") == 0)
    for iteration in range(1, iterations + 1):
        # Propagate only from the frontier: cells filled in earlier iterations have already filled their neighbours.
        candidates = cells.select("*", inline(offsets)).filter(
            is_same_cell | (col("fill_round") == iteration - 1)
        )
        cells = (
            candidates.withColumns(target_coords)
            .filter(in_range("lat"))
            .groupBy("day", "lon", "lat")
            .agg(
                coalesce(F.max(when(is_same_cell, col("temp"))), avg("temp")).alias(
                    "temp"
                ),
                F.min(when(is_same_cell, col("fill_round")).otherwise(iteration)).alias(
                    "fill_round"
                ),
            )
        )
    return cells


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily one-degree temperature grid, interpolated up to three cells from any measurement."""
    return interpolate_grid(read_table(spark, data_dir, "readings"))


def estimate_offsets(
    readings: DataFrame, cell_degrees: int = 5, iterations: int = 10
) -> DataFrame:
    """Estimate station offsets by modelling each hourly mean as a grid cell temperature plus a constant offset.

    Uses alternating least squares: each term is updated in turn to the mean residual of the other.
    """
    cell_hour_keys = ["hour", "lon", "lat"]
    cell_coords = [
        floor_to(name, cell_degrees).cast("int").alias(name) for name in ("lon", "lat")
    ]
    station_hours = _filter_located_readings(readings).groupBy(
        "id", floor_to("datetime", HOUR).alias("hour"), *cell_coords
    )
    hourly_means = materialize(station_hours.agg(avg("temp").alias("x")))
    observations = materialize(
        with_group_totals(
            hourly_means, cell_hour_keys, ["id"], count("*").alias("n")
        ).filter(col("n") >= 2)
    )
    # Persist the rows twice, partitioned by station and by cell-hour, so iterations shuffle only offsets and cell means.
    # Salting splits skewed cell-hours, and each cell mean is replicated to that cell-hour's salt buckets.
    salted = observations.select(
        "id", *cell_hour_keys, "x", ceil(col("n") / _STATIONS_PER_BUCKET).alias("lanes")
    )
    salted = salted.withColumn("lane", pmod(xxhash64("id"), "lanes"))
    with persisted(salted.repartition("id")) as by_station, persisted(
        salted.repartition(*cell_hour_keys, "lane")
    ) as by_cell_hour:
        offsets = by_station.groupBy("id").agg(
            count("*").alias("n_slots"), lit(0.0).alias("offset_kelvin")
        )
        for _ in range(iterations):
            corrected = by_station.join(offsets.hint("shuffle_hash"), "id").groupBy(
                *cell_hour_keys, "lanes"
            )
            cell_means = corrected.agg(
                avg(col("x") - col("offset_kelvin")).alias("level")
            )
            cell_means = cell_means.select(
                *cell_hour_keys,
                "level",
                explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
            )
            residuals = by_cell_hour.join(
                cell_means.hint("shuffle_hash"), [*cell_hour_keys, "lane"]
            ).groupBy("id")
            offsets = materialize(
                residuals.agg(
                    count("*").alias("n_slots"),
                    avg(col("x") - col("level")).alias("offset_kelvin"),
                )
            )
    return offsets


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's calibration error as its constant temperature offset from nearby stations."""
    return estimate_offsets(read_table(spark, data_dir, "readings"))

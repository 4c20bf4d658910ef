"""Cold wave detection using connected components of freezing grid cells adjacent in space and time."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from skyledger.folders import materialize, scratch_tables
from skyledger.functions.clock import HOUR, epoch_to_timestamp, floor_to
from skyledger.functions.geo import grid_cell, wrap_longitude
from skyledger.functions.plausibility import has_valid_position
from skyledger.functions.units import to_celsius
from skyledger.operators.cleaning import get_usable_readings
from skyledger.operators.components import connected_components
from skyledger.operators.skew import join_salted, aggregate_salted
from skyledger.sources.tables import read_table

_PATCH_KEYS = ["hour", "lon", "lat"]
# Adjacency is symmetric, so each patch only needs to check 13 of its 26 neighbours.
_NEIGHBOUR_OFFSETS = [
    list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _patch_id(hour: Column, lon: Column, lat: Column) -> Column:
    """Return a numeric id that sorts by hour, longitude and latitude. Ids for latitudes beyond a pole match no patch."""
    return (hour * 1000 + lon) * 1000 + lat


def _build_adjacency_edges(patches: DataFrame, cell_degrees: int) -> DataFrame:
    offset = col("step")
    hour = col("hour") + offset[0] * HOUR
    lon = col("lon") + offset[1] * cell_degrees
    lat = col("lat") + offset[2] * cell_degrees
    with_offsets = patches.withColumn("step", explode(lit(_NEIGHBOUR_OFFSETS)))
    edges = with_offsets.select(
        "node", _patch_id(hour, wrap_longitude(lon), lat).alias("other")
    )
    return edges.join(patches.select(col("node").alias("other")), "other", "left_semi")


def find_cold_waves(
    readings: DataFrame, cell_degrees: int = 5, threshold_celsius: int = 0
) -> DataFrame:
    """Return one row per cold wave event, with its first patch, last hour and extent.

    A patch is a (grid cell, hour) pair with a mean temperature below ``threshold_celsius``, on a grid of
    ``cell_degrees``. Patches at most one cell and one hour apart are adjacent, including across the antimeridian.
    Each connected component of patches is one event.
    """
    if cell_degrees < 1 or 180 % cell_degrees:
        raise ValueError("the cells must divide 180 degrees")
    lon, lat = grid_cell(cell_degrees)
    located = get_usable_readings(
        readings.filter(has_valid_position()), "lon", "lat"
    ).withColumn("celsius", to_celsius("temp"))
    by_station = located.groupBy(
        floor_to("datetime", HOUR).alias("hour"),
        lon.alias("lon"),
        lat.alias("lat"),
        "id",
    )
    excess = F.sum(col("celsius") - threshold_celsius).alias("excess")
    with scratch_tables(readings.sparkSession) as materialize_scratch:
        station_stats = materialize_scratch(
            by_station.agg(excess, F.min("celsius").alias("lowest"))
        )
        cells = aggregate_salted(
            station_stats, _PATCH_KEYS, ["id"], F.sum("excess").alias("excess")
        )
        patches = cells.filter(col("excess") < 0).drop("excess")
        patches = materialize_scratch(
            patches.withColumn("node", _patch_id(*map(col, _PATCH_KEYS)))
        )
        labelled = patches.join(
            connected_components(_build_adjacency_edges(patches, cell_degrees)),
            "node",
            "left",
        )
        patches = materialize_scratch(
            labelled.withColumn("event", coalesce("component", "node")).drop(
                "component", "node"
            )
        )

        event_hours = patches.groupBy("event", "hour").agg(
            count("*").alias("n"), F.min(struct(*_PATCH_KEYS)).alias("first")
        )
        event_stats = event_hours.groupBy("event").agg(
            F.min("first").alias("first"),
            epoch_to_timestamp(F.max("hour")).alias("end_hour"),
            F.sum("n").alias("n_patches"),
            F.max("n").alias("peak_cells"),
        )
        cell_counts = patches.groupBy("event").agg(
            count_distinct("lon", "lat").alias("n_cells")
        )
        event_stations = join_salted(
            station_stats, patches, _PATCH_KEYS, ["id"]
        ).groupBy("event")
        event_stations = event_stations.agg(
            count_distinct("id").alias("n_stations"),
            F.min("lowest").alias("lowest_celsius"),
        )
        events = event_stats.join(cell_counts, "event").join(event_stations, "event")
        return materialize(
            events.select(
                epoch_to_timestamp("first.hour").alias("start_hour"),
                col("first.lon").alias("start_lon"),
                col("first.lat").alias("start_lat"),
                *("end_hour", "n_patches", "n_cells", "peak_cells", "n_stations"),
                col("lowest_celsius").cast("int"),
            )
        )


def cold_wave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold wave events on a five-degree grid, with their duration and extent."""
    return find_cold_waves(read_table(spark, data_dir, "readings"))

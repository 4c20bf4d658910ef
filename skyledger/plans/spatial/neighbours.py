"""Nearest-neighbour search, temperature cross-checks and connected networks of stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from skyledger.functions.clock import epoch_to_timestamp
from skyledger.operators.cleaning import compute_hourly_max_temps
from skyledger.operators.components import connected_components
from skyledger.operators.links import build_cube_graph
from skyledger.operators.neighbour_medians import with_neighbour_medians
from skyledger.operators.proximity import find_nearest_neighbours, to_cartesian_points
from skyledger.operators.skew import with_group_totals
from skyledger.sources.tables import read_table

NEAREST_STATION_RADIUS_M = 100_000
CROSS_CHECK_RADIUS_M = 50_000


def find_nearest_stations(
    stations: DataFrame, k: int = 3, radius_m: int = NEAREST_STATION_RADIUS_M
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius_m``."""
    nearest = find_nearest_neighbours(to_cartesian_points(stations), k, radius_m)
    return nearest.select("station_id", "place", "neighbour_id", "distance_m")


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three neighbours within 100 km of each station, for use as fallbacks during an outage."""
    return find_nearest_stations(read_table(spark, data_dir, "stations"))


def compare_with_neighbours(
    readings: DataFrame,
    stations: DataFrame,
    radius_m: int = CROSS_CHECK_RADIUS_M,
    min_neighbours: int = 3,
    tolerance: float = 5,
) -> DataFrame:
    """Compare each station's hourly maximum temperature with the median maximum of neighbours within ``radius_m``."""
    hourly_max_temps = compute_hourly_max_temps(readings).withColumnRenamed(
        "id", "station_id"
    )
    station_hours = with_neighbour_medians(
        hourly_max_temps, to_cartesian_points(stations), radius_m
    )
    return station_hours.filter(col("n_neighbours") >= min_neighbours).select(
        col("station_id").alias("id"),
        epoch_to_timestamp("hour").alias("hour_start"),
        "max_temp",
        "n_neighbours",
        "neighbour_median",
        (F.abs(col("max_temp") - col("neighbour_median")) > tolerance).alias("suspect"),
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly maximum temperatures, flagging those more than 5 K from the median of neighbours within 50 km."""
    return compare_with_neighbours(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )


def find_networks(
    stations: DataFrame, radius_m: int = CROSS_CHECK_RADIUS_M
) -> DataFrame:
    """Find connected components of stations linked within ``radius_m``, each labelled by its lowest station id.

    The graph's nodes are small spatial cubes, so its size is bounded regardless of the number of stations.
    """
    nodes, edges = build_cube_graph(to_cartesian_points(stations), radius_m)
    network_id = coalesce("component", "node").alias("network_id")
    members = nodes.join(connected_components(edges), "node", "left").select(
        "station_id", network_id
    )
    with_counts = with_group_totals(
        members, ["network_id"], ["station_id"], count("*").alias("n_stations")
    )
    return with_counts.select("station_id", "network_id", "n_stations")


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into networks connected by links of up to 50 km. Isolated stations cannot be cross-checked."""
    return find_networks(read_table(spark, data_dir, "stations"))

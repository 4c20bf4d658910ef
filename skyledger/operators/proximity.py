"""Exact nearest-neighbour and radius searches that stay efficient for dense clusters of stations.

Space is partitioned into cubic grid cells. Each station probes the cells within its search radius and is compared
with at most ``MAX_STATIONS_PER_CELL`` stations in each. A cell with more is dense: its bounding box is used to prune
it or include it whole, and only if neither applies is it subdivided and probed again. This avoids all-pairs
comparisons within a cluster, and input without dense cells needs a single join.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
)

from skyledger.folders import materialize
from skyledger.functions.geo import to_cartesian, great_circle_distance
from skyledger.functions.plausibility import has_valid_position

MAX_STATIONS_PER_CELL = 32
# Subdividing a cell splits each edge into 2 ** SPLIT_BITS parts.
SPLIT_BITS = 2

AXES = ("x", "y", "z")
CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
_QUERY_POINT_COLUMNS = ["station_id", *AXES]


def to_cartesian_points(stations: DataFrame) -> DataFrame:
    """Return ``station_id, x, y, z`` for stations with valid coordinates."""
    return (
        stations.filter(has_valid_position())
        .withColumns(to_cartesian())
        .select(*_QUERY_POINT_COLUMNS)
    )


def assign_cells(points: DataFrame, edge: float) -> DataFrame:
    """Add each point's grid cell index as ``cell_x``, ``cell_y``, ``cell_z``, for cells of side length ``edge``."""
    return points.withColumns(
        {cell: floor(col(axis) / edge) for cell, axis in zip(CELL_COLUMNS, AXES)}
    )


def summarize_cells(cell_points: DataFrame, max_per_cell: int) -> DataFrame:
    """Return each cell's bounding box and ``max_per_cell`` lowest-id stations. ``is_crowded`` marks cells with more."""
    bounding_boxes = cell_points.groupBy(*CELL_COLUMNS).agg(
        (count("*") > max_per_cell).alias("is_crowded"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )
    rank = row_number().over(Window.partitionBy(*CELL_COLUMNS).orderBy("station_id"))
    lowest_ids = cell_points.withColumn("rank", rank).filter(
        col("rank") <= max_per_cell
    )
    station_lists = lowest_ids.groupBy(*CELL_COLUMNS).agg(
        collect_list(struct(*_QUERY_POINT_COLUMNS)).alias("listed"),
        F.min("station_id").alias("first_listed"),
        F.max("station_id").alias("last_listed"),
    )
    return bounding_boxes.join(station_lists, CELL_COLUMNS)


class _GridSearch:
    """State of a coarse-to-fine grid search. ``visits`` holds the station-cell pairs to probe at the current depth."""

    def __init__(self, points: DataFrame, radius_m: int, max_per_cell: int):
        self.listed_per_cell = max_per_cell
        self.depth = 1
        # With edges over twice the radius, a search sphere intersects at most eight cells. Powers of two split exactly.
        self._edge = 2.0 ** math.ceil(math.log2(2 * (radius_m + 1)))
        self._summarize(points)
        query_points = points.withColumn("reach", lit(radius_m))
        for cell, axis in zip(CELL_COLUMNS, AXES):
            low, high = (
                floor((col(axis) + sign * (radius_m + 1)) / self._edge)
                for sign in (-1, 1)
            )
            query_points = query_points.withColumn(cell, explode(sequence(low, high)))
        self._visit(query_points.join(self.cells, CELL_COLUMNS))

    def listed_pairs(self, probes: DataFrame) -> DataFrame:
        """Return ``station_id, neighbour_id, distance_m`` for the probed cells' ``listed`` stations within range."""
        pairs = probes.withColumn("other", explode("listed"))
        distance = great_circle_distance(
            col(axis) - col("other")[axis] for axis in AXES
        )
        distances = pairs.select(
            "station_id",
            col("other.station_id").alias("neighbour_id"),
            distance.alias("distance_m"),
            "reach",
        )
        return distances.filter(col("distance_m") <= col("reach")).drop("reach")

    def descend(self, unresolved: DataFrame) -> bool:
        """Subdivide the cells in ``unresolved`` and probe their children. Return False if ``unresolved`` is empty."""
        parents = materialize(
            unresolved.select(*_QUERY_POINT_COLUMNS, "reach", *CELL_COLUMNS)
        )
        if parents.isEmpty():
            return False
        remaining = self.placed.join(
            parents.select(*CELL_COLUMNS).distinct(), CELL_COLUMNS, "left_semi"
        )
        self.depth += 1
        self._edge /= 2**SPLIT_BITS
        self._summarize(materialize(remaining.select(*_QUERY_POINT_COLUMNS)))
        parents = parents.withColumnsRenamed(
            {cell: f"parent_{cell}" for cell in CELL_COLUMNS}
        )
        children = self.cells.withColumns(
            {f"parent_{cell}": shiftright(cell, SPLIT_BITS) for cell in CELL_COLUMNS}
        )
        self._visit(parents.join(children, [f"parent_{cell}" for cell in CELL_COLUMNS]))
        return True

    def _summarize(self, points: DataFrame) -> None:
        self.placed = assign_cells(points, self._edge)
        self.cells = materialize(summarize_cells(self.placed, self.listed_per_cell))
        self.has_crowds = not self.cells.filter("is_crowded").isEmpty()

    def _visit(self, probes: DataFrame) -> None:
        face_offsets = [
            (col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"))
            for axis in AXES
        ]
        bounds = {
            "nearest": great_circle_distance(
                greatest(below, above, lit(0.0)) for below, above in face_offsets
            ),
            "farthest": great_circle_distance(
                least(below, above) for below, above in face_offsets
            ),
        }
        self.visits = probes.withColumns(bounds).filter(col("nearest") <= col("reach"))


def find_nearest_neighbours(
    points: DataFrame, k: int, radius_m: int, max_per_cell: int = MAX_STATIONS_PER_CELL
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within the radius, ranked in ``place``. Ties go to the lower id."""
    search = _GridSearch(points, radius_m, max_per_cell)
    rank = dense_rank().over(
        Window.partitionBy("station_id").orderBy("distance_m", "neighbour_id")
    )
    top_k = None
    while True:
        pairs = search.listed_pairs(search.visits).filter(
            col("neighbour_id") != col("station_id")
        )
        candidates = pairs if top_k is None else pairs.union(top_k.drop("place"))
        top_k = (
            candidates.withColumn("place", rank).filter(col("place") <= k).distinct()
        )
        if not search.has_crowds:
            return top_k
        top_k = materialize(top_k)
        # Pruning is safe: unlisted stations are no nearer than the bounding box and have higher ids than listed ones.
        kth_nearest = top_k.filter(col("place") == k).select(
            "station_id", "distance_m", "neighbour_id"
        )
        can_improve = (col("nearest") < col("distance_m")) | (
            (col("nearest") == col("distance_m"))
            & (col("last_listed") < col("neighbour_id"))
        )
        dense_probes = search.visits.filter("is_crowded").join(
            kth_nearest, "station_id", "left"
        )
        unresolved = dense_probes.filter(col("distance_m").isNull() | can_improve)
        if not search.descend(
            unresolved.withColumn("reach", coalesce("distance_m", "reach"))
        ):
            return top_k


@dataclass(frozen=True)
class Neighbourhoods:
    """All stations within a radius of each station, itself included, stored as a few groups instead of all pairs.

    A group is a single station or a dense cell, keyed by ``depth`` and ``anchor``, its lowest station id.
    The groups in range of any one station are disjoint.
    """

    reaches: DataFrame
    members: DataFrame

    GROUP = ["depth", "anchor"]


def find_neighbourhoods(
    points: DataFrame, radius_m: int, max_per_cell: int = MAX_STATIONS_PER_CELL
) -> Neighbourhoods:
    """Find the :class:`Neighbourhoods` of all points. Both of its DataFrames have ``station_id, depth, anchor``."""

    def to_groups(df: DataFrame, depth: int, anchor_col: str) -> DataFrame:
        return df.select(
            "station_id", lit(depth).alias("depth"), col(anchor_col).alias("anchor")
        )

    search = _GridSearch(points, radius_m, max_per_cell)
    in_range = []
    members = [to_groups(points, 0, "station_id")]
    while True:
        in_range.append(
            to_groups(
                search.listed_pairs(search.visits.filter("NOT is_crowded")),
                0,
                "neighbour_id",
            )
        )
        if not search.has_crowds:
            break
        dense_probes = search.visits.filter("is_crowded")
        is_contained = col("farthest") <= col("reach")
        in_range.append(
            to_groups(dense_probes.filter(is_contained), search.depth, "first_listed")
        )
        contained_cells = (
            dense_probes.filter(is_contained)
            .select(*CELL_COLUMNS, "first_listed")
            .distinct()
        )
        members.append(
            to_groups(
                search.placed.join(contained_cells, CELL_COLUMNS),
                search.depth,
                "first_listed",
            )
        )
        if not search.descend(dense_probes.filter(~is_contained)):
            break
    return Neighbourhoods(
        reduce(DataFrame.union, in_range), reduce(DataFrame.union, members)
    )

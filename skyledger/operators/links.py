"""Find the grid cubes linked by a pair of stations within a radius, regardless of how many stations they contain.

Two cubes are compared using their bounding boxes and a small sample of their stations. They are subdivided only
while that is inconclusive, so the cost depends on the geometry of a dense cluster rather than its station count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exists,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
)

from skyledger.folders import materialize
from skyledger.functions.geo import great_circle_distance
from skyledger.operators.proximity import (
    AXES,
    CELL_COLUMNS,
    SPLIT_BITS,
    summarize_cells,
    assign_cells,
)

# Stations sampled per cube. The samples of two cubes are compared pairwise.
_LISTED_PER_CELL = 8


def _group_into_cubes(points: DataFrame, cube_size: float) -> DataFrame:
    """Return the grid index and a summary struct for each non-empty cube."""
    cubes = summarize_cells(assign_cells(points, cube_size), _LISTED_PER_CELL)
    return materialize(
        cubes.select(*CELL_COLUMNS, struct(*cubes.columns).alias("cube"))
    )


def _classify_cube_pairs(pairs: DataFrame, radius_m: int) -> DataFrame:
    """Keep the cube pairs ``a``, ``b`` that could be linked, and flag confirmed links with ``is_linked``."""
    a, b = F.col("a"), F.col("b")
    bbox_gaps = (
        greatest(a[f"min_{n}"] - b[f"max_{n}"], b[f"min_{n}"] - a[f"max_{n}"], lit(0.0))
        for n in AXES
    )

    def is_within_radius(left: Column, right: Column) -> Column:
        return (
            great_circle_distance(left[axis] - right[axis] for axis in AXES) <= radius_m
        )

    is_linked = exists(
        a["listed"],
        lambda left: exists(b["listed"], lambda right: is_within_radius(left, right)),
    )
    candidates = pairs.filter(great_circle_distance(bbox_gaps) <= radius_m).withColumn(
        "is_linked", is_linked
    )
    indices = [
        struct(*(side[col].alias(col) for col in CELL_COLUMNS)).alias(name)
        for name, side in (("a", a), ("b", b))
    ]
    can_refine = a["is_crowded"] | b["is_crowded"]
    return materialize(
        candidates.select(
            "node", "other", *indices, "is_linked", can_refine.alias("is_open")
        )
    )


def _child_cubes(cubes: DataFrame, side: str) -> DataFrame:
    parent = struct(*(shiftright(col, SPLIT_BITS).alias(col) for col in CELL_COLUMNS))
    return cubes.select(parent.alias(side), F.col("cube").alias(f"part_of_{side}"))


def build_cube_graph(points: DataFrame, radius_m: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``station_id, node`` mapping for all points and the ``node, other`` edges between those nodes.

    A node is a cube small enough that all its stations are within the radius of each other. It is identified by its
    lowest station id.
    """
    cube_size = radius_m / 2
    cubes = _group_into_cubes(points, cube_size)
    nodes = (
        assign_cells(points, cube_size)
        .join(cubes, CELL_COLUMNS)
        .select("station_id", F.col("cube.first_listed").alias("node"))
    )

    # Stations within the radius are at most three cubes apart, so each cube joins at most eight 8 x 8 x 8 blocks.
    left_df = cubes.withColumnRenamed("cube", "a")
    right_df = cubes.withColumnRenamed("cube", "b")
    for col in CELL_COLUMNS:
        blocks = sequence(shiftright(F.col(col) - 3, 3), shiftright(F.col(col) + 3, 3))
        left_df = left_df.withColumn(col, explode(blocks))
        right_df = right_df.withColumn(col, shiftright(col, 3))
    pairs = left_df.join(right_df, CELL_COLUMNS).withColumns(
        {"node": F.col("a.first_listed"), "other": F.col("b.first_listed")}
    )
    pairs = pairs.filter(F.col("node") < F.col("other"))

    links = []
    while True:
        classified = _classify_cube_pairs(pairs, radius_m)
        links.append(classified.filter("is_linked").select("node", "other"))
        unresolved = classified.filter("is_open AND NOT is_linked").join(
            links[-1], ["node", "other"], "left_anti"
        )
        if unresolved.isEmpty():
            return nodes, reduce(DataFrame.union, links)
        parents = unresolved.select(inline(array("a", "b"))).distinct()
        points = materialize(
            assign_cells(points, cube_size)
            .join(parents, CELL_COLUMNS, "left_semi")
            .drop(*CELL_COLUMNS)
        )
        cube_size /= 2**SPLIT_BITS
        cubes = _group_into_cubes(points, cube_size)
        pairs = unresolved.join(_child_cubes(cubes, "a"), "a").join(
            _child_cubes(cubes, "b"), "b"
        )
        pairs = pairs.select(
            "node",
            "other",
            F.col("part_of_a").alias("a"),
            F.col("part_of_b").alias("b"),
        )

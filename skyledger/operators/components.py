"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

Each iteration reconnects nodes to smaller ones until every component is a star rooted at its minimum node. The number
of iterations grows with the logarithm of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, inline, least, when

from skyledger.folders import materialize, scratch_tables
from skyledger.operators.skew import with_group_totals


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of its ``node`` and all of that node's out-neighbours."""
    return with_group_totals(
        edges, ["node"], ["other"], F.min(least("node", "other")).alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric = edges.select(
        inline(expr("array(struct(node, other), struct(other AS node, node AS other))"))
    )
    larger_neighbours = _with_min_neighbour(symmetric).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return (
        _with_min_neighbour(edges)
        .select(source.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with exactly one parent or a root with none."""
    endpoints = edges.select(
        inline(
            expr("array(struct(node, 1 AS hangs), struct(other AS node, 0 AS hangs))")
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter((col("hangs") > 0) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum nodes themselves are omitted.

    ``edges`` has two columns, ``node`` and ``other``. A root's edges are spread across tasks to avoid skew.
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    with scratch_tables(edges.sparkSession) as store:
        edges = store(oriented.filter(col("node") != col("other")).distinct())
        while not _is_star_forest(edges):
            edges = store(_small_star(_large_star(edges)))
        return materialize(edges.withColumnRenamed("other", "component"))

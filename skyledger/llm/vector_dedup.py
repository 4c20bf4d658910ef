"""Near-duplicate detection for embeddings, using an exact range join with pivot-based partitioning.

On the unit sphere a cosine threshold corresponds to a distance ``r``. Each vector is assigned to the cell of its
nearest pivot. By the triangle inequality it can only match a vector in another cell if it is within ``r`` of their
boundary, and only then is it replicated there as a "visitor". For each pair of cells, replication goes in one
direction only. Cells are then joined independently, with large cells split into tiles (pairs of blocks). Each tile
returns link counts and a spanning forest instead of the matching pairs.

Vectors within ``r / 2`` of their pivot form the cell's "core", and the rest its "rim". By the triangle inequality all
core vectors match each other, so a large core (e.g. many duplicates) is counted without pairwise comparison.

Pruning depends on the data. Uniformly distributed high-dimensional vectors are close to every boundary, which makes
the join quadratic, as it is for any exact method.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from skyledger.folders import materialize, scratch_tables
from skyledger.llm.batches import to_list_array, map_batches, lengths_to_offsets
from skyledger.operators.components import connected_components

_CORE, _RIM, _VISITOR = range(3)
_MAX_PIVOTS = 4096
# Smaller blocks cost more in replication than they gain in parallelism; larger ones put pressure on task memory.
_SMALLEST_BLOCK, _LARGEST_BLOCK = 1024, 8192
# Safety margin so that rounding errors never drop a visitor or wrongly assign a vector to a core.
_MARGIN = 1e-7
_SLICE_ROWS = 256


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the dimension, row indices and unit vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == dimension)
        yield dimension, indices, _to_unit_vectors(vectors.take(indices))


def _choose_pivots(
    valid_df: DataFrame, sample_size: int, threshold: float
) -> dict[int, np.ndarray]:
    """Sample pivots by hash, skipping any that match an earlier pivot so that duplicates share a cell."""
    sample = (
        valid_df.orderBy(xxhash64("vec_id", "embedding"))
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    pivots = {}
    for dimension, _, vectors in _group_by_dimension(sample.column(0).combine_chunks()):
        selected = []
        for index, vector in enumerate(vectors):
            if not selected or (vectors[selected] @ vector).max() < min(
                threshold, 1 - _MARGIN
            ):
                selected.append(index)
        pivots[dimension] = vectors[selected]
    return pivots


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each vector's home cell, its role in that cell, and a mask of the cells to replicate it to."""
    indices = np.arange(len(vectors))
    if pivots is None:
        return (
            np.zeros_like(indices),
            np.full_like(indices, _RIM),
            np.zeros((len(vectors), 1), bool),
        )
    cosines = vectors @ pivots.T
    home_cell = cosines.argmax(axis=1)
    max_cosine = cosines[indices, home_cell]
    role = np.where(max_cosine >= math.sqrt((1 + threshold) / 2) + _MARGIN, _CORE, _RIM)
    # The distance to the boundary is the difference of the two cosines divided by the distance between the pivots.
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cell] @ pivots.T, 0))
    near_boundary = (
        max_cosine[:, None] - cosines
        <= math.sqrt(2 - 2 * threshold) * pivot_distances + _MARGIN
    )
    index_diff = home_cell[:, None] - np.arange(len(pivots))
    return (
        home_cell,
        role,
        near_boundary & (index_diff != 0) & ((index_diff > 0) == (index_diff % 2 == 0)),
    )


def _route_to_cells(
    pivots: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            chunk = batch.slice(start, _SLICE_ROWS)
            for dimension, indices, vectors in _group_by_dimension(
                chunk.column("embedding")
            ):
                home_cell, role, mask = _assign_cells(
                    vectors, pivots.value.get(dimension), threshold
                )
                cell_offset = dimension * _MAX_PIVOTS
                replica_cells = to_list_array(
                    np.nonzero(mask)[1] + cell_offset,
                    lengths_to_offsets(mask.sum(axis=1)),
                )
                columns = [
                    *chunk.take(indices).columns,
                    home_cell + cell_offset,
                    role,
                    replica_cells,
                ]
                yield pa.record_batch(
                    columns, [*chunk.schema.names, "home", "role", "visits"]
                )


def _copies(routes: DataFrame) -> DataFrame:
    """Explode each vector into one row per home or replica ``cell``, with its ``role`` in that cell."""
    exploded = routes.withColumn("cell", explode(array_append("visits", col("home"))))
    role = when(col("cell") == col("home"), col("role")).otherwise(_VISITOR)
    return exploded.select("row", "vec_id", "embedding", "cell", role.alias("role"))


def choose_block_size(n_vectors: int, cores: int) -> int:
    """Return the rows per cell or block, aiming for one cell per CPU core, clamped to an efficient task size."""
    return min(max(math.ceil(n_vectors / cores), _SMALLEST_BLOCK), _LARGEST_BLOCK)


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each index to the lowest in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and component root id within the tile for each row that has a match."""
    tile = tile.sort_by("block")
    vectors = _to_unit_vectors(tile.column("embedding").combine_chunks())
    low_block = tile.column("low")[0].as_py()
    high_block = tile.column("high")[0].as_py()
    n_low_rows = int(np.count_nonzero(tile.column("block").to_numpy() == low_block))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left_start in range(0, n_low_rows, _SLICE_ROWS):
        right_start = left_start if low_block == high_block else n_low_rows
        matches = (
            vectors[left_start : min(left_start + _SLICE_ROWS, n_low_rows)]
            @ vectors[right_start:].T
            >= threshold
        )
        left, right = np.divmod(np.flatnonzero(matches), max(1, matches.shape[1]))
        upper_triangle = left + left_start < right + right_start
        left = left[upper_triangle] + left_start
        right = right[upper_triangle] + right_start
        link_counts += np.bincount(np.r_[left, right], minlength=len(tile))
        _merge(roots, left, right)
    mask = link_counts > 0
    ids = tile.column("vec_id").to_numpy()
    row_ids = tile.column("row").to_numpy()
    return pa.table(
        {
            "row": row_ids[mask],
            "node": ids[mask],
            "other": ids[roots[mask]],
            "links": link_counts[mask],
        }
    )


def _compute_partial_links(
    routed: DataFrame, threshold: float, block_rows: int, store: Callable
) -> DataFrame:
    """Compute partial link counts per ``row``, each with an edge from ``node`` to ``other``."""
    role = col("role")
    counts = [
        count_if(role == code).alias(name)
        for code, name in enumerate(["n_core", "n_rim", "n_visitors"])
    ]
    cells = routed.groupBy("cell").agg(
        *counts, F.min(when(role == _CORE, col("vec_id"))).alias("first_core")
    )
    # A small core is not worth separate blocks, so it shares the rim's. Block order is core, rim, then visitors.
    large_core_rows = when(col("n_core") > block_rows, col("n_core")).otherwise(0)
    core_end = ceil(large_core_rows / block_rows)
    rim_end = core_end + ceil(
        (col("n_rim") + col("n_core") - large_core_rows) / block_rows
    )
    end = rim_end + ceil(col("n_visitors") / block_rows)
    cells = store(
        cells.withColumns({"core_end": core_end, "rim_end": rim_end, "end": end})
    )
    # Small enough to broadcast: one row per pivot, plus one per vector length that has no pivot.
    joined = routed.join(broadcast(cells), "cell")
    in_core = (role == _CORE) & (col("core_end") > 0)
    is_visitor = role == _VISITOR

    block_start = (
        when(in_core, 0).when(is_visitor, col("rim_end")).otherwise(col("core_end"))
    )
    block_end = (
        when(in_core, col("core_end"))
        .when(is_visitor, col("end"))
        .otherwise(col("rim_end"))
    )
    partner_start = when(in_core, col("core_end")).otherwise(0)
    partner_end = when(is_visitor, col("rim_end")).otherwise(col("end"))
    tiles = joined.filter(partner_start < partner_end).select(
        "row",
        "vec_id",
        "embedding",
        "cell",
        (block_start + pmod(xxhash64("row"), block_end - block_start)).alias("block"),
        explode(sequence(partner_start, partner_end - 1)).alias("partner"),
    )
    tiles = tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tile_links = tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, threshold),
        "row long, node long, other long, links long",
    )
    if cells.filter(col("core_end") > 0).isEmpty():
        return tile_links
    return tile_links.union(
        joined.filter(in_core).select("row", "vec_id", "first_core", col("n_core") - 1)
    )


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int | None = None
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, computed in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (smallest id in its connected component) and ``kept`` (whether that is its own id). Vectors that are null, empty
    or zero, contain a null or non-finite value, or have no id are never linked; nor are vectors of different lengths.
    Rows sharing an id count as separate vectors in the same component. Other columns are ignored, and empty input
    gives empty output. ``block_rows`` sets the cell and tile size, is derived from the available cores by default,
    and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    input_type = embeddings.schema["embedding"].dataType
    is_float32 = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    vector_type = "array<float>" if is_float32 else "array<double>"
    row_id = monotonically_increasing_id().alias("row")
    with scratch_tables(spark) as store:
        df = store(
            embeddings.select(
                row_id, col("vec_id").cast("long"), col("embedding").cast(vector_type)
            )
        )
        valid_df = df.filter(
            col("vec_id").isNotNull() & _is_valid_vector(col("embedding"))
        )
        n_vectors = df.count()
        block_rows = block_rows or choose_block_size(
            n_vectors, spark.sparkContext.defaultParallelism
        )
        pivots = _choose_pivots(
            valid_df, min(_MAX_PIVOTS, 1 + n_vectors // block_rows), threshold
        )
        route_batches = partial(
            _route_to_cells, spark.sparkContext.broadcast(pivots), threshold
        )
        schema = f"row long, vec_id long, embedding {vector_type}, home long, role long, visits array<long>"
        # Materialize the routes so they are computed once and cells can be counted without reading the vectors.
        routes = store(map_batches(valid_df, route_batches, schema))
        links = store(
            _compute_partial_links(_copies(routes), threshold, block_rows, store)
        )
        components = connected_components(
            links.select("node", "other")
        ).withColumnRenamed("node", "vec_id")
        link_counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
        component = coalesce("component", "vec_id")
        return materialize(
            df.join(link_counts, "row", "left")
            .join(components, "vec_id", "left")
            .select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )

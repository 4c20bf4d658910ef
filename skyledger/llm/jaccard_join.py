"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

A single R-tree cannot hold a corpus, and in hundreds of dimensions bounding-box pruning alone would still be quadratic.
So the same technique, hashing shingles into groups, first partitions the corpus without losing any matching pair:

1. Each document gets signatures (``shingles.PigeonholeSignatures``) and drops its most frequent ones, which come from
   boilerplate. Matching documents still share at least one. Most documents share none and are filtered out here.
2. Documents connected by shared signatures form a neighbourhood. Matches never cross neighbourhoods.
3. Small neighbourhoods are bucketed into cells, and each cell is joined using an R-tree (``count_tree``).
4. A large neighbourhood is split into blocks, with a few documents replicated to every block, which connects a large
   group of duplicates in one pass. Only documents still outside its largest component are then joined against all of
   its blocks, one block pair per cell.

Tasks return spanning forests rather than all matching pairs. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    rank,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.folders import materialize, quoted, scratch_tables
from skyledger.llm import batches, count_tree
from skyledger.llm.shingles import PigeonholeSignatures, shingle_sets
from skyledger.operators.components import connected_components
from skyledger.operators.skew import (
    broadcast_if_small,
    join_salted,
    aggregate_salted,
    with_group_totals,
)

# Cost to a task of one document's R-tree point, measured in shingles.
_POINT_WEIGHT = count_tree.GROUPS // 2
_SHARED_DOCUMENTS = 16
# The first pass replicates very little data, so its cells can be this many times smaller than second-pass blocks.
_FIRST_PASS_SPLIT = 8
_SLICE_BYTES = 2**21


def _compute_sketches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    scheme = PigeonholeSignatures(percent)

    def sketch_batch(text_batch: pa.Array) -> list[pa.Array | np.ndarray]:
        shingle_hashes, offsets = shingle_sets(text_batch, words)
        signatures, signature_offsets, spare_counts = scheme.sign(
            shingle_hashes, offsets
        )
        return [
            np.diff(offsets),
            *spare_counts,
            batches.to_list_array(signatures, signature_offsets),
        ]

    schema = "n_shingles long, spare_even long, spare_odd long, signatures array<long>"
    return batches.with_computed_columns(
        texts, batches.sanitize_text(), sketch_batch, schema, ["text"], _SLICE_BYTES
    )


def _assign_neighbourhoods(sketches: DataFrame, store: Callable) -> DataFrame:
    """Return ``doc_id``, ``weight`` and ``hood`` (the neighbourhood id) for documents that may have a match."""
    parity = col("signature").bitwiseAND(1)
    spare_count = (
        when(parity == 0, col("spare_even")).otherwise(col("spare_odd")).alias("spare")
    )
    postings = sketches.dropna(subset="doc_id").withColumn(
        "signature", explode("signatures")
    )
    postings = postings.select("doc_id", spare_count, "signature")
    shared_signatures = store(
        aggregate_salted(
            postings, ["signature"], ["doc_id"], count("*").alias("uses")
        ).filter(col("uses") > 1)
    )
    parity_window = Window.partitionBy("doc_id", parity).orderBy(
        desc("uses"), "signature"
    )
    shared_postings = join_salted(
        postings, shared_signatures.hint("shuffle_hash"), ["signature"], ["doc_id"]
    )
    ranked = shared_postings.withColumn("rank", rank().over(parity_window))
    rarest = store(
        ranked.filter(col("rank") > col("spare")).select(
            col("doc_id").alias("node"), "signature"
        )
    )
    neighbourhoods = connected_components(
        with_group_totals(rarest, ["signature"], ["node"], F.min("node").alias("other"))
    )
    members = neighbourhoods.union(
        neighbourhoods.select("component", "component").distinct()
    ).toDF("doc_id", "hood")
    weights = sketches.groupBy("doc_id").agg(
        F.sum(col("n_shingles") + _POINT_WEIGHT).alias("weight")
    )
    return members.join(weights, "doc_id")


def _join_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Return edges from each input label in a cell to the smallest label in its connected component."""
    cell = cell.sort_by(
        [(name, "ascending") for name in ("side", "scale", "hood", "size", "label")]
    )
    data, offsets = batches.get_bytes_and_offsets(
        cell.column("shingles").combine_chunks()
    )
    labels = cell.column("label").to_numpy()
    sides = cell.column("side").to_numpy()
    split_index = int(np.searchsorted(sides, 1)) if sides[0] != sides[-1] else None
    min_labels = count_tree.merge_linked_labels(
        data.view(np.uint64), offsets // 8, labels, percent, split_index
    )
    return pa.table(
        {
            "node": labels[labels != min_labels],
            "other": min_labels[labels != min_labels],
        }
    )


def _join_cells(
    texts: DataFrame, assignments: DataFrame, cells: Column, words: int, percent: int
) -> DataFrame:
    """Join the documents in ``assignments`` within their ``cells``, an array of ``(owner, low, high, side)``."""

    def shingle_batch(text_batch: pa.Array) -> list[pa.Array | np.ndarray]:
        shingle_hashes, offsets = shingle_sets(text_batch, words)
        return [np.diff(offsets), batches.to_binary_array(shingle_hashes, 8 * offsets)]

    candidates = texts.join(broadcast_if_small(assignments), "doc_id")
    shingled = batches.with_computed_columns(
        candidates,
        batches.sanitize_text(),
        shingle_batch,
        "size long, shingles binary",
        ["text"],
        _SLICE_BYTES,
    )
    # Sorting by a neighbourhood's average document size, then by neighbourhood, keeps the bounding boxes tight.
    cell_rows = shingled.filter(col("size") > 0).select(
        "label", "hood", "scale", "size", "shingles", inline(cells)
    )
    return cell_rows.groupBy("owner", "low", "high").applyInArrow(
        lambda cell: _join_cell(cell, percent), "node long, other long"
    )


def _make_cell(owner: Column, low: Column, high: Column, side: Column) -> Column:
    return struct(owner, low, high, side).cast(
        "struct<owner: long, low: long, high: long, side: long>"
    )


def _block_count(weight: Column, doc_count: Column, block_weight: int) -> Column:
    """Return the number of blocks for ``weight``, capped so that very long documents don't leave most blocks empty."""
    return least(ceil(weight / block_weight), ceil(doc_count / 4))


def _first_pass_cells(n_buckets: int) -> Column:
    """Map a document to a bucket (small neighbourhood) or a block (large), replicating a sample to all blocks."""
    neighbourhood = col("hood")
    n_blocks = col("blocks")
    n_members = col("members")
    zero = lit(0)
    sample_size = greatest(
        lit(2), least(lit(_SHARED_DOCUMENTS), n_members / n_blocks / 4)
    )
    is_shared = pmod(xxhash64("doc_id", "hood"), ceil(n_members / sample_size)) == 0
    block_ids = when(is_shared, sequence(zero, n_blocks - 1)).otherwise(
        array(pmod(xxhash64("doc_id"), n_blocks))
    )
    bucket_cell = _make_cell(
        pmod(xxhash64("hood"), lit(n_buckets)), lit(-1), lit(-1), zero
    )
    return when(n_blocks == 1, array(bucket_cell)).otherwise(
        transform(
            block_ids, lambda block: _make_cell(neighbourhood, block, block, zero)
        )
    )


def _assign_unresolved_blocks(
    members: DataFrame, components: DataFrame, cell_weight: int, store: Callable
) -> DataFrame:
    """Assign blocks to the documents of large neighbourhoods that still have more than one component.

    Blocks numbered below ``open_blocks`` hold the documents outside the largest component; the rest hold that component.
    """
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = store(
        labelled.withColumn("label", coalesce("component", "doc_id")).drop(
            "component", "blocks"
        )
    )
    component_sizes = aggregate_salted(
        labelled,
        ["hood", "label"],
        ["doc_id"],
        F.sum("weight").alias("weight"),
        count("*").alias("n"),
    )
    largest = F.max(struct("weight", "label", "n"))
    neighbourhoods = component_sizes.groupBy("hood").agg(
        largest.label.alias("settled"),
        _block_count(
            F.sum("weight") - largest.weight, F.sum("n") - largest.n, cell_weight
        ).alias("open_blocks"),
        _block_count(largest.weight, largest.n, cell_weight).alias("settled_blocks"),
        bit_or("_salts").alias("_salts"),
    )
    unresolved = join_salted(
        labelled, neighbourhoods.filter(col("open_blocks") > 0), ["hood"], ["doc_id"]
    )
    doc_hash = xxhash64("doc_id")
    is_in_largest = col("label") == col("settled")
    largest_component_block = col("open_blocks") + pmod(doc_hash, "settled_blocks")
    block = when(is_in_largest, largest_component_block).otherwise(
        pmod(doc_hash, "open_blocks")
    )
    n_pairs = col("open_blocks") + when(is_in_largest, 0).otherwise(
        col("settled_blocks")
    )
    return store(
        unresolved.select(
            "doc_id",
            "label",
            "hood",
            "scale",
            block.alias("block"),
            n_pairs.alias("partners"),
        )
    )


def _block_pair_cells() -> Column:
    block = col("block")
    return transform(
        sequence(lit(0), col("partners") - 1),
        lambda other: _make_cell(
            col("hood"), least(block, other), greatest(block, other), block > other
        ),
    )


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    words: int,
    percent: int,
    cell_weight: int,
    store: Callable,
) -> DataFrame:
    first_pass_weight = max(1, cell_weight // _FIRST_PASS_SPLIT)
    aggregations = [
        count("*").alias("members"),
        _block_count(F.sum("weight"), count("*"), first_pass_weight).alias("blocks"),
        ceil(avg("weight")).alias("scale"),
    ]
    members = store(_assign_neighbourhoods(sketches, store))
    members = store(
        with_group_totals(members, ["hood"], ["doc_id"], *aggregations).withColumn(
            "label", col("doc_id")
        )
    )
    bucketed_weight, max_blocks = members.agg(
        F.sum(when(col("blocks") == 1, col("weight"))), F.max("blocks")
    ).first()
    n_buckets = 1 + (bucketed_weight or 0) // first_pass_weight
    components = connected_components(
        _join_cells(texts, members, _first_pass_cells(n_buckets), words, percent)
    )
    if (max_blocks or 1) == 1:
        return components
    assignments = _assign_unresolved_blocks(
        members.filter(col("blocks") > 1), components, cell_weight, store
    )
    if assignments.isEmpty():
        return components
    return connected_components(
        _join_cells(texts, assignments, _block_pair_cells(), words, percent).union(
            components
        )
    )


def link_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, cell_weight: int = 2_000_000
) -> DataFrame:
    """Link all documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's
    connected component. The threshold is inclusive. A text with fewer than ``words`` words is a single shingle, and
    long texts are never truncated. Null texts and texts without words have no shingles and are never linked, nor are
    rows with a null id. Rows that share an id belong to the same component. Other columns are ignored, and empty input
    gives empty output. ``cell_weight``, the number of shingles per block, does not affect the result.
    """
    if words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must be 1 to 100"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, words, percent))
        components = _find_components(
            texts, sketches, words, percent, cell_weight, store
        )
        linked = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return materialize(
            linked.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each ``link_documents`` component, preserving all columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    id_counts = (
        link_documents(docs, words, percent)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicate_ids = materialize(
        id_counts.filter(~is_canonical | (col("count") > 1)).select(
            "doc_id", is_canonical.alias("repeated")
        )
    )
    columns = [quoted(name) for name in docs.columns]
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    ).select(*columns)
    repeated_ids = duplicate_ids.filter("repeated").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    candidates = docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
    first_row = min_by(struct(*columns), batches.sanitize_text()).alias("first")
    return unique_docs.union(
        candidates.groupBy("doc_id").agg(first_row).select("first.*")
    )

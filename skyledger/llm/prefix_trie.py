"""Build a prefix trie of conversations by deduplicating whole sequences.

Conversations with identical turns are merged into one sequence, with a weight and a list of conversation IDs. An
anti-join removes sequences that are a proper prefix of another, leaving the leaves. Each node then aggregates the
weighted sequences that share its prefix.

A prefix is identified by a 128-bit key: the XOR of its turn hashes, each keyed by depth. This is a running aggregate,
so a conversation is never collected into one row, and texts are read once and never shuffled. A task holds one block
of a conversation's turns, and data shared by many conversations is aggregated before the shuffle. The number of steps
is independent of the trie depth.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    min_by,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.folders import materialize, scratch_tables
from skyledger.llm.batches import sanitize_text
from skyledger.operators.skew import join_salted, with_running_totals, aggregate_salted

# Block sizes: 4,096 turns per conversation block and 65,536 IDs per conversation ID block.
_TURN_BITS = 12
_ID_BITS = 16
_HASH_HALVES = ("a", "b")
_NODE_COLUMNS = [f"node_{half}" for half in _HASH_HALVES]
_PARENT_COLUMNS = [f"parent_{half}" for half in _HASH_HALVES]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. ``nodes`` has one row per distinct prefix, including the empty prefix (the root).

    ============== ==================================================================================
    node           An opaque key
    conv_id, depth The minimum ID of conversations with this prefix and its turn count; a unique pair
    parent_conv_id The parent's minimum conversation ID; null at the root
    n_convs        Number of conversations with this prefix
    n_children     Number of child nodes
    n_leaves       Number of leaves in the subtree, which includes the node itself
    saved_tokens   Words saved by prefix sharing: the subtree's sum of ``words * (n_convs - 1)``
    turn_hash      The hash of the last turn, for :func:`with_turn_texts`; null at the root
    ============== ==================================================================================

    ``ends`` lists the conversations that end at each ``node`` as sorted ``conv_ids``. Each list is split into rows of
    bounded size, ordered by ``block``.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_hash(half: str) -> Column:
    return xxhash64(lit(half), sanitize_text("role"), sanitize_text("text"))


def _key() -> Column:
    return struct(*_NODE_COLUMNS).alias("node")


def _explode_prefixes(hashed_turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per conversation prefix: its depth, node and parent keys, and last-turn and total word counts."""
    order_cols = ["turn", *(f"hash_{half}" for half in _HASH_HALVES)]
    block = coalesce(shiftright("turn", _TURN_BITS), lit(-(2**63)))
    with_totals = with_running_totals(
        hashed_turns,
        ["conv_id"],
        block,
        order_cols,
        {"depth": lit(1), "words_so_far": col("words")},
    )
    step_hashes = {
        node: xxhash64(f"hash_{half}", "depth")
        for node, half in zip(_NODE_COLUMNS, _HASH_HALVES)
    }
    with_keys = with_running_totals(
        with_totals,
        ["conv_id"],
        shiftright("depth", _TURN_BITS),
        ["depth"],
        {},
        step_hashes,
    )
    parent_keys = {
        parent: col(node).bitwiseXOR(step_hashes[node])
        for parent, node in zip(_PARENT_COLUMNS, _NODE_COLUMNS)
    }
    numeric_cols = ["depth", "words", "words_so_far", *_NODE_COLUMNS, *_PARENT_COLUMNS]
    roots = conv_ids.withColumns(dict.fromkeys(numeric_cols, lit(0)))
    prefixes = with_keys.withColumns(parent_keys).select(
        "conv_id", *numeric_cols, col("hash_a").alias("turn_hash")
    )
    return prefixes.unionByName(roots, allowMissingColumns=True)


def _group_identical_conversations(prefixes: DataFrame) -> DataFrame:
    """Group identical conversations, with one row per block of conversation IDs."""
    terminal_key = (max_by(node, "depth").alias(node) for node in _NODE_COLUMNS)
    conversations = prefixes.groupBy("conv_id").agg(
        *terminal_key, F.max("depth").alias("length"), F.sum("words").alias("all_words")
    )
    groups = conversations.groupBy(
        *_NODE_COLUMNS,
        "length",
        "all_words",
        shiftright("conv_id", _ID_BITS).alias("block"),
    )
    return groups.agg(sort_array(collect_list("conv_id")).alias("conv_ids"))


def _join_sequence_prefixes(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Join sequences to their prefixes. The join key includes the block to split up long sequences."""
    blocks = explode(sequence(lit(0), shiftright("length", _TURN_BITS)))
    sequence_blocks = sequences.drop(*_NODE_COLUMNS).withColumn("block", blocks)
    return prefixes.withColumn("block", shiftright("depth", _TURN_BITS)).join(
        sequence_blocks, ["conv_id", "block"]
    )


def _get_sequence_tails(node_owners: DataFrame) -> DataFrame:
    """Summarize each sequence's tail: the contiguous suffix of nodes for which it has the minimum ``conv_id``."""
    fork_key = (
        min_by(parent, "depth").alias(node)
        for parent, node in zip(_PARENT_COLUMNS, _NODE_COLUMNS)
    )
    tails = node_owners.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"),
        F.sum("words").alias("owned_words"),
        *fork_key,
    )
    forks = aggregate_salted(tails, _NODE_COLUMNS, ["conv_id"]).join(
        node_owners.select(*_NODE_COLUMNS, col("conv_id").alias("fork")), _NODE_COLUMNS
    )
    return join_salted(tails, forks, _NODE_COLUMNS, ["conv_id"]).drop(*_NODE_COLUMNS)


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefixes into nodes. Each node is in exactly one tail, so subtree sums are sums over sequences."""
    depth = col("depth")
    tail_start = col("owns_from")
    suffix_words = col("all_words") - col("words_so_far") + col("words")
    stored_words = least(suffix_words, coalesce("owned_words", lit(0)))
    parent_conv_id = when(tail_start < depth, col("conv_id")).when(
        (tail_start == depth) & (depth > 0), col("fork")
    )
    nodes = prefixes.groupBy(*_NODE_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min(parent_conv_id).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        count_if((depth + 1).between(tail_start, col("length"))).alias("n_children"),
        count("is_leaf").alias("n_leaves"),
        F.sum(col("weight") * suffix_words - stored_words).alias("saved_tokens"),
        F.min("turn_hash").alias("turn_hash"),
    )
    return nodes.select(_key(), *nodes.columns[len(_NODE_COLUMNS) :])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. Turns are ordered
    by ``turn``, nulls first, with ties broken by hash. Duplicate rows count as separate turns. A null role or text is
    treated as empty, and words are split on ASCII whitespace. Rows with a null ``conv_id`` and all other columns are
    ignored. With no conversations, the trie has no nodes, not even a root.
    """
    conv_id = col("conv_id").cast("long")
    hashes = (_turn_hash(half).alias(f"hash_{half}") for half in _HASH_HALVES)
    word_count = (
        regexp_count(sanitize_text("text"), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("words")
    )
    with scratch_tables(turns.sparkSession) as write_scratch:
        hashed_turns = write_scratch(
            turns.select(conv_id, col("turn").cast("long"), *hashes, word_count).dropna(
                subset="conv_id"
            )
        )
        conv_ids = hashed_turns.select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
        prefixes = write_scratch(_explode_prefixes(hashed_turns, conv_ids.distinct()))

        ends = materialize(_group_identical_conversations(prefixes))
        sequence_aggs = F.min(col("conv_ids")[0]).alias("conv_id"), F.sum(
            size("conv_ids")
        ).alias("weight")
        sequences = write_scratch(
            ends.groupBy(*_NODE_COLUMNS, "length", "all_words").agg(*sequence_aggs)
        )

        node_groups = _join_sequence_prefixes(
            prefixes, sequences.select("conv_id", "length")
        ).groupBy(*_NODE_COLUMNS, *_PARENT_COLUMNS, "depth", "words")
        node_owners = write_scratch(node_groups.agg(F.min("conv_id").alias("conv_id")))
        proper_prefixes = (
            node_owners.filter(col("depth") > 0)
            .select(*_PARENT_COLUMNS)
            .distinct()
            .toDF(*_NODE_COLUMNS)
        )
        leaves = sequences.join(proper_prefixes, _NODE_COLUMNS, "left_anti").select(
            "conv_id", lit(True).alias("is_leaf")
        )

        enriched_sequences = sequences.join(leaves, "conv_id", "left").join(
            _get_sequence_tails(node_owners), "conv_id", "left"
        )
        nodes = materialize(
            _aggregate_nodes(_join_sequence_prefixes(prefixes, enriched_sequences))
        )
    return PrefixTrie(nodes, ends.select(_key(), "block", "conv_ids"))


def with_turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null at the root), so shared turns are stored once."""
    texts = turns.select(
        "conv_id",
        _turn_hash("a").alias("turn_hash"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    return nodes.join(
        texts.dropDuplicates(["conv_id", "turn_hash"]), ["conv_id", "turn_hash"], "left"
    )


def drop_prefix_duplicates(turns: DataFrame, trie: PrefixTrie) -> DataFrame:
    """Keep the conversation with the minimum ``conv_id`` at each leaf of the ``trie`` built from ``turns``.

    Drops exact duplicates and conversations that are a prefix of another, while preserving every distinct prefix.
    Retained conversations keep all rows, including duplicates, and all columns. Rows with a null ``conv_id`` are dropped.
    """
    leaves = trie.nodes.filter(col("n_children") == 0).select("conv_id")
    # Use positional aliases to support arbitrary input column names.
    aliases = [f"c{index}" for index in range(len(turns.columns))]
    aliased_turns = turns.select("*", col("conv_id").cast("long"), "turn").toDF(
        *aliases, "conv_id", "turn"
    )
    retained_keys = aggregate_salted(aliased_turns, ["conv_id"], ["turn"]).join(
        leaves, "conv_id"
    )
    return (
        join_salted(aliased_turns, retained_keys, ["conv_id"], ["turn"])
        .select(*aliases)
        .toDF(*turns.columns)
    )


def _hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's ID list. Hashing is sequential, so the blocks are streamed in order."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[tuple]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node, blocks in groupby(rows, key=lambda row: row[:2]):
                hasher = hashlib.sha256(next(blocks)[2].encode())
                for *_, joined_ids in blocks:
                    hasher.update(f",{joined_ids}".encode())
                yield *node, hasher.hexdigest()

        digests = iter_digests()
        while chunk := list(islice(digests, 10_000)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)],
                ["node_a", "node_b", "ends_sha256"],
            )

    sorted_blocks = ends.repartition("node").sortWithinPartitions("node", "block")
    serialized_ids = sorted_blocks.select(
        "node.*", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    hashed = serialized_ids.mapInArrow(
        hash_partition, "node_a long, node_b long, ends_sha256 string"
    )
    return hashed.select(struct("node_a", "node_b").alias("node"), "ends_sha256")


def build_node_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and ``ends_sha256``, a digest of the comma-joined IDs (possibly none) ending there."""
    nodes = trie.nodes.join(_hash_terminal_ids(trie.ends), "node", "left").drop(
        "node", "turn_hash"
    )
    return nodes.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])

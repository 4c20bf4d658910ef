"""Compare the prefix trie with a dictionary-based reference. All chat turns are synthetic test data."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import prefix_trie
from skyledger.llm.prefix_trie import (
    build_trie,
    drop_prefix_duplicates,
    build_node_report,
    with_turn_texts,
)
from tests.llm.corpus import split_words

NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def table(spark, rows, conflicting_columns=()):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)
    return turns_df.withColumns({name: lit(name) for name in conflicting_columns})


def reference_trie_rows(conversations: dict[int, list[tuple]]) -> set[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        normalized = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(normalized) + 1):
            ids_by_prefix[normalized[:depth]].append(conv_id)
    children = {
        node: [prefix for prefix in ids_by_prefix if prefix and prefix[:-1] == node]
        for node in ids_by_prefix
    }

    def build_row(node: tuple) -> tuple:
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        counts = (
            len(ids_by_prefix[node]),
            len(children[node]),
            sum(not children[prefix] for prefix in subtree),
            saved_tokens,
        )
        terminal_ids = tuple(
            member_id
            for member_id in ids_by_prefix[node]
            if len(conversations[member_id]) == len(node)
        )
        parent_conv_id, last_turn = (
            (ids_by_prefix[node[:-1]][0], node[-1]) if node else (None, (None, None))
        )
        return (
            ids_by_prefix[node][0],
            len(node),
            parent_conv_id,
            *counts,
            *last_turn,
            terminal_ids,
        )

    return set(map(build_row, ids_by_prefix))


def build_trie_rows(turns_df, conv_ids_df=None) -> set[tuple]:
    trie = build_trie(turns_df, conv_ids_df)
    terminal_ids = defaultdict(tuple)
    for node, _, conv_ids in sorted(trie.ends.collect()):
        terminal_ids[node] += tuple(conv_ids)
    nodes = (
        with_turn_texts(trie.nodes, turns_df)
        .select("node", *NODE_COLUMNS, "role", "text")
        .collect()
    )
    assert len(nodes) == len({row.node for row in nodes})
    return {(*row[1:], terminal_ids[row.node]) for row in nodes}


def test_nodes_match_reference_trie_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_TURN_BITS", 1)
    monkeypatch.setattr(prefix_trie, "_ID_BITS", 5)
    rng = random.Random(6)
    turns = [
        ("user", "hi there"),
        ("user", "a\x0bb \x1c"),
        ("use", "rhi there"),
        (None, ""),
        ("", None),
        ("bot", "é"),
    ]
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(0, 6))
        for conv_id in rng.sample(range(-200, 200), 150)
    }
    conversations |= dict.fromkeys(range(300, 380), [turns[0], turns[5], turns[0]])
    conversations |= {
        500: [("user", "word " * 50_000)] * 2,
        501: [("user", "word " * 50_000)],
    }
    turn_numbers = [None, -9, 0, 1, 2, 10**12]
    rows = [
        (conv_id, number, *turn)
        for conv_id, conv in conversations.items()
        for number, turn in zip(turn_numbers, conv)
    ]
    rows = [*rng.sample(rows, len(rows)), (None, 0, "user", "nobody's")]
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, 300, None]], "conv_id long"
    )
    turns_df = table(spark, rows, ["depth", "words", "_block", "node_a", "hash_a"])
    assert build_trie_rows(turns_df, conv_ids_df) == reference_trie_rows(conversations)


def test_counts_for_tied_and_duplicate_turns_are_independent_of_row_order(spark):
    tied_turns = [(0, "user", "one"), (0, "user", "two words"), (0, "user", "one")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in tied_turns[1:] + tied_turns[:1]
    ]
    nodes = sorted(
        build_trie(table(spark, rows))
        .nodes.select("depth", "n_convs", "saved_tokens")
        .collect()
    )
    assert [node[:2] for node in nodes] == [(0, 2), (1, 2), (2, 2), (3, 2)] and nodes[
        0
    ].saved_tokens == 4


@pytest.mark.parametrize("turnless", [[], [4, 2]])
def test_empty_input_produces_at_most_a_root_node(spark, turnless):
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in turnless], "conv_id long"
    )
    assert build_trie_rows(table(spark, []), conv_ids_df) == reference_trie_rows(
        dict.fromkeys(turnless, [])
    )


def test_drops_and_reports_exact_and_prefix_duplicates(spark):
    conversations = {
        70_000: "ab",
        9: "ab",
        10: "ab",
        2: "a",
        3: "ac",
        4: [None],
        5: ["", "d"],
        None: "z",
    }
    rows = [
        (conv_id, i, "user", text)
        for conv_id, texts in conversations.items()
        for i, text in enumerate(texts)
    ]
    rows += [(6, None, None, "twice")] * 2
    turns_df = table(spark, rows, ["c0", "_salt", "n_children"])
    trie = build_trie(turns_df)
    deduplicated_df = drop_prefix_duplicates(turns_df, trie)
    assert (
        deduplicated_df.columns == turns_df.columns
        and drop_prefix_duplicates(turns_df.limit(0), trie).isEmpty()
    )
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        row for row in rows if row[0] in (9, 3, 5, 6)
    )
    digests = {
        (row.conv_id, row.depth): row.ends_sha256
        for row in build_node_report(trie).collect()
    }
    assert (digests[9, 2], digests[2, 0]) == (
        sha256(b"9,10,70000").hexdigest(),
        sha256().hexdigest(),
    )

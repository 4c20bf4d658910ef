import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    find_best_fit_combination,
    plan_minimum_slack_packing,
    pack_pieces,
)
from tests.feed import fail_first_attempt
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_best_fit_combination_minimizes_slack(lengths, capacity):
    histogram = Counter(lengths)
    selected = find_best_fit_combination(histogram, sorted(histogram), capacity)
    subset_sums = (
        sum(subset)
        for count in range(len(lengths) + 1)
        for subset in combinations(lengths, count)
    )
    assert selected <= histogram and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_plan_covers_all_pieces_and_has_bounded_size(histogram):
    plan = plan_minimum_slack_packing(histogram, 50)
    used = Counter()
    for combination, n_sequences in plan:
        assert n_sequences > 0 and sum(combination.elements()) <= 50
        used.update(
            {length: count * n_sequences for length, count in combination.items()}
        )
    assert used == histogram and len(plan) <= 3 * 50


def test_plan_uses_fewer_sequences_when_best_fit_is_suboptimal():
    assert (
        sum(
            n_sequences
            for _, n_sequences in plan_minimum_slack_packing({3: 2, 2: 4}, 7)
        )
        == 2
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_match_tokenizer_output(spark, tokenizer_dir, name, by_word):
    rng = random.Random(3)
    capacity = 64
    path = f"{tokenizer_dir}/{name}"
    texts = [
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(200)),
        generate_text(rng, 5000),
        "a " * 63,
        "a " * 64,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate([*texts, "it's <|endoftext|> ́ 12 " + "z" * 3000]),
        (0, texts[0]),
        (None, "no id"),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            expected[
                doc_id,
                piece,
                start,
                len(piece_tokens),
                np.array(piece_tokens, "<u4").tobytes(),
            ] += 1

    pieces_df = tokenize_and_split(
        documents(spark, rows, ["length", "piece", "ids"]),
        path,
        capacity,
        end_id=1,
        by_word=by_word,
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "'old' AS offset"), capacity)
    result = packed_df.collect()
    assert (
        Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in result)
        == expected
    )
    sequences = defaultdict(bytes)
    for row in sorted(result, key=lambda row: row.offset):
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert len(sequences) <= 1.01 * sum(row.length for row in result) / capacity + 1
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_tolerates_task_retries_without_shuffling_pieces(spark, capsys):
    length_expr = "IF(id % 3 = 0, 5, 1 + id % 16) AS length"
    pieces_df = spark.range(0, 60_000, numPartitions=5).selectExpr(
        "BINARY(STRING(id)) AS ids", "id AS _rank", length_expr
    )
    packed_df = pack_pieces(fail_first_attempt(pieces_df), 16)
    sequence_lengths = Counter()
    rows = packed_df.toArrow().sort_by("offset").to_pylist()
    for row in rows:
        assert (
            row["offset"] == sequence_lengths[row["sequence_id"]]
            and int(row["ids"]) == row["_rank"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sorted(row["_rank"] for row in rows) == list(range(60_000))
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 16
    )
    packed_df.explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any("c0#" in columns for columns in exchange_inputs)


def test_empty_input(spark, tokenizer_dir):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), f"{tokenizer_dir}/word_bpe_49k.json", 8, 1
            ),
            8,
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )

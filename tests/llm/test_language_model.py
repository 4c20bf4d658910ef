import math
import random
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.llm.language_model import read_pieces, score_documents
from skyledger.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"aa",
    b"ab",
    b"aba",
    b" ab",
    b"bab",
    "é".encode(),
    b"aaaab",
]
WEIGHTS = np.random.default_rng(12).uniform(0.01, 0.5, len(PIECES))


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in enumerate_segmentations(data[len(piece) :])
        ]
        if data
        else [[]]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aabé", min_size=1, max_size=7), min_size=1, max_size=4),
    st.sampled_from([1, 3, 8, 1000]),
)
def test_lattice_matches_sum_over_all_segmentations(words, window):
    likelihoods, expected = [], np.zeros(len(PIECES))
    for frequency, word in enumerate(words, 1):
        paths = [
            (path, WEIGHTS[path].prod())
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected, path, frequency * weight / likelihoods[-1])
    lattice = Lattice(pa.array(words), PieceTrie(PIECES), np.log(WEIGHTS), window)
    assert lattice.log_likelihoods() == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.arange(1, len(words) + 1)) == pytest.approx(
        expected
    )


def test_long_word_memory_is_bounded_by_window_size():
    word, trie = "abaé" * 100_000, PieceTrie(PIECES)
    single_window = Lattice(
        pa.array([word]), trie, np.log(WEIGHTS), window=10**6
    ).log_likelihoods()
    tracemalloc.start()
    multi_window = Lattice(
        pa.array([word]), trie, np.log(WEIGHTS), window=4096
    ).log_likelihoods()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert multi_window == pytest.approx(single_window)
    assert peak < 2 * 2**20


def test_training_and_scoring_memory_is_bounded_without_split_points():
    words = pa.array(["ab", "a" * 30_000 + "bé", "b"])
    trie = PieceTrie(PIECES)
    frequencies = np.array([1, 3, 2])
    single_window, multi_window = (
        Lattice(words, trie, np.log(WEIGHTS), window) for window in (10**6, 512)
    )
    tracemalloc.start()
    likelihoods = multi_window.log_likelihoods()
    counts = multi_window.expected_counts(frequencies)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert likelihoods == pytest.approx(single_window.log_likelihoods())
    assert counts == pytest.approx(single_window.expected_counts(frequencies))
    assert peak < 2**19


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(13)
    texts = [
        *(generate_text(rng, rng.randint(1, 150)) for _ in range(150)),
        generate_text(rng, 20_000),
        "a" * 5_000,
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate(texts), (1, texts[1]), (None, "no id")]


def collect_scores(spark, rows, vocabulary, **options) -> list:
    docs = documents(spark, rows, ["score", "training", "word", "row"])
    result = score_documents(
        docs, vocabulary, col("doc_id") % 5 != 0, **options
    ).collect()
    return sorted(result, key=lambda row: row.doc_id or 0)


def test_counts_and_base_scores_match_reference_and_training_improves_scores(
    spark, rows, vocabulary
):
    tokens = {doc_id: [*split_words(text), None] for doc_id, text in rows}
    counts = Counter(
        token for doc_id, _ in rows if doc_id and doc_id % 5 for token in tokens[doc_id]
    )
    result = collect_scores(spark, rows, vocabulary, lookup_slots=300)
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            np.log10(
                (np.array(frequencies) + 1) / (counts.total() + len(counts) + 1)
            ).sum()
        )
        assert -math.inf < row.score < 0

    default_lookup_result = collect_scores(spark, rows, vocabulary)
    assert sorted(row.score for row in default_lookup_result) == pytest.approx(
        sorted(row.score for row in result)
    )
    untrained = collect_scores(spark, rows, vocabulary, iterations=0)
    trained_score, untrained_score = (
        sum(row.score for row in scored if not row.training and (row.doc_id or 0) < 150)
        for scored in (result, untrained)
    )
    assert trained_score > 0.6 * untrained_score


def test_untrained_score_matches_forward_sum_over_full_text(spark, vocabulary):
    pieces, prior = read_pieces(Path(vocabulary).read_bytes())
    piece_probs = dict(zip(pieces, prior * 1000 / 1001))

    @cache
    def likelihood(data: bytes) -> float:
        return (
            sum(
                piece_probs.get(data[:end], 0) * likelihood(data[end:])
                for end in range(1, len(data) + 1)
            )
            if data
            else 1
        )

    (row,) = collect_scores(spark, [(0, "The  rain\nin Köln 🙂")], vocabulary)
    assert row.score == pytest.approx(
        math.log10(likelihood(" the rain in köln 🙂".encode()) / 1001)
    )
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert collect_scores(spark, [], vocabulary) == []


def test_trained_score_matches_reference_expectation_maximization(spark, vocabulary):
    pieces, prior = read_pieces(Path(vocabulary).read_bytes())
    rows = [
        (1, "the rain in Köln"),
        (2, "the thin rain ======"),
        (3, None),
        (5, "a thing in Spain"),
    ]
    piece_ids = {piece: i for i, piece in enumerate(pieces)}

    def enumerate_paths(data: bytes) -> list[list[int]]:
        ends = [end for end in range(1, len(data) + 1) if data[:end] in piece_ids]
        return (
            [
                [piece_ids[data[:end]], *rest]
                for end in ends
                for rest in enumerate_paths(data[end:])
            ]
            if data
            else [[]]
        )

    segmentations = [
        [enumerate_paths(f" {word}".encode()) for word in split_words(text)]
        for _, text in rows
    ]
    weights = prior
    for _ in range(2):
        counts = np.zeros(len(pieces))
        for paths in (paths for doc in segmentations[:3] for paths in doc):
            path_probs = np.array([weights[path].prod() for path in paths])
            for path, posterior in zip(paths, path_probs / path_probs.sum()):
                np.add.at(counts, path, posterior)
        weights = (counts + 1000 * prior) / (counts.sum() + 1000)
    eos_prob = 4 / (counts.sum() + 1000 + 4)
    word_probs = (
        [
            sum((weights[path] * (1 - eos_prob)).prod() for path in paths)
            for paths in doc
        ]
        for doc in segmentations
    )
    expected = [np.log10([*probs, eos_prob]).sum() for probs in word_probs]
    assert [
        row.score for row in collect_scores(spark, rows, vocabulary)
    ] == pytest.approx(expected)

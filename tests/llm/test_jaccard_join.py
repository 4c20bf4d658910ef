import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.batches import lengths_to_offsets
from skyledger.llm.count_tree import merge_linked_labels
from skyledger.llm.jaccard_join import drop_near_duplicates, link_documents
from skyledger.llm.shingles import PigeonholeSignatures, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    find_connected_components,
    generate_text,
    split_words,
)


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> Counter:
    word_lists = [split_words(text) for _, text in rows]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        - {()}
        for words in word_lists
    ]
    docs_with_ids = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, sets)
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(docs_with_ids, 2)
        if meets_jaccard_threshold(left, right, percent)
    ]
    component_ids = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for (doc_id, _), shingles in zip(rows, sets)
    )


def flat(sets: list) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(
        [np.sort(np.array(list(hashes), np.uint64)) for hashes in sets]
    ), lengths_to_offsets(list(map(len, sets)))


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 600),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_retain_shared_signature(n_shared, percent, split, seed):
    scheme = PigeonholeSignatures(percent)
    n_unshared = (100 - percent) * n_shared // percent
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_unshared, np.uint64
    )
    sets = [
        elements[: n_shared + int(split * n_unshared)],
        np.r_[elements[:n_shared], elements[n_shared + int(split * n_unshared) :]],
    ]
    assert pairs_retain_shared_signature(scheme, sets) == [True]


def pairs_retain_shared_signature(
    scheme: PigeonholeSignatures, sets: list
) -> list[bool]:
    """Check whether each successive pair of sets shares more signatures in some class than either may drop from it."""
    signatures, offsets, drop_limits = scheme.sign(*flat(sets))
    per_set = np.split(signatures, offsets[1:-1])
    shared = (
        np.bincount(np.intersect1d(left, right) & 1, minlength=2)
        for left, right in zip(per_set[::2], per_set[1::2])
    )
    return [
        (counts > limits).any()
        for counts, limits in zip(
            shared, np.maximum(drop_limits[:, ::2], drop_limits[:, 1::2]).T
        )
    ]


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_similar_sets_with_many_empty_groups_retain_shared_signature(percent):
    rng, sets = np.random.default_rng(percent), []
    for n_shared in rng.integers(1, 70, 5000):
        n_unshared = (100 - percent) * n_shared // percent
        # Small hash values skew the elements toward the first groups.
        elements = rng.integers(
            0, 2 ** int(rng.integers(60, 65)), n_shared + n_unshared, np.uint64
        )
        split = rng.integers(n_unshared + 1)
        sets += [elements[: n_shared + split], elements[split:]]
    assert all(pairs_retain_shared_signature(PigeonholeSignatures(percent), sets))


def test_disjoint_texts_share_no_signatures():
    rng = random.Random(18)
    texts = [
        " ".join(f"{doc_id}-{i}" for i in range(rng.randint(8, 100)))
        for doc_id in range(30_000)
    ]
    signatures, offsets, _ = PigeonholeSignatures(80).sign(
        *shingle_sets(pa.array(texts), 5)
    )
    assert len(np.unique(signatures)) == len(signatures) and np.diff(offsets).min() > 0


@pytest.mark.parametrize("split", [None, 150])
def test_count_tree_components_match_all_pairs_comparison(split):
    rng = random.Random(14)
    sets = []
    for _ in range(40):
        base = [rng.getrandbits(64) for _ in range(rng.randint(1, 200))]
        sets += [
            {e if rng.random() > 0.05 else rng.getrandbits(64) for e in base}
            for _ in range(10)
        ]
    rng.shuffle(sets)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if split is None or a < split <= b
    ]
    expected = find_connected_components(
        range(len(sets)),
        (
            pair
            for pair in pairs
            if meets_jaccard_threshold(sets[pair[0]], sets[pair[1]], 85)
        ),
    )
    assert merge_linked_labels(
        *flat(sets), np.arange(len(sets)), 85, split
    ).tolist() == list(expected.values())


def make_corpus() -> list[tuple]:
    rng = random.Random(15)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 60)
    revisions = [generate_text(rng, 120)]
    for _ in range(25):
        revisions.append(mutate_text(rng, revisions[-1], rng.choice([1, 1, 1, 3])))
    texts = [
        *(generate_text(rng, rng.randint(1, 150)) for _ in range(60)),
        *(mutate_text(rng, original, rng.randint(0, 6)) for _ in range(90)),
        *(
            f"{generate_text(rng, rng.randint(1, 30))}\n{boilerplate}"
            for _ in range(50)
        ),
        *revisions,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords ",
        "TWO WORDS MORE",
        "É",
        "é",
    ]
    long_text = generate_text(rng, 30_000)
    texts += [long_text, mutate_text(rng, long_text, 50)]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (-5, texts[0]), (7, original), (None, original)]


@pytest.mark.parametrize(
    ("width", "percent", "cell_weight"),
    [(3, 90, 2_000_000), (3, 90, 4_000), (5, 80, 9_000)],
)
def test_components_match_brute_force(spark, width, percent, cell_weight):
    rows = make_corpus()
    result = link_documents(
        documents(spark, rows, ["n_shingles", "hood", "label", "size"]),
        width,
        percent,
        cell_weight,
    )
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(
        rows, width, percent
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text(random.Random(16), 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, "other"),
        (5, None),
        (6, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, ["count", "component_id"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "count", "component_id"]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(rows[2:])


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_jaccard_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[1:9]))]
    result = link_documents(documents(spark, rows), words=1, percent=90)
    assert sorted(map(tuple, result.collect())) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]

import math
import random
from collections import Counter, defaultdict

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from skyledger.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
    lexicon_signatures,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, generate_text


def make_corpus() -> list[tuple]:
    rng = random.Random(7)
    texts = [generate_text(rng, 300) for _ in range(120)]
    noisy = [
        f"{' '.join(reversed(text.upper().split()))} ka ka! unique{i}"
        for i, text in enumerate(texts[:10])
    ]
    near_duplicates = [mutate_text(rng, text, 3) for text in texts[:10]]
    return [
        *enumerate(
            [
                *texts,
                *noisy,
                *near_duplicates,
                generate_text(rng, 40_000),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (None, "same"),
    ]


def reference_signatures(terms: set[str], base: int) -> dict[int, int]:
    """Return the signature for each subset ID. Spark hashes an array by seeding each element's hash with the previous one."""

    def to_int64(value: int) -> int:
        return (value + 2**63) % 2**64 - 2**63

    widths = [width for width in (32, 16, 8, 4, 2, 1, 1) for _ in range(16)]
    subset_by_bucket = [
        subset for subset, width in enumerate(widths, 1) for _ in range(width)
    ]
    digests = defaultdict(lambda: 42, {base: 42})
    for term_hash in sorted(
        to_int64(xxhash.xxh64_intdigest(term.encode(), 42)) for term in terms
    ):
        for subset_id in (base, base + subset_by_bucket[(term_hash >> 54) + 512]):
            digests[subset_id] = xxhash.xxh64_intdigest(
                term_hash.to_bytes(8, "little", signed=True), digests[subset_id]
            )
    return {
        subset_id: to_int64(subset_id << 56 | digest >> 8)
        for subset_id, digest in digests.items()
    }


def test_signatures_and_similarity_match_reference(spark):
    rows = make_corpus()
    term_sets = [
        frozenset(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()))
        for _, text in rows
    ]
    terms_by_text = {
        text or "": terms for (_, text), terms in zip(rows, term_sets, strict=True)
    }
    doc_freq = Counter(term for terms in terms_by_text.values() for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_freq.items()
        if n > 1
        and math.log(10) <= math.log(len(terms_by_text) / n) <= math.log(10_000)
    }
    docs = documents(spark, rows, ["fingerprint"])
    lexicon = build_lexicon(docs)
    assert lexicon.terms.count() == len(lexicon_terms)

    result = with_fingerprints(docs, lexicon).collect()
    expected = [
        reference_signatures(terms & lexicon_terms, 0)
        | reference_signatures(terms, 128)
        for terms in term_sets
    ]
    assert [row.fingerprint for row in result] == [
        list(signatures.values()) for signatures in expected
    ]

    pairs = [
        (expected[i], expected[i - lag])
        for i in range(len(expected))
        for lag in (1, 120, 130)
    ]
    pairs_df = spark.createDataFrame(
        [[list(signatures.values()) for signatures in pair] for pair in pairs],
        ["one", "other"],
    )
    expected_scores = [
        len({subset_id % 128 for subset_id, _ in left.items() & right.items()})
        / len({subset_id % 128 for subset_id in left | right})
        for left, right in pairs
    ]
    assert [
        score
        for (score,) in pairs_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
    ] == expected_scores

    joined = with_fingerprints(docs, build_lexicon(docs, max_shipped=0)).collect()
    assert {row.doc_id: row.fingerprint for row in joined} == {
        row.doc_id: row.fingerprint for row in result
    }


def test_similarity_separates_near_duplicates_from_unrelated_texts(spark):
    docs = documents(spark, make_corpus())
    fingerprints = {
        row.doc_id: row.fingerprint
        for row in with_fingerprints(docs, build_lexicon(docs)).collect()
    }
    pairs = [
        (fingerprints[i], fingerprints[i], fingerprints[130 + i], fingerprints[i + 1])
        for i in range(10)
    ]
    pairs_df = spark.createDataFrame(
        pairs, "own array<long>, same array<long>, near array<long>, other array<long>"
    )
    for identical_score, near_score, unrelated_score in pairs_df.select(
        *(
            fingerprint_similarity(col("own"), col(name))
            for name in pairs_df.columns[1:]
        )
    ).collect():
        assert identical_score == 1 and near_score > 0.8 and unrelated_score < 0.15


def test_out_of_lexicon_word_preserves_lexicon_signatures_and_changes_one_subset(spark):
    rows = make_corpus()
    noisy_rows = [
        (1000 + doc_id, f"{text} stray{doc_id}") for doc_id, text in rows[:120]
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, [*rows[:121], *noisy_rows]),
        build_lexicon(documents(spark, rows)),
    )
    rows_by_id = {
        row.doc_id: row
        for row in fingerprints_df.withColumn(
            "band", lexicon_signatures(col("fingerprint"))
        ).collect()
    }
    assert rows_by_id[0].band == rows_by_id[120].band
    for original, noisy in (
        (rows_by_id[doc_id], rows_by_id[1000 + doc_id]) for doc_id in range(120)
    ):
        assert len(original.band) > 10 and original.band == noisy.band
        assert len(set(original.fingerprint) - set(noisy.fingerprint)) <= 2
        assert len(set(noisy.fingerprint) - set(original.fingerprint)) == 2


def test_duplicates_do_not_change_lexicon(spark):
    rows = make_corpus()
    rows_with_duplicates = [
        *rows,
        *((1000 + i, rows[0][1]) for i in range(len(rows) // 2)),
    ]
    expected, actual = (
        set(build_lexicon(documents(spark, corpus)).terms.collect())
        for corpus in (rows, rows_with_duplicates)
    )
    assert expected == actual


@pytest.mark.parametrize("max_shipped", [100_000, 0])
@pytest.mark.parametrize(
    "group", ["copies", "near copies", "copies in words of their own"]
)
def test_near_duplicates_stay_similar_when_cluster_is_a_third_of_corpus(
    spark, group, max_shipped
):
    # All texts and their typos are synthetic test data.
    rng = random.Random(3)
    unrelated_texts = [generate_text(rng, 300) for _ in range(200)]
    text = (
        " ".join(f"own{i}" for i in range(300))
        if "own" in group
        else generate_text(rng, 300)
    )
    cluster_texts = [
        mutate_text(rng, text, 1) if group == "near copies" else text
        for _ in range(100)
    ]
    docs = documents(spark, enumerate([*cluster_texts, *unrelated_texts]))
    extended_texts = [
        f"{text} {' '.join(other.split()[:30])}" for other in unrelated_texts[:10]
    ]
    comparison_docs = documents(
        spark, enumerate([cluster_texts[0], *extended_texts, *unrelated_texts[:10]])
    )

    fingerprints_df = with_fingerprints(
        comparison_docs, build_lexicon(docs, max_shipped=max_shipped)
    )
    baseline, *candidates = (
        row.fingerprint for row in sorted(fingerprints_df.collect())
    )
    pairs_df = spark.createDataFrame(
        [(baseline, candidate) for candidate in candidates],
        "own array<long>, other array<long>",
    )
    scores = [
        score
        for (score,) in pairs_df.select(
            fingerprint_similarity(col("own"), col("other"))
        ).collect()
    ]
    assert min(scores[:10]) > 0.6 and max(scores[10:]) < 0.15


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    docs = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    result = with_fingerprints(docs, build_lexicon(docs))
    assert result.collect() == []
    assert not regex.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )

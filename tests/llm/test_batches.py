import random

import numpy as np
import pyarrow as pa

from skyledger.llm import batches
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def test_slice_batches_preserves_rows_and_isolates_oversized_text():
    texts = ["abc", "", "de", "x" * 50, "fgh", "ij", "k"]
    slices = batches.slice_batches([pa.record_batch({"text": texts})], "text", limit=5)
    assert [batch.column("text").to_pylist() for batch in slices] == [
        texts[:3],
        texts[3:4],
        texts[4:6],
        texts[6:],
    ]


def test_token_cache_returns_all_ids_when_capacity_is_exceeded():
    def to_token_ids(word: str) -> list[int]:
        return [ord(character) for character in word[1:]]

    encoded_words = []

    def encode(words: list[str]) -> list[bytes]:
        encoded_words.extend(words)
        return [np.array(to_token_ids(word), np.int32).tobytes() for word in words]

    rng = random.Random(18)
    cache = batches.TokenCache(encode, capacity_bytes=3000)
    for _ in range(30):
        texts = [f"always {generate_text(rng, 40).lower()}", "", "x"]
        ids, offsets = cache.ids(batches.split_words(pa.array(texts)))
        expected = [
            [token_id for word in split_words(text) for token_id in to_token_ids(word)]
            for text in texts
        ]
        assert batches.to_list_array(ids, offsets).to_pylist() == expected
    assert encoded_words.count("always") == 1 and len(encoded_words) > len(
        set(encoded_words)
    )


def test_with_computed_columns_preserves_extra_columns_and_replaces_invalid_utf8(spark):
    docs = documents(
        spark, enumerate(EDGE_CASE_TEXTS), ["_source", "c0", "a.b", "SIZE"]
    )
    docs = docs.union(docs.limit(1).selectExpr("99L", "string(X'61FF')", *["''"] * 4))
    result = batches.with_computed_columns(
        docs,
        batches.sanitize_text(),
        lambda texts: [texts],
        "size string",
        without=["text"],
    )
    assert result.columns == ["doc_id", "_source", "c0", "a.b", "size"]
    assert [row.size for row in result.collect()] == [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a\N{REPLACEMENT CHARACTER}",
    ]

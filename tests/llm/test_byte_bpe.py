import random
import re
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    spelled_out_pattern,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *"ae's t\n\t\r1.!=é漢🙂\x1c\x85\xa0   　\u0080",
    "'ll",
    "  ",
    "the",
    "ing",
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codecs(tokenizer_dir, request):
    path = f"{tokenizer_dir}/{request.param}"
    vocabulary = Vocabulary(Path(path).read_bytes())
    return (
        path,
        vocabulary,
        tiktoken.Encoding(
            "test",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        ),
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    _, vocabulary, reference = codecs
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_split_pattern_matches_tiktoken_for_every_code_point():
    # With these synthetic ranks, a character's last byte merges with the suffix if and only if they share a match.
    suffixes = [b"a", b"1", b"!"]
    tokens = [
        bytes([byte]) + suffix for suffix in (b"", *suffixes) for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    splitter = re.compile(spelled_out_pattern())
    for suffix in map(bytes.decode, suffixes):
        pairs = [character + suffix for character in characters]
        merged = [reference.encode_ordinary(pair)[-1] > 255 for pair in pairs]
        assert [
            pair
            for pair, is_merged in zip(pairs, merged)
            if (splitter.match(pair).end() == 2) != is_merged
        ] == []


def test_encoding_matches_tiktoken_for_recently_assigned_code_points(codecs):
    _, vocabulary, reference = codecs
    code_points = [
        *range(0x500, 0x600),
        *range(0xA700, 0xA800),
        *range(0x10000, 0x40000, 97),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(parts=st.lists(st.text("aaanteh", max_size=30), min_size=3, max_size=3))
def test_join_is_associative_and_matches_full_text_encoding(codecs, parts):
    _, vocabulary, reference = codecs
    a, b, c = (vocabulary.reduce(part.encode()) for part in parts)
    expected = tuple(reference.encode_ordinary("".join(parts)))
    assert vocabulary.join(vocabulary.join(a, b), c) == vocabulary.join(
        a, vocabulary.join(b, c)
    )
    assert len(expected) == 1 or vocabulary.join(a, vocabulary.join(b, c)) == expected


def test_documents_round_trip(spark, codecs):
    path, _, reference = codecs
    long_texts = [
        generate_text(random.Random(4), 50_000),
        "a" * 9_001,
        "ab" * 4_000,
        " " * 3_000 + "x",
        "=" * 5_001,
        "<|endoftext|>",
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (3, "x"), (None, "no id")]
    result = decode_ids(
        encode_texts(documents(spark, rows, ["ids", "decoded"]), path), path
    ).collect()
    expected = Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in result)
        == expected
    )
    assert (
        encode_texts(documents(spark, rows), path, round_trip=True).collect() == result
    )


def test_decode_handles_invalid_ids_and_empty_input(spark, codecs):
    path = codecs[0]
    ids_df = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([10**6],), ([],), ([64],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_ids(ids_df, path).collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"a",
    ]
    assert decode_ids(encode_texts(documents(spark, []), path), path).collect() == []

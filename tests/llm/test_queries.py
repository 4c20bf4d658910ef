"""Compare query digests on the sample corpus with reference results from SQL or direct library calls."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.byte_bpe import SPLIT_PATTERN, Vocabulary
from skyledger.plans.expected import load_expected_sql
from tests.llm import test_personal_data, test_secret_scan


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.similar_documents]
)
def test_components_match_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        expected = conn.sql(load_expected_sql(query)).fetchall()
    assert Counter(map(tuple, query(spark, folder).collect())) == Counter(expected)


def test_shards_are_balanced(spark, folder, texts):
    rows = queries.balanced_shards(spark, folder).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 16 and loads.max() <= 1.001 * loads.min()


def test_packed_pieces_match_tokenizer_output(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    expected = {
        (doc_id, start): zlib.crc32(ids[start : start + 4096])
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids), 4096)
    }
    rows = queries.packed_sequences(spark, folder).collect()
    assert {(row.doc_id, row.start): row.ids_crc32 for row in rows} == expected
    assert len({row.sequence_id for row in rows}) == -(
        -sum(map(len, token_ids.values())) // 4096
    )


def test_token_digests_match_tiktoken(spark, folder, texts, tokenizer_dir):
    ranks = Vocabulary(Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes()).ranks
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {
        doc_id: reference_encoder.encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    expected = {
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    }
    assert set(map(tuple, queries.bpe_round_trip(spark, folder).collect())) == expected


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.personal_data_report, test_personal_data),
        (queries.secret_report, test_secret_scan),
    ],
)
def test_span_digests_match_regex_reference(spark, folder, texts, query, plain):
    rows = query(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain.by_patterns(texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        assert row.base_sha256 == sha256(",".join(serialized)) and set(
            serialized
        ) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in plain.RULES
        )


def test_language_model_holds_out_one_seventh_of_documents(
    spark, folder, texts, tokenizer_dir
):
    rows = queries.language_model_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }

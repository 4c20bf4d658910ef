"""Test that operators preserve input columns whose names collide with their internal columns."""

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.fingerprints import build_lexicon, with_fingerprints
from skyledger.llm.packing import pack_pieces

EXTRA_COLUMNS = [
    "_buckets",
    "_row",
    "_chosen",
    "_copies",
    "_sequence",
    "_turn",
    "_rank",
    "_lane",
    "count",
    "c1",
    "a.b",
]


def with_extra_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in EXTRA_COLUMNS))


@pytest.mark.parametrize("max_shipped", [1000, 0])
def test_fingerprinting_preserves_extra_columns(spark, max_shipped):
    docs = with_extra_columns(
        spark.createDataFrame(
            [(1, "a b"), (2, "a b"), (3, None)], "doc_id long, text string"
        )
    )
    lexicon = build_lexicon(docs, min_idf=0, max_shipped=max_shipped)
    result = sorted(with_fingerprints(docs, lexicon).collect())
    assert [list(row[2:-1]) for row in result] == [EXTRA_COLUMNS] * 3
    assert result[0].fingerprint == result[1].fingerprint != result[2].fingerprint


def test_packing_preserves_extra_columns(spark):
    pieces = with_extra_columns(
        spark.createDataFrame(
            [(1, 0, 3), (2, 0, 5)], "doc_id long, piece int, length long"
        )
    )
    packed = pack_pieces(pieces, 8)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(map(tuple, packed.collect())) == [
        (1, 0, 3, *EXTRA_COLUMNS, 0, 5),
        (2, 0, 5, *EXTRA_COLUMNS, 0, 0),
    ]

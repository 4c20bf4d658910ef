"""Text spans reported by the PII and secret scanners, and helpers to redact them."""

from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.folders import quoted
from skyledger.llm.batches import (
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points. ``base`` marks matches of the fixed base rules."""

    kind: str
    start: int
    end: int
    base: bool


# Returns a list of spans for each text in a batch.
Scanner = Callable[[pa.Array], list[list[Span]]]

SPANS_DDL = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)


def to_span_array(spans_per_text: list[list[Span]]) -> pa.Array:
    return pa.array(spans_per_text, pa.list_(_SPAN_TYPE))


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_texts(docs: DataFrame, *scanners: Scanner) -> DataFrame:
    """Replace the spans that ``scanners`` detect in ``text`` with placeholders, in one pass and without a shuffle.

    All rows and other columns are preserved. Null texts and texts without matches are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        scan_results = zip(texts.to_pylist(), *(scanner(texts) for scanner in scanners))
        return [
            pa.array(
                [redact(text, chain(*spans)) for text, *spans in scan_results],
                pa.string(),
            )
        ]

    has_text_col = unique_column_name(docs, "present")
    redacted = with_computed_columns(
        docs.withColumn(has_text_col, col("text").isNotNull()),
        sanitize_text(),
        redact_batch,
        "text string",
    )
    return redacted.withColumn("text", when(col(has_text_col), col("text"))).select(
        *map(quoted, docs.columns)
    )

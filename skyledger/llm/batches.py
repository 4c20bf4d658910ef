"""Utilities for running NumPy and Arrow code on a text column in size-bounded batches."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath, create_temp_dir, quoted

# Target slice size. Working memory is a few dozen times this value. A larger text gets its own slice.
SLICE_BYTES = 4 * 2**20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    if not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    temp_dir = create_temp_dir(spark, "code")
    zip_path = temp_dir / f"{temp_dir.path.rpartition('/')[2]}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.path)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in ``directory`` (default: ``TOKENIZER_DIR``). Paths without a scheme are local."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return (
        f"{directory}/{name}"
        if ":" in directory
        else f"file:{Path(directory, name).resolve()}"
    )


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file so that executors do not need access to its path."""
    return spark.sparkContext.broadcast(HadoopPath(spark, path).read_bytes())


def sanitize_text(column: str = "text") -> Column:
    """Sanitize a text column for all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices in which ``column`` has about ``limit`` bytes (strings) or elements (lists)."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, start_offset + limit, "right")),
            )
            yield batch.slice(start, stop - start)
            start = stop
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    fields_ddl: str,
    without: Sequence[str] = (),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``fields_ddl`` by applying ``compute`` to each slice of ``source``.

    Returns one row per input row. Existing columns with the same names are replaced and those in ``without`` are
    dropped. All other columns pass through the Python worker unchanged, so select only the ones you need first.
    """
    computed_schema = StructType.fromDDL(fields_ddl)
    passthrough_cols = df.drop(*computed_schema.names, *without).columns
    # Alias pass-through columns by position to support arbitrary column names.
    input_df = df.select(
        *(col(quoted(name)).alias(f"c{i}") for i, name in enumerate(passthrough_cols)),
        source.alias("_source"),
    )
    output_schema = StructType(
        [*input_df.drop("_source").schema.fields, *computed_schema.fields]
    )
    output_cols = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_source", limit):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch.column("_source"))], output_cols
            )

    return map_batches(input_df, process_batches, output_schema).toDF(
        *passthrough_cols, *computed_schema.names
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so expensive operations run once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class TokenCache:
    """Per-word cache of token ids, used to tokenize texts without re-encoding frequently used words.

    Words and ids are stored in Arrow arrays, which fit five times as many entries as a dict in the same memory.
    """

    def __init__(
        self, encode: Callable[[list], list[bytes]], capacity_bytes: int = 64 * 2**20
    ):
        """``encode`` takes a list of words and returns each word's token ids as packed 32-bit integers."""
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def _make_room(self) -> None:
        """While over capacity, evict the least frequently used half and halve the counts so past usage decays."""
        while self._words.nbytes + self._ids.nbytes > self._capacity_bytes:
            keep = np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
            self._words, self._ids, self._uses = (
                self._words.take(keep),
                self._ids.take(keep),
                self._uses[keep] // 2,
            )

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        self._make_room()
        codes = (
            pc.index_in(self._words, value_set=words.distinct.cast(pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(words.distinct), -1)
        hits = np.flatnonzero(codes >= 0)
        cache_indices[codes[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.distinct.take(misses)
        new_ids = pa.array(
            self._encode(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, new_words.cast(pa.binary())])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.concatenate(
            [self._uses + (codes >= 0), np.ones(len(misses), np.int32)]
        )
        data, offsets = get_bytes_and_offsets(
            self._ids.take(cache_indices).take(words.codes)
        )
        return data.view(np.int32), offsets[words.offsets] // 4

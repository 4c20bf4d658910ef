"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum then finds the combination of other lengths
that fills it best, and that combination is repeated as often as the remaining counts allow. Planning only needs the
length histogram, so both the histogram and the plan are bounded by the sequence length, regardless of corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from skyledger.llm import batches
from skyledger.llm.placement import assign_ranked_to_runs, materialize_with_rank


class _Encoder:
    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = batches.TokenCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded_words = []
        for start in range(0, len(words), 2048):
            word_batch = words[start : start + 2048]
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(word_batch) + 1)
            )
            encoded_words += [
                id_bytes[low:high] for low, high in pairwise(byte_offsets.tolist())
            ]
        return encoded_words

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of the texts within it."""
        if by_word:
            return self._cache.ids(batches.split_words(texts))
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate(ids), batches.lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> _Encoder:
    """Return the worker process's shared encoder, so that its token cache is reused across tasks."""
    return _Encoder(definition)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text gives one piece containing only ``end_id``. Duplicate
    rows give duplicate pieces, null ids are passed through, other columns are ignored, and empty input gives no rows.

    ``by_word`` encodes each distinct word once, which is several times faster. It gives the same ids only with a
    tokenizer that splits on whitespace and discards it.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = batches.broadcast_file(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        source: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(source, "text"):
            ids, offsets = _get_cached_encoder(definition.value).encode(
                batch.column("text"), by_word
            )
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_offsets = batches.lengths_to_offsets(-(-token_counts // capacity))
            row_indices = batches.offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            packed_ids = batches.to_binary_array(
                ids.astype("<u4"), 4 * batches.lengths_to_offsets(lengths)
            )
            columns = [
                batch.column("doc_id").take(row_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(
        col("doc_id").cast("long"), batches.sanitize_text().alias("text")
    )
    return batches.map_batches(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def find_best_fit_combination(
    length_counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter:
    """Return the number of pieces of each length that best fills ``capacity`` without exceeding it.

    ``lengths`` are the keys of ``length_counts`` in ascending order. Bit n of ``sums`` is set if a subset sums to n.
    Long pieces are tried first and the search stops at an exact fit, which saves the short ones for later gaps.
    """
    capacity_mask = (2 << capacity) - 1
    sums = 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        remaining = min(length_counts[length], capacity // length)
        group_size = 1
        while remaining and not sums >> capacity:
            # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any count.
            group_size = min(group_size, remaining)
            history.append((sums, length, group_size))
            sums |= (sums << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break
    combination = Counter()
    target = sums.bit_length() - 1
    for previous_sums, length, group_size in reversed(history):
        if not previous_sums >> target & 1:
            combination[length] += group_size
            target -= length * group_size
    return combination


def plan_minimum_slack_packing(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return a packing plan: combinations of piece lengths, each with the number of sequences that use it."""
    remaining_counts = dict(histogram)
    lengths = sorted(histogram)
    plan = []
    while lengths:
        longest = lengths[-1]
        unreserved_count = remaining_counts[longest] - 1
        remaining_counts[longest] = unreserved_count
        combination = find_best_fit_combination(
            remaining_counts, lengths, capacity - longest
        )
        remaining_counts[longest] = unreserved_count + 1
        combination[longest] += 1
        n_sequences = min(
            remaining_counts[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining_counts[length] -= copies * n_sequences
            if not remaining_counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        plan.append((combination, n_sequences))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both zero-based, with no gaps) to pieces with a ``length`` column.

    Lengths must be between 1 and ``capacity``. Pieces of equal length are assigned in input partition and row order, so
    they are materialized once and never shuffled. Duplicate rows are each assigned a position. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Rename the other columns by position so that arbitrary input names are safe.
    original_names = pieces.columns
    internal_names = (
        "length" if name.lower() == "length" else f"c{index}"
        for index, name in enumerate(original_names)
    )
    pieces, ranked = materialize_with_rank(pieces.toDF(*internal_names), "length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    runs, first_sequence = [], 0
    for combination, n_sequences in plan_minimum_slack_packing(histogram, capacity):
        first_offset = 0
        for piece_length, copies in sorted(combination.items(), reverse=True):
            runs.append(
                (
                    piece_length,
                    copies * n_sequences,
                    copies,
                    first_sequence,
                    first_offset,
                )
            )
            first_offset += piece_length * copies
        first_sequence += n_sequences
    assigned = assign_ranked_to_runs(
        ranked, "length", runs, ["_copies", "_sequence", "_offset"]
    )
    return assigned.select(
        *pieces.columns,
        expr("_sequence + _turn div _copies"),
        expr("_offset + _turn % _copies * length"),
    ).toDF(*original_names, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    doc_ids = col("parts.doc_id").alias("doc_ids")
    offsets = col("parts.offset").alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), doc_ids, offsets)
    )

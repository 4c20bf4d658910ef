"""Byte-level BPE encoding and decoding, implemented as a tree reduction over a monoid.

The monoid's elements are token sequences, and its operation, ``join``, returns the encoding of their concatenated
bytes. The input is recursively split in half down to single bytes, and the encoded halves are joined bottom-up.

``join`` only re-encodes a window around the boundary. This is sufficient because a token sequence is the encoding of
its bytes if and only if every adjacent pair is the encoding of its own bytes: the first merge across any boundary would
also occur with those two tokens in isolation. Once re-encoding leaves the window's first and last tokens unchanged,
every adjacent pair is therefore stable. The window doubles until that holds.

Tokens never span matches of the split pattern, so the encodings of separate matches are simply concatenated. Repeated
words and halves are cached to avoid re-encoding.
"""

import base64
import heapq
import re
import sys
from array import array
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm import batches

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITE_SPACE = [
    char.encode()
    for char in regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))
]
_IS_ASCII_SPACE = np.isin(
    np.arange(256), [space[0] for space in _WHITE_SPACE if len(space) == 1]
)
# Lookup table indexed by the two bytes before a position: true if they could end a whitespace character.
_AFTER_SPACE = np.tile(_IS_ASCII_SPACE, 256)
_AFTER_SPACE[
    [int.from_bytes(space[-2:]) for space in _WHITE_SPACE if len(space) > 1]
] = True
_MEMO_BYTES, _MEMO_ENTRIES = 24, 100_000

Tokens = tuple[int, ...]


@cache
def spelled_out_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its character classes expanded to explicit code point ranges.

    Each Unicode version adds letters and numbers, which affects the token ids. The classes are therefore derived from
    tiktoken, which the vocabularies were built for, rather than from the Unicode version that ``regex`` supports.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(char_class: str) -> str:
        # This encoding acts as a filter: it emits the bytes of characters in the class and skips all others.
        encoding = tiktoken.Encoding(
            "sieve", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        code_points = np.frombuffer(
            bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
            "<u4",
        )
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    letters, numbers, spaces = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    pattern = SPLIT_PATTERN.replace(
        r"\s\p{L}\p{N}", spaces + letters + numbers
    ).replace(r"\S", f"[^{spaces}]")
    return (
        pattern.replace(r"\p{L}", f"[{letters}]")
        .replace(r"\p{N}", f"[{numbers}]")
        .replace(r"\s", f"[{spaces}]")
    )


class Vocabulary:
    """BPE vocabulary loaded from a ``.tiktoken`` file, which has one Base64 token and its rank per line."""

    def __init__(self, content: bytes, pattern: str | None = None):
        self._splitter = re.compile(pattern or spelled_out_pattern())
        lines = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.tokens: list[bytes | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._token_array = pa.array(self.tokens, pa.binary())
        self._short_half = lru_cache(_MEMO_ENTRIES)(self.reduce)
        self._short_window = lru_cache(_MEMO_ENTRIES)(self._merge)
        self._cache = batches.TokenCache(
            lambda words: [self._encode_word(word) for word in words]
        )

    def _merge(self, data: bytes) -> Tokens:
        """Encode a window of bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
        get_rank, size = self.ranks.get, len(data)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size - 1))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not start < middle < size or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if start and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], end))
            if end < size:
                starts[end] = start
                if (rank := get_rank(data[start : ends[end]])) is not None:
                    heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [self.ranks[data[start:end]] for start, end in enumerate(ends) if end]
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Encode the concatenated bytes of two encodings. Associative, with the empty encoding as the identity."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            data = b"".join([self.tokens[token] for token in window])
            reencoded = (
                self._short_window(data)
                if len(data) <= _MEMO_BYTES
                else self._merge(data)
            )
            left_stable = n_left >= len(left) or reencoded[0] == window[0]
            right_stable = n_right >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + reencoded + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode the two halves of ``data`` and join the results."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        encode_half = self._short_half if len(data) <= _MEMO_BYTES else self.reduce
        return self.join(
            encode_half(data[: len(data) // 2]), encode_half(data[len(data) // 2 :])
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids = array("i")
        for match in self._splitter.findall(word.decode()):
            data = match.encode()
            ids.extend((self.ranks[data],) if data in self.ranks else self.reduce(data))
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return batches.to_list_array(
            *self._cache.ids(_split_words_with_leading_space(texts))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id.

        The token bytes are contiguous, so concatenating adjacent tokens only removes the offset between them.
        Keeping just the offsets at row boundaries therefore performs the whole tree reduction in one step.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._token_array.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        row_offsets = batches.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        is_invalid = ids.is_null().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_invalid = is_invalid | (
                np.diff(
                    batches.lengths_to_offsets(
                        tokens.is_null().to_numpy(zero_copy_only=False)
                    )[row_offsets]
                )
                > 0
            )
        data, byte_offsets = batches.get_bytes_and_offsets(tokens.fill_null(b""))
        return pc.if_else(
            is_invalid, None, batches.to_binary_array(data, byte_offsets[row_offsets])
        )


def _split_words_with_leading_space(texts: pa.Array) -> batches.Words:
    """Split where ASCII whitespace follows a non-whitespace character, which is always a split pattern boundary."""
    data, offsets = batches.get_bytes_and_offsets(texts)
    space_indices = np.flatnonzero(_IS_ASCII_SPACE[data])
    prev_bytes = data.take(space_indices - 2, mode="clip").astype(
        np.int32
    ) << 8 | data.take(space_indices - 1, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~_AFTER_SPACE[prev_bytes]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = batches.to_binary_array(data, boundaries).dictionary_encode()
    return batches.Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


@lru_cache(maxsize=1)
def _get_cached_vocabulary(content: bytes, pattern: str) -> Vocabulary:
    """Return one vocabulary instance per worker process so that its caches are reused across tasks."""
    return Vocabulary(content, pattern)


def encode_texts(
    docs_df: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``ids``, the token ids of the full text using ``SPLIT_PATTERN`` and no special tokens.

    If ``round_trip`` is set, also add ``decoded`` (see ``decode_ids``) in the same pass. Null and empty texts produce
    empty arrays, and long texts or words are never truncated. Merges of equal rank are applied leftmost first. Rows,
    including duplicates, are encoded independently without a shuffle, so empty input produces empty output. Other
    columns are preserved, including nulls, unless they share a name with a new column.
    """
    ranks_broadcast = batches.broadcast_file(docs_df.sparkSession, ranks_path)
    pattern = spelled_out_pattern()

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        vocabulary = _get_cached_vocabulary(ranks_broadcast.value, pattern)
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    fields_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return batches.with_computed_columns(
        docs_df, batches.sanitize_text(), encode_batch, fields_ddl, without=["text"]
    )


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``; null if ``ids`` is null or contains a null or unknown id.

    An arbitrary token sequence may not decode to valid UTF-8. An existing ``decoded`` column is replaced; all other
    columns are preserved.
    """
    ranks_broadcast = batches.broadcast_file(df.sparkSession, ranks_path)
    pattern = spelled_out_pattern()

    def decode_batch(ids: pa.ListArray) -> list[pa.Array]:
        return [_get_cached_vocabulary(ranks_broadcast.value, pattern).decode(ids)]

    return batches.with_computed_columns(
        df, col("ids"), decode_batch, "decoded binary", limit=2**20
    )

"""Word shingles as 64-bit hashes, and signatures for finding candidate pairs of similar shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import batches
from skyledger.llm.batches import mix64, lengths_to_offsets, offsets_to_parent_indices


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes as a flat array, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than ``width``
    produces a single shingle.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = batches.ranges(words.offsets[:-1], shingle_counts)
    ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = words.hashes()[words.codes]
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = mix64(
            shingles + hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


@dataclass(frozen=True)
class PigeonholeSignatures:
    """Generates signatures for matching sets with a Jaccard similarity of at least ``percent``.

    Two matching sets differ in at most ``differences(n)`` elements, where n is the smaller size. When hashed into more
    buckets than that, their remaining buckets are identical, so a bucket's contents serve as a signature. The bucket
    count depends on the smaller set's size class (a power of two), so a set also emits signatures for the size classes
    of its smallest possible matches. Each set uses only its largest buckets, just enough for two matching sets to share
    more than ``spare(n)`` signatures. That many can therefore be dropped later, once the frequent ones are known.

    Empty buckets carry no information, so they are dropped up front. A small set can have more empty buckets than its
    drop budget allows. It then falls back to prefix filtering, also emitting a signature for each element of a prefix
    long enough for two matching sets to share an element. If two matching sets agree only on empty buckets, both use
    this fallback. Disjoint sets therefore never share a signature.
    """

    percent: int

    def differences(self, size: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * size // self.percent

    def spare(self, size: np.ndarray) -> np.ndarray:
        return (3 * self.differences(size) + 9) // 10

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return (self.percent * size + 99) // 100

    def _needed(self, size: np.ndarray) -> np.ndarray:
        return self.differences(size) + self.spare(size) + 1

    def sign(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures of sorted sets, their offsets, and each set's remaining drop budget.

        A signature's lowest bit is the parity of its size class. The budget array has one row per parity.
        """
        sizes = np.diff(offsets)
        max_class, min_class = (
            np.frexp(np.maximum(size, 1) - 1)[1]
            for size in (sizes, self.smallest_partner(sizes))
        )
        n_classes = np.where(sizes > 0, max_class - min_class + 1, 0)
        # Below, an entry is one (set, size class) pair.
        entry_set = offsets_to_parent_indices(lengths_to_offsets(n_classes))
        classes = batches.ranges(min_class, n_classes)
        entry_sizes = sizes[entry_set]
        n_buckets = self._needed(1 << classes)
        bucket_offsets = lengths_to_offsets(n_buckets)
        members = elements[batches.ranges(offsets[entry_set], entry_sizes)]
        # Buckets are hash ranges, so each bucket's members are contiguous in a sorted set.
        member_bucket = (members >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_buckets, entry_sizes
        ) >> 31
        counts = np.bincount(
            member_bucket + np.repeat(bucket_offsets[:-1], entry_sizes),
            minlength=bucket_offsets[-1],
        )
        hash_cumsum = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(members))]
        )
        bucket_hashes = np.diff(hash_cumsum[lengths_to_offsets(counts)])

        entry = offsets_to_parent_indices(bucket_offsets)
        bucket = np.arange(len(entry)) - bucket_offsets[entry]
        largest_first = np.argsort(
            entry << 8 | 255 - np.minimum(counts, 255), kind="stable"
        )
        n_signatures = self._needed(np.minimum(entry_sizes, 1 << classes))
        n_nonempty = np.minimum(
            np.diff(lengths_to_offsets(counts > 0)[bucket_offsets]), n_signatures
        )
        drop_budget = self.spare(self.smallest_partner(entry_sizes))
        n_dropped = np.minimum(n_signatures - n_nonempty, drop_budget)
        remaining_budget = np.tile(self.spare(sizes), (2, 1))
        np.minimum.at(
            remaining_budget, (classes & 1, entry_set), drop_budget - n_dropped
        )

        # In descending size order, an entry's first empty bucket is replaced by its prefix, if it needs one.
        starts_prefix = (bucket == n_nonempty[entry]) & (
            n_nonempty + n_dropped < n_signatures
        )[entry]
        prefix_lengths = entry_sizes - self.smallest_partner(entry_sizes) + 1
        repeats = np.where(
            starts_prefix, prefix_lengths[entry], bucket < n_nonempty[entry]
        )
        selected = np.repeat(largest_first, repeats)
        prefix_entries = entry[starts_prefix]
        hashes = bucket_hashes[selected]
        is_nonempty = counts[selected] > 0
        selected_class = classes[entry[selected]]
        hashes[~is_nonempty] = elements[
            batches.ranges(
                offsets[entry_set[prefix_entries]], prefix_lengths[prefix_entries]
            )
        ]
        bucket_key = selected_class << 48 | (bucket[selected] + 1) * is_nonempty
        signatures = mix64(hashes + mix64(bucket_key.astype(np.uint64))).view(np.int64)
        return (
            signatures & ~1 | selected_class & 1,
            lengths_to_offsets(repeats)[bucket_offsets[lengths_to_offsets(n_classes)]],
            remaining_budget,
        )

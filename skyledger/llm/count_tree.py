"""Task-local Jaccard similarity join, using an R-tree over the count vectors of sets of hashes.

Elements are hashed into buckets, and each set is represented by its vector of per-bucket counts. The overlap of two
sets is at most the sum of the element-wise minimum of their vectors. The same sum against a bounding box's upper corner
bounds the overlap with every set in that box, so the search can prune whole subtrees. Only the candidate pairs that
remain at the leaves are compared element by element.
"""

import numpy as np

from skyledger.llm.batches import offsets_to_parent_indices, ranges

GROUPS = 512
_FANOUT = 16


class CountTree:
    """Packed R-tree over sorted, non-empty sets delimited by ``offsets``. Consecutive sets share a leaf."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, percent: int):
        self._elements = elements
        self._offsets = offsets
        self._percent = percent
        self._sizes = sizes = np.diff(offsets)
        bucket_indices = offsets_to_parent_indices(offsets) * GROUPS + (
            elements % GROUPS
        ).astype(np.int64)
        count_vectors = np.bincount(
            bucket_indices, minlength=len(sizes) * GROUPS
        ).reshape(-1, GROUPS)
        # Each level stores the upper corner and the minimum and maximum set size of each bounding box.
        self._levels = [
            (
                count_vectors.astype(np.min_scalar_type(count_vectors.max())),
                sizes,
                sizes,
            )
        ]
        while len(self._levels[-1][0]) > _FANOUT:
            corners, min_sizes, max_sizes = self._levels[-1]
            starts = np.arange(0, len(corners), _FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                    np.maximum.reduceat(max_sizes, starts),
                )
            )

    def _enough(
        self, overlap: np.ndarray, query_size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            query_size + np.maximum(candidate_sizes, overlap) - overlap
        )

    def _promising(self, query: int, level: int, nodes: np.ndarray) -> np.ndarray:
        corners, min_sizes, max_sizes = self._levels[level]
        query_size = self._sizes[query]
        nodes = nodes[
            self._enough(
                np.minimum(max_sizes[nodes], query_size), query_size, min_sizes[nodes]
            )
        ]
        max_overlap = (
            np.minimum(corners[nodes], self._levels[0][0][query])
            .sum(axis=1, dtype=np.uint32)
            .astype(np.int64)
        )
        return nodes[self._enough(max_overlap, query_size, min_sizes[nodes])]

    def candidates(self, query: int, stop: int) -> np.ndarray:
        """Return the set indices below ``stop`` from leaves that may contain a match for set ``query``."""
        nodes = np.arange(len(self._levels[-1][0]))
        for level in range(len(self._levels) - 1, 0, -1):
            nodes = self._promising(query, level, nodes[nodes * _FANOUT**level < stop])
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
        return nodes[nodes < stop]

    def partners(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that meet the similarity threshold: prune by count vector, then verify exactly."""
        remaining = self._promising(query, 0, candidates)
        if not len(remaining):
            return remaining
        query_elements = self._elements[self._offsets[query] : self._offsets[query + 1]]
        sizes = self._sizes[remaining]
        candidate_elements = self._elements[ranges(self._offsets[remaining], sizes)]
        is_shared = (
            query_elements.take(
                np.searchsorted(query_elements, candidate_elements), mode="clip"
            )
            == candidate_elements
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return remaining[self._enough(overlap, len(query_elements), sizes)]


def merge_linked_labels(
    elements: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    percent: int,
    split_index: int | None,
) -> np.ndarray:
    """Assign each connected component of similar sets the minimum of its ``labels``.

    If ``split_index`` is given, only pairs on opposite sides of that index are compared. Sets with the same label are
    already connected and are skipped. The candidates nearest by index are checked first, in small batches, so a large
    group of duplicates needs only a few comparisons per set.
    """
    tree = CountTree(elements, offsets, percent)
    labels = labels.copy()
    for query in range(split_index or 0, len(labels)):
        pending = tree.candidates(query, query if split_index is None else split_index)
        batch_size = 2
        while len(pending := pending[labels[pending] != labels[query]]):
            for match in tree.partners(query, pending[-batch_size:]):
                min_label, max_label = sorted((labels[match], labels[query]))
                if min_label != max_label:
                    labels[labels == max_label] = min_label
            pending = pending[:-batch_size]
            batch_size = min(8 * batch_size, 512)
    return labels

"""Subword segmentation lattices for batches of words, and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import offsets_to_parent_indices, get_bytes_and_offsets


class PieceTrie:
    """An array-backed trie. Pieces must include every single byte, and may contain a space only as their first byte."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        # This node order also sorts the (parent, byte) transition keys, which allows binary search.
        self._steps = np.array(
            [-1, *(node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:])]
        )
        self._piece = np.full(len(prefixes), -1)
        self._piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self.longest = len(prefixes[-1])

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every piece occurrence in ``data``."""
        padded = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data))
        nodes = data.astype(np.int64) + 1
        length = 1
        results = []
        while len(starts):
            piece_ids = self._piece[nodes]
            is_match = piece_ids >= 0
            results.append(
                (starts[is_match], starts[is_match] + length, piece_ids[is_match])
            )
            transitions = nodes << 8 | padded[starts + length]
            nodes = np.minimum(
                np.searchsorted(self._steps, transitions), len(self._steps) - 1
            )
            has_transition = self._steps[nodes] == transitions
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            length = length + 1
        return tuple(map(np.concatenate, zip(*results)))


def _forward_pass(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, is_cut: np.ndarray
) -> np.ndarray:
    """Return, for each position, the log of the total weight of all paths to it from the previous cut point.

    No edge crosses a cut point, so the segments between them are independent and are vectorized, one byte per step.
    """
    positions = np.arange(len(is_cut))
    last_cut = np.maximum.accumulate(np.where(is_cut, positions, 0))
    depths = ends - last_cut[ends - 1]
    order = np.argsort(depths * len(is_cut) + ends)
    ends = ends[order]
    weights = weights[order]
    depths = depths[order]
    # Position 0 has no incoming edges, so it represents the empty path at every cut point.
    sources = np.where(is_cut[starts], 0, starts)[order]
    edge_offsets = np.append(np.flatnonzero(np.diff(ends, prepend=0)), len(ends))
    depth_offsets = np.searchsorted(
        depths[edge_offsets[:-1]], np.arange(1, depths[-1] + 2)
    )
    alpha = np.zeros(len(is_cut))
    for low, high in pairwise(depth_offsets.tolist()):
        group_starts = edge_offsets[low:high]
        edges = slice(edge_offsets[low], edge_offsets[high])
        alpha[ends[group_starts]] = np.logaddexp.reduceat(
            alpha[sources[edges]] + weights[edges], group_starts - edges.start
        )
    return alpha


class _LatticeSection:
    """The lattice from the start of ``data`` to its last cut point within ``size`` bytes; empty if there is none."""

    def __init__(self, data: np.ndarray, size: int, trie: PieceTrie):
        starts, ends, piece_ids = trie.matches(data[: size + trie.longest])
        max_ends = np.zeros(min(len(data), size + trie.longest) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_cut = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        self.size = int(np.flatnonzero(is_cut[: size + 1])[-1])
        in_section = ends <= self.size
        self._starts = starts[in_section]
        self._ends = ends[in_section]
        self._pieces = piece_ids[in_section]
        self._is_cut = is_cut[: self.size + 1]

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each segment between cut points at its last byte, and 0 at all other bytes."""
        alpha = _forward_pass(
            self._starts, self._ends, log_weights[self._pieces], self._is_cut
        )
        return np.where(self._is_cut, alpha, 0)[1:]

    def expected_counts(
        self, log_weights: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each byte position by ``frequencies``."""
        starts = self._starts
        ends = self._ends
        weights = log_weights[self._pieces]
        is_cut = self._is_cut
        alpha = _forward_pass(starts, ends, weights, is_cut)
        beta = _forward_pass(
            self.size - ends, self.size - starts, weights, is_cut[::-1]
        )[::-1]
        next_cut = np.flatnonzero(is_cut)[np.cumsum(is_cut) - is_cut]
        log_joint = (
            np.where(is_cut, 0, alpha)[starts]
            + weights
            + np.where(is_cut, 0, beta)[ends]
        )
        posteriors = np.exp(log_joint - alpha[next_cut][ends])
        return np.bincount(
            self._pieces, posteriors * frequencies[starts], len(log_weights)
        )


def _resume_forward_pass(
    initial_alpha: np.ndarray,
    size: int,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run :func:`_forward_pass` over ``size`` bytes with no cut point, seeding the start with ``initial_alpha``."""
    positions = np.arange(1, size + 2)
    entry_weights = np.pad(
        initial_alpha, (0, size + 1 - len(initial_alpha)), constant_values=-np.inf
    )
    # Prepend a virtual source node with an edge to every position.
    edges = (
        np.r_[0 * positions, starts + 1],
        np.r_[positions, ends + 1],
        np.r_[entry_weights, weights],
    )
    return _forward_pass(*edges, is_cut=np.arange(size + 2) == 0)[1:]


class _WindowedLatticeSection:
    """The lattice of ``data``, built ``window`` bytes at a time without relying on cut points.

    Windows overlap by the longest piece, and only the forward scores at those positions carry over to the next window.
    """

    def __init__(
        self, data: np.ndarray, window: int, trie: PieceTrie, log_weights: np.ndarray
    ):
        self._data = data
        self._window = window
        self._trie = trie
        self._log_weights = log_weights
        self._handed_on = [np.zeros(1)]
        for window_index in range(-(-len(data) // window)):
            size, starts, ends, piece_ids = self._edges(window_index)
            alpha = _resume_forward_pass(
                self._handed_on[window_index],
                size,
                starts,
                ends,
                log_weights[piece_ids],
            )
            self._handed_on.append(alpha[-trie.longest :].copy())
        self.log_likelihood = self._handed_on.pop()[-1]

    def _edges(
        self, window_index: int
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Return the size of a window including its overlap, and the edges that end after the overlap."""
        overlap = min(window_index * self._window, self._trie.longest - 1)
        data = self._data[
            window_index * self._window - overlap : (window_index + 1) * self._window
        ]
        starts, ends, piece_ids = self._trie.matches(data)
        return (
            len(data),
            starts[ends > overlap],
            ends[ends > overlap],
            piece_ids[ends > overlap],
        )

    def expected_counts(self) -> np.ndarray:
        """Return the expected count of each piece, recomputing each window's forward scores in the backward pass."""
        total = np.zeros(len(self._log_weights))
        beta = np.zeros(1)
        for window_index, initial_alpha in reversed(list(enumerate(self._handed_on))):
            size, starts, ends, piece_ids = self._edges(window_index)
            weights = self._log_weights[piece_ids]
            alpha = _resume_forward_pass(initial_alpha, size, starts, ends, weights)
            beta = _resume_forward_pass(
                beta[::-1], size, size - ends, size - starts, weights
            )[::-1]
            total += np.bincount(
                piece_ids,
                np.exp(alpha[starts] + weights + beta[ends] - self.log_likelihood),
                len(total),
            )
            beta = beta[: len(initial_alpha)]
        return total


class Lattice:
    """All segmentations of a batch of words, each prefixed with a space, under natural-log piece weights.

    A cut point is a position that no piece spans, so every path passes through it. The lattice is therefore built in
    sections of about ``window`` bytes that end at cut points. If a whole window has none, as in a long run of one
    character, the rest of that word is processed byte by byte, which is slower. Either way, memory use is bounded by
    one window.
    """

    def __init__(
        self,
        words: pa.Array,
        trie: PieceTrie,
        log_weights: np.ndarray,
        window: int = 2**16,
    ):
        self._data, self._offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise("", words, " ")
        )
        self._trie = trie
        self._log_weights = log_weights
        self._window = window

    def _sections(
        self,
    ) -> Iterator[
        tuple[_LatticeSection, np.ndarray] | tuple[_WindowedLatticeSection, int]
    ]:
        """Yield each section with the word index of each of its bytes, or a single index for a windowed section."""
        start = 0
        while start < len(self._data):
            section = _LatticeSection(self._data[start:], self._window, self._trie)
            if section.size:
                end = start + section.size
                yield section, offsets_to_parent_indices(
                    np.clip(self._offsets, start, end)
                )
            else:
                word_index = int(np.searchsorted(self._offsets, start, "right")) - 1
                end = int(self._offsets[word_index + 1])
                yield _WindowedLatticeSection(
                    self._data[start:end], self._window, self._trie, self._log_weights
                ), word_index
            start = end

    def log_likelihoods(self) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over all its segmentations."""
        total = np.zeros(len(self._offsets) - 1)
        for section, word_indices in self._sections():
            if isinstance(section, _WindowedLatticeSection):
                total[word_indices] += section.log_likelihood
            else:
                total += np.bincount(
                    word_indices, section.log_likelihoods(self._log_weights), len(total)
                )
        return total

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by ``word_counts``."""
        total = np.zeros(len(self._log_weights))
        for section, word_indices in self._sections():
            if isinstance(section, _WindowedLatticeSection):
                total += word_counts[word_indices] * section.expected_counts()
            else:
                total += section.expected_counts(
                    self._log_weights, word_counts[word_indices]
                )
        return total

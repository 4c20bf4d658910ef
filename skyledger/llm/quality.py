"""Classify document quality with similarity-weighted k-nearest neighbours in a latent semantic space.

A text's terms are its words, character-class trigrams, word lengths, and word and phrase recurrence distances.
TF-IDF vectors for a bounded sample of labelled documents are reduced by a truncated SVD. The sample's latent vectors
are broadcast to the executors, where each document is compared with all of them, block by block.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from skyledger.llm import batches

# Bytes outside these classes are treated as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n\r\t",
    ".",
    ",;:",
    "!?",
    "|",
    "\"#$%&'()*+-/<=>@[\\]^_`{}~",
)
_CLASS_BY_BYTE = np.zeros(256, np.int16)
for _number, _members in enumerate(_CHARACTER_CLASSES, 1):
    _CLASS_BY_BYTE[list(_members.encode())] = _number
_NUM_CLASSES = len(_CHARACTER_CLASSES) + 1
_WORD_BUCKETS, _LENGTHS, _DISTANCES = 256, 16, 12
_NUM_TERMS = _NUM_CLASSES**3 + _WORD_BUCKETS + _LENGTHS + 2 * _DISTANCES
_BLOCK_ROWS = 256
_SLICE_BYTES = 2**20


def _sqrt_term_frequencies(
    terms: np.ndarray, offsets: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, a unit vector regardless of text length."""
    counts = np.array(
        [
            np.bincount(terms[start:end], minlength=num_terms)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _recurrence_distance_buckets(
    keys: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the bit length of the distance to each key's previous occurrence in its text, or 0 if there is none."""
    order = np.argsort(keys + text_indices.astype(np.uint64), kind="stable")
    is_repeat = (keys[order[1:]] == keys[order[:-1]]) & (
        text_indices[order[1:]] == text_indices[order[:-1]]
    )
    buckets = np.zeros(len(keys), np.int8)
    buckets[order[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(order)[is_repeat])[1], _DISTANCES - 1
    )
    return buckets


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one within each text, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = fill_value
    return shifted


def _character_trigram_features(texts: pa.Array) -> np.ndarray:
    data, offsets = batches.get_bytes_and_offsets(texts)
    classes = _CLASS_BY_BYTE[data]
    space_class = _CLASS_BY_BYTE[ord(" ")]
    previous = _lag_within_text(classes, offsets, space_class)
    trigrams = (
        _lag_within_text(previous, offsets, space_class) * _NUM_CLASSES + previous
    ) * _NUM_CLASSES + classes
    return _sqrt_term_frequencies(trigrams, offsets, _NUM_CLASSES**3)


def _word_features(words: batches.Words) -> np.ndarray:
    text_indices = batches.offsets_to_parent_indices(words.offsets)
    word_hashes = words.hashes()[words.codes]
    lengths = (
        np.minimum(np.diff(batches.get_bytes_and_offsets(words.distinct)[1]), _LENGTHS)[
            words.codes
        ]
        - 1
    )
    ngram_hashes = word_hashes
    for _ in range(2):
        ngram_hashes = word_hashes + batches.mix64(
            _lag_within_text(ngram_hashes, words.offsets, 0)
        )
    feature_groups = [
        _sqrt_term_frequencies(
            (word_hashes % _WORD_BUCKETS).astype(np.int16), words.offsets, _WORD_BUCKETS
        ),
        _sqrt_term_frequencies(lengths, words.offsets, _LENGTHS),
        _sqrt_term_frequencies(
            _recurrence_distance_buckets(word_hashes, text_indices),
            words.offsets,
            _DISTANCES,
        ),
        _sqrt_term_frequencies(
            _recurrence_distance_buckets(ngram_hashes, text_indices),
            words.offsets,
            _DISTANCES,
        ),
    ]
    return np.hstack(feature_groups)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one term frequency vector per text. Texts without words get a zero vector.

    The four word feature groups combined have the same weight as the character trigrams.
    """
    words = batches.split_words(texts)
    vectors = np.hstack([_character_trigram_features(texts), _word_features(words) / 2])
    return (vectors * (np.diff(words.offsets) > 0)[:, None]).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model. ``projection`` maps term vectors to the latent space of the labelled, unit-length ``examples``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def vote(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each row's k nearest neighbours, including ties with the k-th."""
        scores = np.full(
            len(term_vectors), self.labels.mean() if len(self.labels) else 0.5
        )
        if len(self.labels):
            similarities = (
                _l2_normalize(term_vectors @ self.projection) @ self.examples.T
            )
            kth_index = max(0, len(self.labels) - self.neighbours)
            threshold = np.partition(similarities, kth_index, axis=1)[
                :, kth_index, None
            ]
            row_indices, example_indices = np.divmod(
                np.flatnonzero(similarities >= threshold - 1e-12), len(self.labels)
            )
            weights = (
                np.maximum(similarities[row_indices, example_indices], 0)
                ** self.sharpness
            )
            weight_sums = np.bincount(row_indices, weights, len(term_vectors))
            np.divide(
                np.bincount(
                    row_indices,
                    weights * self.labels[example_indices],
                    len(term_vectors),
                ),
                weight_sums,
                out=scores,
                where=weight_sums > 0,
            )
        return np.where(term_vectors.any(axis=1), scores.round(9), 0.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        blocks = (
            texts.slice(start, _BLOCK_ROWS)
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return np.concatenate(
            [self.vote(compute_term_vectors(block)) for block in blocks]
        )


def _encode_term_vectors(texts: pa.Array) -> list[pa.Array]:
    vectors = np.vstack(
        [
            compute_term_vectors(texts.slice(start, _BLOCK_ROWS))
            for start in range(0, len(texts), _BLOCK_ROWS)
        ]
    )
    return [
        batches.to_binary_array(
            vectors.ravel(), np.arange(len(texts) + 1) * vectors[0].nbytes
        )
    ]


def _fit_latent_space(
    term_vectors: list[np.ndarray], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a truncated SVD on TF-IDF vectors without a full copy, and return the projection and the projected rows."""

    def iter_blocks() -> Iterator[np.ndarray]:
        yield np.zeros((0, _NUM_TERMS), np.float32)
        yield from (
            np.array(term_vectors[start : start + _BLOCK_ROWS])
            for start in range(0, len(term_vectors), _BLOCK_ROWS)
        )

    idf = 1 + np.log(
        (1 + len(term_vectors))
        / (1 + sum(np.count_nonzero(block, axis=0) for block in iter_blocks()))
    )
    gram = sum(
        tfidf.T @ tfidf
        for tfidf in (_l2_normalize(block * idf) for block in iter_blocks())
    )
    # The eigenvectors of the Gram matrix are the right singular vectors, returned in ascending eigenvalue order.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (
        idf[:, None]
        * eigenvectors[:, -dimensions:][:, eigenvalues[-dimensions:] > 1e-9]
    )
    return projection, np.vstack(
        [_l2_normalize(block @ projection) for block in iter_blocks()]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 24,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents, sampled by hash from those with a ``quality`` in ``labels``.

    Only texts and labels (0 or 1) are used. A neighbour's weight is its cosine similarity raised to ``sharpness``.
    Null labels, labels without a matching document and texts without words are excluded. Multiple labels for one
    ``doc_id`` are averaged, and documents are deduplicated by ``doc_id``. Other columns are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    vectors = batches.with_computed_columns(
        texts,
        batches.sanitize_text(),
        _encode_term_vectors,
        "terms binary",
        ["text"],
        _SLICE_BYTES,
    )
    sample = (
        vectors.groupBy("doc_id", "label").agg(F.max("terms").alias("terms")).toArrow()
    )
    encoded_vectors = sample.column("terms")
    label_values = sample.column("label").to_numpy()
    sorted_indices = np.argsort(sample.column("doc_id").to_numpy()).tolist()
    vectors_by_index = {
        i: vector
        for i in sorted_indices
        if (vector := np.frombuffer(encoded_vectors[i].as_buffer(), np.float32)).any()
    }
    projection, examples = _fit_latent_space(
        list(vectors_by_index.values()), dimensions
    )
    return QualityModel(
        projection,
        examples,
        label_values[list(vectors_by_index)],
        neighbours,
        sharpness,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score", keep_text: bool = True
) -> DataFrame:
    """Add the column ``name`` with a score from 0 to 1 estimating how likely the full text is to be labelled 1.

    Null, empty and wordless texts score 0; length alone does not affect the score. Examples tied with the k-th
    neighbour all vote. A text similar to no example gets the mean label, or 0.5 if the model has no examples. Rows,
    including duplicates, are scored independently without a shuffle, so empty input gives empty output. Other columns
    pass through unchanged, except an existing column called ``name``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    drop_cols = [] if keep_text else ["text"]
    return batches.with_computed_columns(
        docs,
        batches.sanitize_text(),
        lambda texts: [broadcast_model.value.score(texts)],
        f"{name} double",
        drop_cols,
        _SLICE_BYTES,
    )

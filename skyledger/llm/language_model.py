"""Score documents by their marginal likelihood under a subword unigram model.

The pieces of an existing SentencePiece vocabulary define a lattice over a text, and the forward algorithm sums the
probabilities of all its segmentations in log space. The vocabulary's scores are the initial weights; expectation
maximization (EM) over the word counts of all training documents then fits them to the corpus. The pieces themselves
never change.

No piece spans two words, so a document's likelihood is the product of its word likelihoods, and each distinct word in
the corpus is evaluated once per iteration. Frequent words are then looked up in a broadcast table. The remaining words
are too rare to be hot keys and go through a shuffle join.
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    signum,
)

from skyledger.folders import HadoopPath, materialize, scratch_tables
from skyledger.llm import batches
from skyledger.llm.lattice import Lattice, PieceTrie

_LATTICE_BYTES = 2**18
# Total pseudo-count given to the vocabulary's original weights, in pieces of training text.
_PRIOR_STRENGTH = 1000
# A word's size in the lookup table is measured in slots of this many bytes.
_SLOT_BYTES = 32
_SUM_COLUMNS = ("n_known", "log_counts", "log_likelihood")


def read_pieces(model: bytes) -> tuple[tuple[bytes, ...], np.ndarray]:
    """Return the SentencePiece pieces that can occur in a lowercase word, plus all single bytes, with probabilities.

    A unigram model's scores are log probabilities. A BPE model's are integer ranks, converted to weights by Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores = {}
    for piece_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(piece_id).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        )
        is_special = (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_byte(piece_id)
        )
        if not is_special and re.fullmatch(r" ?[^A-Z \t-\r]*", piece):
            scores[piece.encode()] = processor.get_score(piece_id)
    values = np.array(list(scores.values()))
    ranks = np.minimum(-values, processor.vocab_size())
    weights = dict(
        zip(
            scores,
            1 / (ranks + 10) if (values == values.round()).all() else np.exp(values),
        )
    )
    weights = (
        dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
        | weights
    )
    prior = np.array(list(weights.values()))
    return tuple(weights), prior / prior.sum()


@lru_cache(maxsize=1)
def _trie(pieces: tuple[bytes, ...]) -> PieceTrie:
    return PieceTrie(pieces)


def _words(texts: pa.Array) -> batches.Words:
    return batches.split_words(pc.ascii_lower(texts))


def _count_words(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(source, "text"):
        words = _words(batch.column("text"))
        is_training = np.repeat(
            batch.column("training").to_numpy(zero_copy_only=False),
            np.diff(words.offsets),
        )
        counts = [
            np.bincount(codes, minlength=len(words.distinct))
            for codes in (words.codes[is_training], words.codes)
        ]
        yield pa.record_batch([words.distinct, *counts], ["word", "trained", "seen"])


def _fit_weights(
    word_counts: DataFrame,
    pieces: Broadcast,
    prior: np.ndarray,
    n_train_docs: int,
    iterations: int,
) -> tuple[np.ndarray, float]:
    """Run EM and return the jointly normalized natural-log probabilities of the pieces and the end-of-text token."""
    counts = np.zeros(len(prior))
    log_weights = np.log(prior)
    for _ in range(iterations):
        counts = _expected_counts(
            word_counts.filter(col("trained") > 0), pieces, log_weights
        )
        log_weights = np.log(
            (counts + _PRIOR_STRENGTH * prior) / (counts.sum() + _PRIOR_STRENGTH)
        )
    end_prob = (n_train_docs + 1) / (counts.sum() + _PRIOR_STRENGTH + n_train_docs + 1)
    return log_weights + math.log1p(-end_prob), math.log(end_prob)


def _expected_counts(
    word_counts: DataFrame, pieces: Broadcast, log_weights: np.ndarray
) -> np.ndarray:
    def run_e_step(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(log_weights))
        for batch in batches.slice_batches(source, "word", _LATTICE_BYTES):
            lattice = Lattice(batch.column("word"), _trie(pieces.value), log_weights)
            total += lattice.expected_counts(batch.column("trained").to_numpy())
        yield pa.record_batch(
            [np.flatnonzero(total), total[total != 0]], ["piece", "expected"]
        )

    partial_counts = batches.map_batches(
        word_counts.select("word", "trained"), run_e_step, "piece long, expected double"
    )
    piece_totals = partial_counts.groupBy("piece").sum("expected").toArrow()
    counts = np.zeros(len(log_weights))
    counts[piece_totals.column(0).to_numpy()] = piece_totals.column(1).to_numpy()
    return counts


def _score_words(
    word_counts: DataFrame, pieces: Broadcast, log_weights: np.ndarray
) -> DataFrame:
    def score_batch(word_batch: pa.Array) -> list[np.ndarray]:
        return [Lattice(word_batch, _trie(pieces.value), log_weights).log_likelihoods()]

    scored = batches.with_computed_columns(
        word_counts,
        col("word"),
        score_batch,
        "log_likelihood double",
        limit=_LATTICE_BYTES,
    )
    return scored.withColumns(
        {"n_known": signum("trained"), "log_counts": log10(col("trained") + 1)}
    )


def _sum_frequent_word_scores(texts: DataFrame, frequent_scores: pa.Table) -> DataFrame:
    """Return each text's word count, the summed scores of its frequent words, and a list of its rare words."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        frequent_scores.combine_chunks()
    )

    def look_up_scores(text_batch: pa.Array) -> list[pa.Array | np.ndarray]:
        words = _words(text_batch)
        table = broadcast_scores.value
        table_indices = pc.index_in(words.distinct, value_set=table.column("word"))
        text_indices = batches.offsets_to_parent_indices(words.offsets)
        values = (
            table.column(name).take(table_indices).fill_null(0).to_numpy()[words.codes]
            for name in _SUM_COLUMNS
        )
        sums = [
            np.bincount(text_indices, weights, len(text_batch)).astype(float)
            for weights in values
        ]
        is_rare = table_indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
        rare_words = batches.to_list_array(
            words.distinct.take(words.codes[is_rare]),
            batches.lengths_to_offsets(is_rare)[words.offsets],
        )
        return [np.diff(words.offsets), *sums, rare_words]

    schema = f"n_words long, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}, rare array<string>"
    return batches.with_computed_columns(
        texts, col("text"), look_up_scores, schema, without=["text"]
    )


def score_documents(
    docs: DataFrame,
    vocabulary_path: str,
    training: Column,
    iterations: int = 2,
    lookup_slots: int = 2**21,
) -> DataFrame:
    """Fit the model on the rows where ``training`` is true, and score the full text of every document.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. Returns one row per
    input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (baseline log10 probability under add-one smoothed word counts) and ``score`` (log10 marginal
    probability under the subword model). With zero ``iterations`` or no training rows, the subword model uses the
    vocabulary's original weights.

    A null or empty text consists of the end-of-text token alone. Summing in log space keeps the scores of long texts
    finite. Duplicate rows are counted and scored separately, null ids are passed through, a null ``training`` is
    treated as false, other columns are ignored, and empty input gives empty output. ``lookup_slots`` limits the size of
    the broadcast table of frequent words and does not affect the result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        coalesce(training, lit(False)).alias("training"),
        batches.sanitize_text().alias("text"),
    )
    pieces, prior = read_pieces(HadoopPath(spark, vocabulary_path).read_bytes())
    pieces = spark.sparkContext.broadcast(pieces)
    with scratch_tables(spark) as store:
        partial_counts = batches.map_batches(
            texts.drop("doc_id"), _count_words, "word string, trained long, seen long"
        )
        word_counts = store(
            partial_counts.groupBy("word").agg(
                F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
            )
        )
        n_train_docs = texts.filter("training").count()
        totals = word_counts.agg(
            F.sum("trained"), count_if(col("trained") > 0), F.sum("seen")
        ).first()
        n_train_words, train_vocab_size, n_corpus_words = (
            total or 0 for total in totals
        )
        log_weights, end_log_prob = _fit_weights(
            word_counts, pieces, prior, n_train_docs, iterations
        )
        scores = store(_score_words(word_counts, pieces, log_weights))

        # The frequency threshold scales with a word's slot count, so the frequent words always fit in lookup_slots.
        is_frequent = col("seen") >= n_corpus_words / lookup_slots * ceil(
            octet_length("word") / _SLOT_BYTES
        )
        partial_scores = _sum_frequent_word_scores(
            texts, scores.filter(is_frequent).select("word", *_SUM_COLUMNS).toArrow()
        )
        partial_scores = store(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", explode("rare").alias("word"))
        rare_by_row = rare_words.join(
            scores.filter(~is_frequent).hint("shuffle_hash"), "word"
        ).groupBy("row")
        doc_scores = partial_scores.join(
            rare_by_row.agg(
                *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
            ),
            "row",
            "left",
        )
        n_known, log_counts, log_likelihood = (
            col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS
        )

        n_tokens = col("n_words") + 1
        n_train_tokens = n_train_words + n_train_docs
        end_known = min(n_train_docs, 1)
        base_score = (
            log_counts
            + math.log10(n_train_docs + 1)
            - n_tokens * math.log10(n_train_tokens + train_vocab_size + end_known + 1)
        )
        return materialize(
            doc_scores.select(
                "doc_id",
                "training",
                n_tokens.alias("n_tokens"),
                (n_known + end_known).cast("long").alias("n_known"),
                lit(n_train_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                ((log_likelihood + end_log_prob) / math.log(10)).alias("score"),
            )
        )

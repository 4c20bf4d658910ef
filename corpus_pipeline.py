"""Build packed training sequences from raw documents: filter by quality, deduplicate, redact, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve the input columns. Each result is materialized in the cluster's shared directory, so losing an executor only
requires recomputing its partitions of one stage.

Texts are never truncated. Extra columns pass through the first three stages regardless of their names, and empty input
produces empty output. Duplicate rows get the same score and are collapsed by near-duplicate removal; redaction and
packing do not deduplicate. The quality threshold is inclusive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from skyledger.folders import materialize
from skyledger.llm import (
    batches,
    jaccard_join,
    packing,
    personal_data,
    quality,
    queries,
    secret_scan,
    spans,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Documents without words are dropped."""
    score_col = batches.unique_column_name(docs, "score")
    scored_df = quality.score_quality(
        docs, queries.train_quality_model(spark, sf_dir), name=score_col
    )
    return scored_df.filter(col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest id per connected component.

    Null texts and texts without words never match, so they are all retained.
    """
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders and update ``n_chars``. Null and empty texts are unchanged."""
    credential_scanner = secret_scan.build_scanner(secret_scan.learn_identifiers(docs))
    redacted_df = spans.redact_texts(docs, personal_data.scan_all, credential_scanner)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_LENGTH
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces empty output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

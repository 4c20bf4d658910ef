"""Queries that run the operators with production settings on the tables in a corpus directory.

Each query is a function of ``(spark, data_dir)``. It reports digests in place of large outputs, which makes two runs
or two implementations easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from skyledger.llm import (
    byte_bpe,
    jaccard_join,
    language_model,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    url_filter,
    vector_dedup,
)
from skyledger.llm.batches import resolve_tokenizer_path, sanitize_text
from skyledger.operators.skew import join_salted, aggregate_salted
from skyledger.sources.tables import table_path

NUM_SHARDS = 16
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
MIN_QUALITY = 0.3
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity threshold of 0.9."""
    return vector_dedup.link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity over three-word shingles."""
    return jaccard_join.link_documents(read_texts(spark, data_dir), words=3, percent=90)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on a corpus, holding out a fifth of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    return quality.fit_quality_model(read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality.score_quality(
        read_texts(spark, data_dir),
        train_quality_model(spark, data_dir),
        keep_text=False,
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six sevenths of the corpus."""
    tokenizer_path = resolve_tokenizer_path("piece_bpe_32k.model")
    scored = language_model.score_documents(
        read_texts(spark, data_dir), tokenizer_path, training=~_in_fold(7, 2)
    )
    return scored.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size, co-locating identical texts."""
    sharded = sharding.shard_evenly(
        read_texts(spark, data_dir),
        NUM_SHARDS,
        text_crc32=crc32(sanitize_text().cast("binary")),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most ``SEQUENCE_LENGTH`` tokens, with token IDs and their checksum."""
    pieces = packing.tokenize_and_split(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json"),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
        by_word=True,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    return packing.pack_pieces(
        build_training_pieces(read_texts(spark, data_dir)).drop("ids"), SEQUENCE_LENGTH
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode_texts(
        read_texts(spark, data_dir), ranks_path, round_trip=True
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return doc_spans.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    return _build_span_report(
        personal_data.find_personal_data(read_texts(spark, data_dir)),
        personal_data.BASE_KINDS,
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets detected in each document, with counts and a digest of the base spans."""
    docs = read_texts(spark, data_dir)
    return _build_span_report(
        secret_scan.find_secrets(docs, secret_scan.learn_identifiers(docs)),
        secret_scan.BASE_KINDS,
    )


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` (low quality or toxic) for pages that match a labelled document.

    The ``doc_id`` join key is parsed from the leading digits of the URL's last path segment.
    """
    doc_id = regexp_extract(
        url_filter.extract_host_and_path()[1], r"/([0-9]++)[^/]*+/?\z", 1
    )
    doc_urls = (
        pages.select("url").distinct().withColumn("doc_id", doc_id.try_cast("long"))
    )
    doc_labels = labels.select(
        "doc_id", ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    )
    matched_labels = aggregate_salted(doc_urls, ["doc_id"], ["url"]).join(
        doc_labels, "doc_id"
    )
    return join_salted(doc_urls, matched_labels, ["doc_id"], ["url"]).select(
        "url", "is_bad"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict from the longest matching rule, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    url_labels = label_pages(pages, read_corpus_table(spark, data_dir, "labels"))
    return url_filter.classify_urls(pages, url_labels, URL_RULES).drop("url")

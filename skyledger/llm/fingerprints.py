"""Document fingerprinting using I-Match with lexicon randomization, implemented with built-in Spark functions only.

The lexicon contains the corpus terms within an inverse document frequency (IDF) range: stop words are uninformative,
and the rarest terms are mostly typos and noise. A text's distinct lexicon terms are sorted and hashed. Because a single
changed term changes that hash, the terms in each of 112 random subsets of the lexicon are hashed as well. The subsets
come in six sizes, so both short and long texts have some that are unaffected by an edit.

The lexicon may cover almost none of a text, either because its words are unique to it or because many near-duplicates
make them frequent. Each text therefore gets a second set of signatures over all terms, without IDF filtering. These
have separate ids, and terms outside the IDF range never affect the lexicon signatures.

A fingerprint is an array of signatures, each with its id in the most significant byte: 0 for the full lexicon, 1 to 112
for its subsets, and 128 to 240 for the unfiltered equivalents. Subsets containing none of the text's terms are omitted.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from skyledger.folders import materialize, scratch_tables
from skyledger.llm.batches import unique_column_name, sanitize_text
from skyledger.operators.skew import BROADCAST_ROWS, join_salted, aggregate_salted

# The hash space is split into 1024 equal ranges. Sixteen subsets cover 32 ranges each, sixteen cover 16, and so on.
_RANGE_BITS = 10
_SUBSET_WIDTHS = [width for width in (32, 16, 8, 4, 2, 1, 1) for _ in range(16)]
_SUBSET_OF_RANGE = tuple(
    subset_id for subset_id, width in enumerate(_SUBSET_WIDTHS, 1) for _ in range(width)
)
_HASH_BITS = 56
_ALL_TERMS_BAND_OFFSET = 128


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of selected term hashes, plus a single-row hash table of them if small enough to broadcast."""

    terms: DataFrame
    buckets: DataFrame | None


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _hash_terms(text_column: str) -> Column:
    """Return the distinct hashes of the text's lowercased alphanumeric terms."""
    words = regexp_extract_all(
        lower(sanitize_text(text_column)), lit(r"[\p{L}\p{N}]+"), 0
    )
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _deduplicate_texts(
    docs_df: DataFrame,
    write_scratch: Callable[[DataFrame], DataFrame],
    max_shipped: int,
) -> DataFrame:
    """Return the distinct texts. If at most ``max_shipped`` digests are duplicated, only their texts are shuffled."""
    texts_df = docs_df.select(sanitize_text().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    duplicate_digests_df = write_scratch(
        texts_df.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    if duplicate_digests_df.count() > max_shipped:
        return texts_df.distinct()
    unique_df, duplicates_df = (
        texts_df.join(broadcast(duplicate_digests_df), "digest", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct())


def build_lexicon(
    docs_df: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    max_shipped: int = BROADCAST_ROWS,
) -> Lexicon:
    """Build a lexicon of the terms that occur in multiple texts and have an IDF between ``min_idf`` and ``max_idf``.

    IDF is ``ln(texts / texts with the term)`` over all of ``docs_df``. Texts are deduplicated first, so duplicates do
    not affect the lexicon. A lexicon of up to ``max_shipped`` terms is broadcast to every task; a larger one is joined
    instead, with identical results.
    """
    spark = docs_df.sparkSession
    # Append a null sentinel term to every text so that the same aggregation also counts the texts.
    term = explode(array_append(_hash_terms("text"), lit(None).cast("long"))).alias(
        "term"
    )
    # In this block, shuffle data for the texts and full term counts is released once the recurring terms are written.
    with scratch_tables(spark) as write_scratch:
        doc_terms_df = _deduplicate_texts(docs_df, write_scratch, max_shipped).select(
            term
        )
        doc_freq_df = write_scratch(
            doc_terms_df.groupBy("term").count().filter(col("count") > 1)
        )
        num_docs = (
            doc_freq_df.filter(isnull("term")).agg(F.max("count")).first()[0] or 0
        )
        in_idf_range = isnotnull("term") & log(num_docs / col("count")).between(
            min_idf, max_idf
        )
        terms_df = materialize(doc_freq_df.filter(in_idf_range).select("term"))
    num_terms = terms_df.count()
    if num_terms > max_shipped:
        return Lexicon(terms_df, None)
    num_buckets = 1 + num_terms // 2
    bucketed_terms_df = terms_df.select(
        pmod("term", lit(num_buckets)).alias("id"), "term"
    )
    bucketed_terms_df = bucketed_terms_df.unionByName(
        spark.range(num_buckets), allowMissingColumns=True
    )
    buckets_df = bucketed_terms_df.groupBy("id").agg(
        collect_list("term").alias("terms")
    )
    hash_table = sort_array(collect_list(struct("id", "terms"))).getField("terms")
    return Lexicon(terms_df, materialize(buckets_df.agg(hash_table.alias("buckets"))))


def _signature(signature_id: Column, terms: Column) -> Column:
    digest = shiftrightunsigned(xxhash64(terms), 64 - _HASH_BITS)
    return shiftleft(signature_id.cast("long"), _HASH_BITS).bitwiseOR(digest)


def _subset_id(term: Column) -> Column:
    return expr(f"array{_SUBSET_OF_RANGE}")[
        shiftright(term, 64 - _RANGE_BITS) + 2 ** (_RANGE_BITS - 1)
    ]


def _subset_signatures(terms: Column, base_id: int) -> Column:
    """Return one signature per subset of the sorted ``terms``. A subset is a hash range, so its terms are adjacent."""

    def hash_runs(subset_ids: Column, offsets: Column) -> Column:
        return transform(
            F.slice(offsets, 1, greatest(size(offsets) - 1, lit(0))),
            lambda start, i: _signature(
                base_id + subset_ids[start],
                F.slice(terms, start + 1, offsets[i + 1] - start),
            ),
        )

    def hash_subsets(subset_ids: Column) -> Column:
        positions = sequence(lit(0), size(subset_ids))
        run_offsets = F.filter(
            positions, lambda i: ~get(subset_ids, i).eqNullSafe(get(subset_ids, i - 1))
        )
        return _evaluate_once(
            run_offsets, lambda offsets: hash_runs(subset_ids, offsets)
        )

    return _evaluate_once(transform(terms, _subset_id), hash_subsets)


def _fingerprint(all_terms: Column, lexicon_terms: Column) -> Column:
    def build_signatures(terms: Column, base_id: int) -> Column:
        return _evaluate_once(
            sort_array(terms),
            lambda sorted_terms: array_prepend(
                _subset_signatures(sorted_terms, base_id),
                _signature(lit(base_id), sorted_terms),
            ),
        )

    return concat(
        build_signatures(lexicon_terms, 0),
        build_signatures(all_terms, _ALL_TERMS_BAND_OFFSET),
    )


def with_fingerprints(
    docs_df: DataFrame,
    lexicon: Lexicon,
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add ``output_column`` containing the fingerprint of the full text in ``text_column``.

    A fingerprint has at most 226 signatures, regardless of text length. Null texts, empty texts and texts without
    letters or digits all share one fingerprint. Identical texts and duplicate rows get identical fingerprints, and
    empty input produces empty output. An existing ``output_column`` is replaced; all other columns are preserved,
    including nulls.
    """
    if lexicon.buckets is not None:

        def build_fingerprint(buckets: Column, terms: Column) -> Column:
            lexicon_terms = F.filter(
                terms,
                lambda term: array_contains(buckets[pmod(term, size(buckets))], term),
            )
            return _fingerprint(terms, lexicon_terms)

        # The scalar subquery is aliased once and then inlined, so tasks share the hash table without a copy per row.
        buckets_column = unique_column_name(docs_df, "_buckets")
        fingerprint = _evaluate_once(
            col(buckets_column),
            lambda buckets: _evaluate_once(
                _hash_terms(text_column),
                lambda terms: build_fingerprint(buckets, terms),
            ),
        )
        return (
            docs_df.withColumn(buckets_column, lexicon.buckets.scalar())
            .withColumn(output_column, fingerprint)
            .drop(buckets_column)
        )
    row_id_column = unique_column_name(docs_df, "_row")
    matched_column = unique_column_name(docs_df, "_chosen")
    indexed_df = materialize(
        docs_df.withColumn(row_id_column, monotonically_increasing_id())
    )
    doc_terms_df = indexed_df.select(
        row_id_column, explode(_hash_terms(text_column)).alias("term")
    )
    salted_lexicon_df = aggregate_salted(doc_terms_df, ["term"], [row_id_column]).join(
        lexicon.terms, "term"
    )
    matched_df = (
        join_salted(doc_terms_df, salted_lexicon_df, ["term"], [row_id_column])
        .groupBy(row_id_column)
        .agg(collect_list("term").alias(matched_column))
    )
    fingerprint = _fingerprint(
        _hash_terms(text_column), coalesce(matched_column, array().cast("array<long>"))
    )
    return (
        indexed_df.join(matched_df, row_id_column, "left")
        .withColumn(output_column, fingerprint)
        .drop(row_id_column, matched_column)
    )


def lexicon_signatures(fingerprint: Column) -> Column:
    """Return only the signatures built from lexicon terms, which are unaffected by stop words and typos."""
    return F.filter(
        fingerprint,
        lambda signature: shiftrightunsigned(signature, _HASH_BITS)
        < _ALL_TERMS_BAND_OFFSET,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of subsets whose lexicon or unfiltered signatures match.

    Only subsets in which at least one of the texts has terms are counted. Identical texts score 1.
    """

    def count_subsets(signatures: Column) -> Column:
        subset_ids = transform(
            signatures,
            lambda signature: shiftrightunsigned(signature, _HASH_BITS)
            % _ALL_TERMS_BAND_OFFSET,
        )
        return size(array_distinct(subset_ids))

    return count_subsets(array_intersect(left, right)) / count_subsets(
        concat(left, right)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, lambda signature: F.hex(signature)), " ")

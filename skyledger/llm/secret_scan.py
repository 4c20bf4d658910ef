"""Secret detection using compression-based novelty scores from a Zstandard dictionary compressor.

A value in a sensitive context may be a credential, but is more often a variable name or a placeholder. Those consist
of common words or repeat the surrounding code, so they compress well with a dictionary that contains both.
The dictionary is built from identifier words, which can be learned from the corpus, and from the full text with the
candidates removed. A candidate is reported if its compressed size is close to that of a random string.

Three base rules report their matches regardless of novelty: ``assign`` (six or more characters assigned to a
password, secret, token or API key), ``access`` (an AWS access key id) and ``hex`` (24 or more hex digits). Additional
secrets detected by novelty scoring have the kind ``novel``.
"""

import random
import re
import string
from bisect import bisect_right
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from skyledger.llm.batches import sanitize_text, with_computed_columns
from skyledger.llm.spans import SPANS_DDL, Scanner, Span, to_span_array

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")
MIN_NOVELTY = 0.85

# Common words in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account admin api application auth authentication authorization base bearer cache certificate change client
    config configuration connection context credentials current data database default demo development dummy enter
    environ environment example fake file from generate get getenv goes header here host identifier insert key load
    local login manager master name none null options params password path placeholder private process production
    property provider public read redacted refresh replace request response sample secret secure self server service
    session settings signing storage store string temporary test this token undefined user username value variable
    vault with your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_AWS_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=~!@#$%^&*-]"
# Sensitive contexts. Each pattern has a single capture group, which holds the candidate.
_CANDIDATE_PATTERNS = (
    r"(?i:pass|pwd|secret|token|key|credential|auth|signature|session|cookie|dsn)[A-Za-z0-9_.-]{0,32}"
    rf"""["']?[ \t]{{0,8}}(?::=|=>|[:=])[ \t]{{0,8}}["']?({_VALUE_CHAR_PATTERN}{{12,}})""",
    r"(?i:bearer|basic) ([A-Za-z0-9+/_.=-]{16,})",
    r"://[A-Za-z0-9_.-]{1,64}:([A-Za-z0-9+_.=~!$%^&*-]{8,})@",
    r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ)[A-Za-z0-9_.-]{16,})",
    r"PRIVATE KEY-----\s{1,8}((?:[A-Za-z0-9+/=]{16,}\s{0,2})+)",
)
_BASE_RULES = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in zip(
        BASE_KINDS, (_ASSIGNMENT_PATTERN, _AWS_ACCESS_KEY_PATTERN, _HEX_PATTERN)
    )
}
_CANDIDATE_RULES = [re.compile(pattern, re.ASCII) for pattern in _CANDIDATE_PATTERNS]
_ANY_RULE_PATTERN = "|".join(
    f"(?:{pattern})"
    for pattern in (
        _ASSIGNMENT_PATTERN,
        _AWS_ACCESS_KEY_PATTERN,
        _HEX_PATTERN,
        *_CANDIDATE_PATTERNS,
    )
)
# A word within a dotted, snake_case or camelCase identifier.
_IDENTIFIER_PART_PATTERN = (
    r"(?<=[a-z][._])[A-Za-z][a-z]{2,23}+(?![a-z0-9])"
    r"|(?<![A-Za-z0-9])[A-Za-z][a-z]{2,23}+(?=[._][A-Za-z]|[A-Z][a-z]{2})"
    r"|(?<=[a-z]{3})[A-Z][a-z]{2,23}+(?![a-z0-9])"
)
_IDENTIFIER_BOUNDARY_PATTERN = r"[a-z](?:[._][A-Za-z]|[A-Z])"
# A known suffix appended to each candidate. It keeps block header overhead out of the candidate's compressed size, and
# keeps the candidate's last word out of the final bytes, where Zstandard does not search for matches.
_SUFFIX_BYTES = bytes(range(128, 160))
# The alphabets that keys are drawn from for each character class, smallest first.
_ALPHABETS = (
    (string.digits,),
    ("abcdef", string.ascii_lowercase),
    ("ABCDEF", string.ascii_uppercase),
)


def learn_identifiers(docs: DataFrame, max_words: int = 4096) -> list[str]:
    """Return ``IDENTIFIER_WORDS`` plus the top ``max_words`` identifier words by document frequency (at least two).

    Every text is scanned in full, and ties are broken alphabetically. Null texts and other columns are ignored.
    """
    code_docs = docs.select(sanitize_text().alias("text")).filter(
        col("text").rlike(_IDENTIFIER_BOUNDARY_PATTERN)
    )
    parts = transform(
        regexp_extract_all("text", lit(_IDENTIFIER_PART_PATTERN), 0),
        lambda part: lower(part),
    )
    doc_counts = (
        code_docs.select(explode(array_distinct(parts)).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        doc_counts.filter(col("count") > 1)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    return list(
        dict.fromkeys([*IDENTIFIER_WORDS, *(row.word for row in top_words.collect())])
    )


def random_like(candidate: str) -> str:
    """Return a deterministic pseudorandom string with the candidate's length, alphabet and punctuation."""
    used_chars = set(candidate)
    alphabet = "".join(
        next(
            option
            for option in char_class
            if used_chars & set(char_class[-1]) <= set(option)
        )
        for char_class in _ALPHABETS
        if used_chars & set(char_class[-1])
    )
    rng = random.Random(len(candidate))
    return "".join(
        rng.choice(alphabet) if character in alphabet else character
        for character in candidate
    )


@lru_cache(maxsize=2)
def identifier_dictionary(identifiers: tuple[str, ...]) -> bytes:
    """Build a Zstandard dictionary of the words, with entropy tables trained on identifiers generated from them.

    The tables make unseen words compress better than random letters. More content can be appended to the result.
    """
    rng = random.Random(0)
    words = [word for word in (*identifiers, *IDENTIFIER_WORDS) if word.isalpha()]
    styles = [
        ("_", str.lower),
        (".", str.lower),
        ("-", str.lower),
        ("", str.capitalize),
    ]
    samples = [
        separator.join(map(case_fn, rng.choices(words, k=400))).encode()
        for separator, case_fn in 8 * styles
    ]
    joined_words = "_".join(reversed(identifiers))
    trained_dict = zstandard.train_dictionary(512, samples, k=32, d=6, steps=1, level=1)
    return (
        trained_dict.as_bytes()
        + f"{joined_words.upper()} {joined_words.title()} {joined_words}".encode()
    )


class NoveltyScorer:
    """Scores strings by their compressed size, using ``identifiers`` and ``code`` as the dictionary."""

    def __init__(self, code: str, identifiers: Sequence[str] = IDENTIFIER_WORDS):
        dict_bytes = (
            identifier_dictionary(tuple(identifiers)) + code.encode() + _SUFFIX_BYTES
        )
        size_hints = {"source_size": 64, "dict_size": len(dict_bytes)}
        params = zstandard.ZstdCompressionParameters.from_level(
            19, min_match=3, **size_hints
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_FULLDICT
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        self._tail_bytes = len(self._compressor.compress(_SUFFIX_BYTES))

    def marginal_bytes(self, text: str) -> int:
        return (
            len(self._compressor.compress(text.encode() + _SUFFIX_BYTES))
            - self._tail_bytes
        )

    def novelty(self, candidate: str) -> float:
        """Return the compressed size relative to a random string's: about 1 for a key, less for an identifier."""
        return self.marginal_bytes(candidate) / max(
            self.marginal_bytes(random_like(candidate)), 1
        )


def _remove_substrings(text: str, substrings: Collection[str]) -> str:
    """Remove all occurrences of any number of substrings from ``text`` in a single pass."""
    automaton = ahocorasick.Automaton()
    parts = []
    cursor = 0
    for substring in substrings:
        automaton.add_word(substring, len(substring))
    automaton.make_automaton()
    for start, end in sorted(
        (last + 1 - length, last + 1) for last, length in automaton.iter(text)
    ):
        parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_base_spans(text: str) -> Iterator[Span]:
    for kind, rule in _BASE_RULES.items():
        for match in rule.finditer(text):
            if kind != "assign" or len(match[1]) >= 6:
                yield Span(kind, *match.span(), True)


def scan_text(
    text: str,
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
    min_novelty: float = MIN_NOVELTY,
) -> list[Span]:
    """Return the spans of secrets in ``text``, sorted by start offset and then in ``KINDS`` order."""
    spans = sorted(_find_base_spans(text), key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = [0, *accumulate((span.end for span in spans), max)]
    candidate_ranges = {
        (match.start(1), match.start(1) + len(match[1].rstrip()))
        for rule in _CANDIDATE_RULES
        for match in rule.finditer(text)
    }
    candidates = {
        (start, end): text[start:end]
        for start, end in sorted(
            candidate_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        )
        if end > max_ends[bisect_right(starts, start)]
        and any(map(str.isalnum, text[start:end]))
    }
    if candidates:
        # Remove every occurrence of the candidates so that a repeated key cannot compress against its own copy.
        scorer = NoveltyScorer(
            _remove_substrings(text, set(candidates.values())), identifiers
        )
        last_reported_end = 0
        for (start, end), candidate in candidates.items():
            if end > last_reported_end and scorer.novelty(candidate) >= min_novelty:
                spans.append(Span("novel", start, end, False))
                last_reported_end = end
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def build_scanner(
    identifiers: Sequence[str] = IDENTIFIER_WORDS, min_novelty: float = MIN_NOVELTY
) -> Scanner:
    """Return a scanner that applies :func:`scan_text` to a batch of texts."""

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        # Prefilter with one linear pass of the combined pattern, so that most texts skip the individual rules.
        has_match = pc.match_substring_regex(texts, _ANY_RULE_PATTERN).to_pylist()
        return [
            scan_text(text.as_py(), identifiers, min_novelty) if hit else []
            for text, hit in zip(texts, has_match)
        ]

    return scan_batch


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace ``text`` with ``spans``: the ``kind``, ``start``, ``end`` and ``base`` of every detected secret.

    A candidate is reported if no other span contains it and its compressed size is at least ``min_novelty`` times that
    of a random string, given the rest of the text and the ``identifiers``. For source code, get ``identifiers`` from
    :func:`learn_identifiers`. Spans with the same start are in ``KINDS`` order. Null and empty texts have no spans, and
    long texts are not truncated. Rows, including duplicates, are scanned independently without a shuffle, so empty
    input returns no rows. Other columns are preserved, including nulls, but an existing ``spans`` column is replaced.
    """
    scan_batch = build_scanner(identifiers, min_novelty)
    fields = f"spans {SPANS_DDL}"
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [to_span_array(scan_batch(texts))],
        fields,
        without=["text"],
    )

"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, colons, URL schemes and keywords that
precede an identifier. At each anchor a small parser expands to the value's boundaries and validates it. Parsers never
backtrack over consumed input, so the runtime is linear in the text length.

The base kinds are ``email``, ``ip`` (four octets up to 255), ``card`` (16 to 19 digits that pass the Luhn check) and
``phone`` (a plus sign and 8 to 15 digits). Each takes the longest match of its pattern and discards it if invalid.
The other kinds cover cases those rules miss:

- ``mailbox``: an email address with ``[at]`` or ``(at)`` for the at-sign, or with accented letters in its local part
- ``login``: the username and password in a URL
- ``telephone``: a number after a keyword, or an international number followed by extra digits
- ``account``: a number after a keyword, a card number adjacent to other digits, or a 15-digit card number
- ``ipv6``: an address with at least three groups
- ``iban``, ``ssn``: valid values that follow their keywords
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date
from functools import cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.batches import sanitize_text, with_computed_columns
from skyledger.llm.spans import SPANS_DDL, Span, redact_texts, to_span_array

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "mailbox", "login", "telephone", "account", "iban", "ssn", "ipv6")

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
# Adds non-ASCII Latin, Greek and Cyrillic letters. Scripts without spaces would also match the preceding sentence.
_UNICODE_LOCAL_PART_CHARS = _LOCAL_PART_CHARS | set(
    filter(str.isalpha, map(chr, range(0xC0, 0x530)))
)
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("._~%!$&*+;=:-")
_KEYWORD_SEPARATORS = frozenset(" \t:#=.\"'")
_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "sftp://",
    "ssh://",
    "smtp://",
    "imap://",
    "ldap://",
)
_FILLER_WORDS = ("number", "no", "nr")


def _skip(text: str, at: int, allowed: frozenset) -> int:
    """Return the first position at or after ``at`` whose character is not in ``allowed``."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _skip_back(text: str, at: int, allowed: frozenset, floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _find_char_groups(
    text: str, at: int, allowed: frozenset, separators: tuple[str, ...], most: int = -1
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each run of ``allowed`` characters from ``at``, delimited by single separators."""
    groups = []
    while len(groups) != most and (end := _skip(text, at, allowed)) > at:
        groups.append((at, end))
        separator = next(
            (separator for separator in separators if text.startswith(separator, end)),
            None,
        )
        if separator is None:
            break
        at = end + len(separator)
    return groups


def _extract_digits(text: str) -> str:
    return "".join(character for character in text if character in _DIGITS)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


# A parser takes the text, its anchor's start and end, and the offset it has already consumed up to (``floor``). It
# returns the new consumed offset and the matched spans.
ParseResult = tuple[int, list[Span]]


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _skip_back(text, start, _LOCAL_PART_CHARS, floor)
    labels = (
        _find_char_groups(text, end, _DOMAIN_LABEL_CHARS, (".",))
        if local_start < start
        else []
    )
    return (
        (labels[-1][1], [Span("email", local_start, labels[-1][1], True)])
        if len(labels) > 1
        else (floor, [])
    )


def _parse_unicode_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _skip_back(text, start, _UNICODE_LOCAL_PART_CHARS, floor)
    labels = (
        []
        if text[local_start:start].isascii()
        else _find_char_groups(text, end, _DOMAIN_LABEL_CHARS, (".",))
    )
    return (
        (labels[-1][1], [Span("mailbox", local_start, labels[-1][1], False)])
        if len(labels) > 1
        else (end, [])
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_end = _skip_back(text, start, frozenset(" "), floor)
    local_start = _skip_back(text, local_end, _LOCAL_PART_CHARS, floor)
    dots = (" [dot] ", " (dot) ", "[dot]", "(dot)", ".")
    labels = (
        _find_char_groups(
            text, _skip(text, end, frozenset(" ")), _DOMAIN_LABEL_CHARS, dots
        )
        if local_start < local_end
        else []
    )
    return (
        (labels[-1][1], [Span("mailbox", local_start, labels[-1][1], False)])
        if len(labels) > 1
        else (end, [])
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    groups = _find_char_groups(text, start, _DIGITS, (".",), most=4)
    octets = [
        text[group_start:group_end].lstrip("0") for group_start, group_end in groups
    ]
    is_valid = len(groups) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return groups[-1][1], [Span("ip", start, groups[-1][1], True)] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    match_start = _skip_back(text, start, _IPV6_CHARS, floor)
    stop = _skip(text, end, _IPV6_CHARS)
    # Exclude a leading label such as "node:" and a trailing colon from the address.
    if text[match_start - 1 : match_start].isalnum():
        match_start = text.index(":", match_start) + 1
    address = (
        text[match_start:stop]
        if text.endswith("::", match_start, stop)
        else text[match_start:stop].removesuffix(":")
    )
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return stop, []
    is_plausible = (
        sum(map(bool, address.split(":"))) >= 3 and not text[stop : stop + 1].isalnum()
    )
    return stop, (
        [Span("ipv6", match_start, match_start + len(address), False)]
        if is_plausible
        else []
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    groups = _find_char_groups(text, start, _DIGITS, (" ", "-"))
    end = groups[-1][1]
    if _is_card(_extract_digits(text[start:end])):
        return end, [Span("card", start, end, True)]
    return end, list(_find_card_spans(text, groups))


def _find_card_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield card number spans in digit groups: a single group, or four 4-digit groups with no adjacent 4-digit group.

    A 15-digit number, contiguous or grouped 4-6-5, also matches if it starts with 34 or 37.
    """
    sizes = [0, *(end - start for start, end in groups), 0]
    for index, (start, end) in enumerate(groups):
        if sizes[index + 1 : index + 5] == [4] * 4 and 4 not in (
            sizes[index],
            sizes[index + 5],
        ):
            end = groups[index + 3][1]
        elif sizes[index + 1 : index + 4] == [4, 6, 5]:
            end = groups[index + 2][1]
        digits = _extract_digits(text[start:end])
        if _is_card(digits) or (
            len(digits) == 15
            and digits.startswith(("34", "37"))
            and _passes_luhn(digits)
        ):
            yield Span("account", start, end, False)


def _find_phone_prefix_end(text: str, start: int, end: int, least: int) -> int | None:
    """Return the end of the longest run of space-separated parts from ``start`` with ``least`` to 15 digits."""
    match_end, digit_count, offset = None, 0, start
    for part in text[start:end].split(" "):
        digit_count += len(_extract_digits(part))
        if digit_count > 15 or (match_end and part.count(".") == 3):
            break
        if digit_count >= least and _extract_digits(part):
            match_end = offset + len(part.rstrip("().-"))
        offset += len(part) + 1
    return match_end


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    stop = _skip_back(text, _skip(text, end, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, end)
    if 8 <= len(_extract_digits(text[start:stop])) <= 15:
        return stop, [Span("phone", start, stop, True)]
    prefix_end = _find_phone_prefix_end(text, start, stop, least=8)
    return stop, [Span("telephone", start, prefix_end, False)] if prefix_end else []


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> ParseResult:
    stop = _skip(text, end, _USER_INFO_CHARS)
    return stop, (
        [Span("login", end, stop, False)]
        if stop > end and text.startswith("@", stop)
        else []
    )


def _is_date(text: str, at: int) -> bool:
    """Return whether a calendar date from 1900 to 2099 starts at ``at``, with the year first or last."""
    parts = [
        text[start:end]
        for start, end in _find_char_groups(text, at, _DIGITS, ("-", "."), most=4)
    ]
    parts = parts[::-1] if list(map(len, parts)) == [2, 2, 4] else parts
    try:
        return (
            list(map(len, parts)) == [4, 2, 2]
            and 1900 <= date(*map(int, parts)).year < 2100
        )
    except ValueError:
        return False


def _find_telephone_end(text: str, at: int) -> int | None:
    return (
        None
        if _is_date(text, at)
        else _find_phone_prefix_end(text, at, _skip(text, at, _PHONE_CHARS), least=7)
    )


def _find_account_end(text: str, at: int) -> int | None:
    groups = _find_char_groups(text, at, _DIGITS, (" ", "-"), most=6)
    return (
        groups[-1][1]
        if groups and 8 <= len(_extract_digits(text[at : groups[-1][1]])) <= 20
        else None
    )


def _find_iban_end(text: str, at: int) -> int | None:
    iban = ""
    for start, end in _find_char_groups(text, at, _ALPHANUMERIC, (" ",), most=9):
        iban += text[start:end]
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return end
    return None


def _find_ssn_end(text: str, at: int) -> int | None:
    groups = _find_char_groups(text, at, _DIGITS, (" ", "-"), most=3)
    if [end - start for start, end in groups] not in ([3, 2, 4], [9]):
        return None
    digits = _extract_digits(text[at : groups[-1][1]])
    is_valid = (
        "001" <= digits[:3] < "900"
        and digits[:3] != "666"
        and int(digits[3:5])
        and int(digits[5:])
    )
    return groups[-1][1] if is_valid else None


def _parse_after_keyword(
    kind: str,
    value_end: Callable[[str, int], int | None],
    text: str,
    start: int,
    end: int,
    floor: int,
) -> ParseResult:
    """Parse the value following a keyword, provided the keyword matches as a whole word."""
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalpha():
        return floor, []
    pos = _skip(text, end, _KEYWORD_SEPARATORS)
    filler = next(
        (word for word in _FILLER_WORDS if text[pos : pos + len(word)].lower() == word),
        "",
    )
    # Only skip whole filler words, because Norwegian IBANs start with "NO".
    if filler and not text[pos + len(filler) : pos + len(filler) + 1].isalnum():
        pos = _skip(text, pos + len(filler), _KEYWORD_SEPARATORS)
    stop = value_end(text, pos)
    return (stop, [Span(kind, pos, stop, False)]) if stop else (floor, [])


_ANCHORS_BY_PARSER = {
    _parse_email: ["@"],
    _parse_unicode_email: ["@"],
    _parse_obfuscated_email: ["[at]", "(at)"],
    _parse_ipv4: list(string.digits),
    _parse_ipv6: [
        anchor for digit in string.digits for anchor in (f"{digit}:", f":{digit}")
    ],
    _parse_card: list(string.digits),
    _parse_phone: [f"+{digit}" for digit in string.digits],
    _parse_url_credentials: _SCHEMES,
    partial(_parse_after_keyword, "telephone", _find_telephone_end): [
        "tel:",
        "tel.",
        "phone",
        "telephone",
        "mobile",
        "fax",
    ],
    partial(_parse_after_keyword, "account", _find_account_end): [
        "account",
        "acct",
        "routing",
        "passport",
        "card number",
    ],
    partial(_parse_after_keyword, "iban", _find_iban_end): ["iban"],
    partial(_parse_after_keyword, "ssn", _find_ssn_end): ["ssn", "social security"],
}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser, anchors in _ANCHORS_BY_PARSER.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def scan(text: str, lowered: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by ``KINDS`` order, then start. ``lowered`` is its ASCII lowercase."""
    consumed, spans = defaultdict(int), []
    for last_index, (length, parsers) in _build_automaton().iter(lowered):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= consumed[parser]:
                consumed[parser], matches = parser(
                    text, start, last_index + 1, consumed[parser]
                )
                spans += matches
    # Deduplicate spans with identical offsets, preferring base rule matches.
    extra_spans_by_range = {
        (span.start, span.end): span for span in spans if not span.base
    }
    for span in spans:
        if span.base:
            extra_spans_by_range.pop((span.start, span.end), None)
    spans = [span for span in spans if span.base] + list(extra_spans_by_range.values())
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def scan_all(texts: pa.Array) -> list[list[Span]]:
    """Apply :func:`scan` to a batch of texts."""
    return list(map(scan, texts.to_pylist(), pc.ascii_lower(texts).to_pylist()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``spans``: the ``kind``, ``start``, ``end`` and ``base`` of every PII match.

    Null and empty texts have no spans, and long texts are never truncated. Spans of different kinds may overlap; for
    identical offsets, the base span is kept. Rows, including duplicates, are scanned independently without a shuffle,
    so empty input gives empty output. Other columns pass through unchanged, except an existing ``spans`` column.
    """
    fields = f"spans {SPANS_DDL}"
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [to_span_array(scan_all(texts))],
        fields,
        without=["text"],
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every ``find_personal_data`` match in ``text`` with a placeholder such as ``[EMAIL]``.

    All rows are kept. Other columns, null texts and texts without matches are unchanged.
    """
    return redact_texts(docs, scan_all)

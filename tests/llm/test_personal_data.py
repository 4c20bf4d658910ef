"""All addresses, numbers and credentials in this module are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.personal_data import find_personal_data, redact_personal_data, scan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    *"aZ@@..--++ ()%_0125é",
    "255",
    "256",
    "1.2",
    "0007",
    CARD_NUMBER,
    "4111 1111",
    "+1 (555) ",
    "b.org",
    "\n",
]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def by_patterns(text: str) -> list[tuple]:
    return [
        (kind, *m.span(), True)
        for kind, (pattern, is_valid) in RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [span for span in scan(text, text.lower()) if span.base] == by_patterns(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "write to ann.lee [at] mail [dot] example today",
            [("mailbox", "ann.lee [at] mail [dot] example")],
        ),
        ("see HTTPS://ann:pw12@localhost/a", [("login", "ann:pw12")]),
        ("Phone: (555) 010-4477.", [("telephone", "(555) 010-4477")]),
        (
            f"+1 (555) 010-4477 {CARD_NUMBER}",
            [("telephone", "+1 (555) 010-4477"), ("account", CARD_NUMBER)],
        ),
        (
            "+1 (555) 010-4477 10.0.0.1 and",
            [("ip", "10.0.0.1"), ("telephone", "+1 (555) 010-4477")],
        ),
        ("Account no. 0012-3456-78, please", [("account", "0012-3456-78")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120")]),
        (f"card number {CARD_NUMBER}", [("card", CARD_NUMBER)]),
        (
            "IBAN GB83 WEST 1234 5698 7654 32, ssn 000-12-3456, accounts 12345678, saxophone 5550104477",
            [],
        ),
        (
            "to jöhn@example.org",
            [("email", "hn@example.org"), ("mailbox", "jöhn@example.org")],
        ),
        ("to josé@example.org", [("mailbox", "josé@example.org")]),
        (
            "from [2001:db8::7334]:80, node:fe80::1:2: down",
            [("ipv6", "2001:db8::7334"), ("ipv6", "fe80::1:2")],
        ),
        (
            "378282246310005 or 3782 822463 10005",
            [("account", "378282246310005"), ("account", "3782 822463 10005")],
        ),
        (
            "mobile 2019-03-12, fax 12.03.2019, at 12:30:45, items[1::2], 00:1a:2b:3c:4d:5e, 378282246310006",
            [],
        ),
        (
            "meet (at) noon, https://example.org/a, version 4.0.1, 4111111111111112, 1.2.3.256",
            [],
        ),
    ],
)
def test_extended_rules_detect_expected_spans(text, found):
    assert [
        (span.kind, text[span.start : span.end]) for span in scan(text, text.lower())
    ] == found


def test_scans_full_text_with_code_point_offsets(spark):
    long_texts = [
        "🙂İ " * 300_000 + "a@b.org",
        "1" * 200_000,
        "1 " * 100_000,
        "a@" * 100_000,
        "+1" * 50_000,
        "1." * 100_000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "10.0.0.1"),
        (None, "10.0.0.1"),
    ]
    result = find_personal_data(documents(spark, rows, ["spans"])).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    expected_counts = [0] * len(EDGE_CASE_TEXTS) + [1, 0, 0, 0, 0, 25_000, 1, 1]
    assert [len(row.spans) for row in result] == expected_counts
    assert tuple(result[len(EDGE_CASE_TEXTS)].spans[0]) == (
        "email",
        900_000,
        900_007,
        True,
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction_only_replaces_personal_data(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"é a@10.0.0.1, {CARD_NUMBER} {CARD_NUMBER}; +1 (555) 010-4477."),
    ]
    docs = documents(spark, rows, ["spans"])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *EDGE_CASE_TEXTS,
        "é [EMAIL], [ACCOUNT] [ACCOUNT]; [PHONE].",
    ]

"""All keys and passwords in this module are synthetic test data."""

import random
import re
import string
import sysconfig
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.secret_scan import (
    IDENTIFIER_WORDS,
    NoveltyScorer,
    find_secrets,
    learn_identifiers,
    scan_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

TEXT_FRAGMENTS = [
    *"\"' :=\nxZ-é",
    "password",
    "PassWd",
    "ſecret",
    "token",
    "API_key",
    "apikey",
    "AKIA",
    "ABCDEFG8",
    "0123abcd",
    "beef",
]
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def by_patterns(text: str) -> list[tuple]:
    matches = (
        (kind, m)
        for kind, (pattern, group, min_length) in RULES.items()
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    )
    return sorted(
        ((kind, *match.span(), True) for kind, match in matches),
        key=lambda span: span[1],
    )


def novel(text: str) -> list[str]:
    return [text[span.start : span.end] for span in scan_text(text) if not span.base]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    assert [span for span in scan_text(text) if span.base] == by_patterns(text)


@pytest.mark.parametrize(
    "place",
    [
        'signing_key = "{}"',
        "Authorization: Bearer {}",
        "postgres://app:{}@db/x",
        "auth: {0}\nauth: {0}",
        "PRIVATE KEY-----\n{}\n-",
    ],
)
def test_detects_generated_keys(place):
    rng = random.Random(5)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 200))
        )
        for _ in range(100)
    ]
    assert sum(key in novel(place.format(key)) for key in keys) >= 99


@pytest.mark.parametrize(
    "text",
    [
        "signing_key = settings.default_signing_key",
        "auth_header: YOUR_ACCESS_TOKEN_GOES_HERE",
        "session_id = xxxxxxxxxxxxxxxxxxxxxxxx",
        "def qzvwuplnth_jrk(): ...\nkey_fn = qzvwuplnth_jrk_v2",
        "import operator\nrows.sort(key=operator.attrgetter('name'))",
        "import functools\nkey_maker = functools.partial(max)",
        "import os.path\nnames.sort(key=os.path.normcase)",
        "self.headers = {}\nauthorization = self.headers.get('a')",
        "The checksum was Zk3jQ9xLmP2vB7nWc4Rt.",
    ],
)
def test_ignores_identifiers_placeholders_and_non_secret_contexts(text):
    assert novel(text) == []


@pytest.mark.parametrize(
    "alphabet", [string.digits + "ABCDEF", string.ascii_letters + string.digits + "+/"]
)
def test_novelty_is_unseen_fraction_of_full_candidate(alphabet):
    seen, unseen = (
        "".join(random.Random(seed).choices(alphabet, k=3000)) for seed in (1, 2)
    )
    scorer = NoveltyScorer(f"blob = {seen}")
    for candidate, expected in [
        (unseen, 1),
        (unseen[:1500] + seen[:1500], 1 / 2),
        (unseen[:750] * 4, 1 / 4),
        (seen, 0),
    ]:
        assert scorer.novelty(candidate) == pytest.approx(expected, abs=0.05)


def test_detects_keys_injected_into_real_code_with_high_recall_and_precision(spark):
    rng, rows, injected = random.Random(7), [], set()
    for doc_id, path in enumerate(
        sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    ):
        lines = path.read_text().splitlines()
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        lines.insert(rng.randint(0, len(lines)), f'signing_key = "{key}"')
        rows.append((doc_id, "\n".join(lines)))
        injected.add(key)
    docs = documents(spark, rows)
    result = find_secrets(docs, learn_identifiers(docs)).collect()
    detected = {
        rows[row.doc_id][1][span.start : span.end]
        for row in result
        for span in row.spans
        if not span.base
    }
    assert len(detected & injected) >= 0.99 * len(injected) and len(
        detected & injected
    ) >= 0.97 * len(detected)


def test_learns_identifier_words_shared_by_multiple_documents(spark):
    texts = [
        "zebra_count and quokka.wombat()",
        "getZebra, wombat_x and numbat_x",
        "Zebra_x and quokka. Numbat",
        None,
    ]
    docs = documents(spark, enumerate(texts), ["word", "count"])
    assert learn_identifiers(docs) == [*IDENTIFIER_WORDS, "zebra", "wombat"]
    assert learn_identifiers(docs, max_words=1) == [*IDENTIFIER_WORDS, "zebra"]
    assert learn_identifiers(documents(spark, [])) == IDENTIFIER_WORDS


def test_scans_full_text_with_code_point_offsets(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂 " * 300_000 + "Token: abcdef",
        "f" * 300_000,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "token=abcdef"), (None, "token=abcdef")]
    result = find_secrets(documents(spark, rows, ["spans"])).collect()
    assert [(row.doc_id, [tuple(span) for span in row.spans]) for row in result] == [
        (doc_id, scan_text(text or "")) for doc_id, text in rows
    ]
    assert tuple(result[len(EDGE_CASE_TEXTS)].spans[0]) == (
        "assign",
        600_000,
        600_013,
        True,
    )
    assert find_secrets(documents(spark, [])).collect() == []

"""Test registered domain extraction with a public suffix list. The list and hosts are synthetic test data."""

from itertools import product

from skyledger.folders import HadoopPath
from skyledger.llm.url_filter import compute_host_reputation, read_public_suffixes

SUFFIX_LIST = """// A comment
a

B.A  with words after it
*.b
!a.b
*.c.a
!b.c.a
c.c.c
bücher.c
"""


def count_suffix_labels(labels: tuple[str, ...], rules: list[str]) -> int:
    def matches_host(rule: str) -> bool:
        parts = rule.lstrip("!").split(".")
        return len(parts) <= len(labels) and all(
            part in ("*", label) for part, label in zip(parts[::-1], labels[::-1])
        )

    prevailing_rule = max(
        filter(matches_host, [*rules, "*"]),
        key=lambda rule: (rule.startswith("!"), rule.count(".")),
    )
    return prevailing_rule.count(".") + (not prevailing_rule.startswith("!"))


def test_wildcard_exception_and_punycode_rules_match_reference(spark, tmp_path):
    (tmp_path / "suffixes.dat").write_text(SUFFIX_LIST, "utf-8")
    rules = read_public_suffixes(HadoopPath(spark, str(tmp_path / "suffixes.dat")))
    assert rules == [
        "!a.b",
        "!b.c.a",
        "*.b",
        "*.c.a",
        "a",
        "b.a",
        "bücher.c",
        "c.c.c",
        "xn--bcher-kva.c",
    ]

    hosts = [labels for count in range(1, 6) for labels in product("abc", repeat=count)]
    hosts += [("shop", "bücher", "c"), ("www", "shop", "xn--bcher-kva", "c")]
    outcomes_df = spark.createDataFrame(
        [(f"http://{'.'.join(labels)}/", True) for labels in hosts], ["url", "is_bad"]
    )
    result = (
        compute_host_reputation(outcomes_df.coalesce(1), suffixes=rules)
        .select("host", "domain", "suffix")
        .collect()
    )
    suffix_lengths = ((labels, count_suffix_labels(labels, rules)) for labels in hosts)
    expected = (
        tuple(map(".".join, (labels, labels[-count - 1 :], labels[-count:])))
        for labels, count in suffix_lengths
    )
    assert sorted(map(tuple, result)) == sorted(expected)

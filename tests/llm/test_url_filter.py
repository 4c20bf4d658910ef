"""Tests for URL rules and host reputation. All hosts, pages and labels are synthetic."""

import re
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from skyledger import folders
from skyledger.llm import queries
from skyledger.llm.url_filter import (
    Rule,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)


def make_labelled_pages(spark, counts: dict[str, tuple[int, int]]):
    """Build labelled pages from per-host (bad, total) counts, plus one unlabelled page so every host appears."""
    rows = [
        (f"https://{host}/{n}", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    rows += [(f"https://{host}/", None) for host in counts]
    columns = {
        "url": pa.array([url for url, _ in rows], pa.string()),
        "is_bad": [is_bad for _, is_bad in rows],
    }
    return spark.createDataFrame(
        pa.table(columns).cast(pa.schema({"url": pa.string(), "is_bad": pa.bool_()}))
    )


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *queries.URL_RULES,
        Rule("allow", "Tie.example"),
        Rule("block", "tie.example"),
    ]
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://É.org/fr/\n://example.com/de/",
            "É.org",
            "/fr/\n://example.com/de/",
            "org/fr/",
            "allow",
        ),
        ("http://www.tie.example#/", "www.tie.example", "", "tie.example", "block"),
        (
            f"://{long_host}/{'p' * 100_000}",
            long_host,
            f"/{'p' * 100_000}",
            "net/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    extra_cols = [
        "verdict",
        "spread",
        "rules",
        "winner",
        "_salt",
        "is_bad",
        "c0",
        "a.b",
    ]
    input_df = pages(spark, [url for url, *_ in cases]).withColumns(
        {name: lit(name) for name in extra_cols}
    )
    classified_df = classify_urls(
        input_df.union(input_df), make_labelled_pages(spark, {}), rules
    )
    assert classified_df.columns == [
        "page_id",
        "url",
        *extra_cols[1:],
        *"host path rule verdict bad_rate bad_rate_bound".split(),
    ]
    actual = sorted(classified_df.collect(), key=lambda row: row.page_id)
    assert [(row.url, *row[-6:-2]) for row in actual[::2]] == cases and actual[
        ::2
    ] == actual[1::2]
    assert {(*row[2:-6], row.bad_rate) for row in actual} == {(*extra_cols[1:], 0.5)}


def test_reputation_is_pooled_within_domain_but_not_across_public_suffix(spark):
    counts = {
        f"www{n}.good{site}.example": (1, 20) for site in range(80) for n in range(3)
    }
    counts |= {f"m{n}.farm.co.uk": (19, 20) for n in range(4)} | {
        "www.shop.co.uk": (1, 20)
    }
    counts |= {
        "unlucky.good0.example": (2, 2),
        "hacked.good1.example": (3000, 3000),
        "10.0.0.1:80": (30, 30),
    }
    expected = {
        "m0.farm.co.uk": "block",
        "user@never-seen.farm.co.uk.:8080": "block",
        "pardoned.farm.co.uk": "allow",
        "new.shop.co.uk": "allow",
        "other.co.uk": "allow",
        "unlucky.good0.example": "allow",
        "hacked.good1.example": "block",
        "new.good1.example": "allow",
        "10.0.0.1:80": "block",
        "192.168.0.1": "allow",
        "unknown.test": "allow",
    }
    input_df = pages(spark, [f"http://{host}/" for host in expected])
    classified_df = classify_urls(
        input_df,
        make_labelled_pages(spark, counts),
        [Rule("allow", "pardoned.farm.co.uk")],
    )
    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_shrinkage_has_lower_mse_than_raw_and_pooled_rates_and_bounds_are_calibrated(
    spark,
):
    rng = np.random.default_rng(8)
    true_rate_by_host = {}
    counts = {}

    def sample_rate(mean: float, concentration: float) -> float:
        return float(
            np.clip(
                rng.beta(mean * concentration, (1 - mean) * concentration), 0.01, 0.99
            )
        )

    for suffix, suffix_rate in enumerate(sample_rate(0.35, 20) for _ in range(6)):
        for domain, domain_rate in enumerate(
            sample_rate(suffix_rate, 4) for _ in range(40)
        ):
            for host in (f"h{n}.d{domain}.s{suffix}" for n in range(6)):
                true_rate_by_host[host], total = sample_rate(domain_rate, 15), int(
                    rng.choice([0, 1, 3, 10, 40])
                )
                counts[host] = int(rng.binomial(total, true_rate_by_host[host])), total
    reputation = (
        compute_host_reputation(make_labelled_pages(spark, counts))
        .toArrow()
        .to_pandas()
    )
    assert (
        dict(zip(reputation.host, zip(reputation.n_bad, reputation.n_labelled)))
        == counts
    )
    true_rates = reputation.host.map(true_rate_by_host)
    has_labels = reputation.n_labelled > 0
    pooled = reputation.groupby("domain").n_bad.transform("sum") / reputation.groupby(
        "domain"
    ).n_labelled.transform("sum")
    estimates = reputation.bad_rate, reputation.n_bad / reputation.n_labelled, pooled
    shrunk, raw, pooled = (
        ((estimate - true_rates)[has_labels] ** 2).mean() for estimate in estimates
    )
    assert shrunk < 0.25 * raw and shrunk < 0.9 * pooled
    assert 0.9 <= (reputation.bad_rate_bound <= true_rates).mean() <= 0.98


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (a, b)
        for a in (0.05, 0.6, 2.0, 30.0, 5000.0)
        for b in (0.05, 0.6, 2.0, 30.0, 5000.0)
    ]
    shapes_df = spark.createDataFrame(shapes, "a double, b double")
    for a, b, bound in shapes_df.select(
        "*", beta_lower_bound(col("a"), col("b"), 0.95)
    ).collect():
        error = bound - np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        assert error < 0.01 and (error > -0.01 or b < 1)


def test_sample_page_verdicts_match_reference_sql_without_python_udfs(
    spark, data_root, monkeypatch
):
    plans, original_store = [], folders._store

    def store_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args)

    monkeypatch.setattr(folders, "_store", store_spy)
    actual = folders.materialize(
        queries.url_verdicts(spark, str(data_root / "sf0.01"))
    ).collect()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
    with duckdb.connect() as connection:
        connection.register(
            "pages", pq.read_table(data_root / "sf0.01" / "pages.parquet")
        )
        expected = connection.sql(
            (files("skyledger.llm") / "url_rule_matches.sql").read_text()
        ).fetchall()
    assert sorted((*row[:4], row.rule and row.verdict) for row in actual) == sorted(
        expected
    )
    assert all(
        0 < row.bad_rate_bound < row.bad_rate < 0.6
        and (row.rule or row.verdict == "allow")
        for row in actual
    )


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    assert (
        classify_urls(pages(spark, []), make_labelled_pages(spark, {})).collect() == []
    )
    with pytest.raises(ValueError, match="must say"):
        classify_urls(
            pages(spark, []), make_labelled_pages(spark, {}), [Rule("deny", "example")]
        )

"""URL filtering by allow/block rules and host reputation, using only built-in Spark functions.

The rate of bad pages follows a hierarchical model: a host's rate is beta-distributed around that of its registered
domain, a domain's around that of its public suffix, and a suffix's around the global rate. The prior strength at each
level is estimated from labelled pages by the method of moments (empirical Bayes).

Evidence is first aggregated bottom-up. Pages from one host are less informative about their domain than pages from many
hosts, so they are discounted and no single host can outweigh its siblings. Priors are then propagated top-down, leaving
out each group's own evidence to avoid double counting. A host is blocked only if the lower bound of its posterior
exceeds the threshold. As a result, a few bad pages do not block a host, but a bad domain blocks even unseen hosts.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from skyledger.folders import HadoopPath, materialize, quoted, scratch_tables
from skyledger.functions.json_fields import ascii_lower
from skyledger.llm.batches import sanitize_text
from skyledger.operators.skew import join_salted, aggregate_salted

ALLOW, BLOCK = "allow", "block"
# Rules are broadcast to every task. At this limit they take tens of megabytes.
MAX_RULES = 200_000
# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)
# Bounds on a level's prior strength, in pages, so that both siblings and a group's own pages always contribute.
_WEAKEST, _STRONGEST = 1.0, 100.0
# When estimating prior strength, a group with this many pages has half the weight of a very large one.
_HALF_WEIGHT = 10.0
_HIERARCHY_LEVELS = ("host", "domain", "suffix", "world")
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        regexp_extract(sanitize_text(url_col), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def read_public_suffixes(file: HadoopPath) -> list[str]:
    """Read the entries of a file in Public Suffix List format, for use as ``suffixes``.

    Comments and empty lines are skipped. Non-ASCII entries are also returned in Punycode, as they appear in URLs.
    """

    def to_punycode(label: str) -> str:
        prefix = label[: label.startswith("!")]
        name = label.removeprefix("!")
        return (
            label
            if label.isascii()
            else f"{prefix}xn--{name.encode('punycode').decode()}"
        )

    lines = (line.split() for line in file.read_text().lower().splitlines())
    entries = {words[0] for words in lines if words and not words[0].startswith("//")}
    return sorted(
        entries | {".".join(map(to_punycode, entry.split("."))) for entry in entries}
    )


def _count_suffix_labels(hostname: Column, suffixes: Sequence[str]) -> Column:
    """Count the labels in the public suffix. Exceptions take precedence, then the longest match; the default is one."""
    if len(suffixes) > MAX_RULES:
        raise ValueError(f"there can be {MAX_RULES} public suffixes")

    def group_key(entry: str) -> tuple[bool, int, bool]:
        return entry.startswith("!"), entry.count(".") + 1, entry.startswith("*.")

    n_labels = lit(1)
    for (is_exception, count, is_wildcard), entries in groupby(
        sorted(suffixes, key=group_key), group_key
    ):
        suffix = substring_index(hostname, ".", is_wildcard - count)
        is_match = suffix.isin([entry.lstrip("!*.") for entry in entries])
        n_labels = when(
            is_match & (suffix != hostname) if is_wildcard else is_match,
            count - is_exception,
        ).otherwise(n_labels)
    return n_labels


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain`` and ``suffix``, ignoring userinfo, port and a trailing dot. An IP address is used for both."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    n_labels = _count_suffix_labels(col("name"), suffixes)
    is_ip_address = col("name").rlike(r"\A(\[|[0-9.]*\z)")
    ancestors = {
        "domain": when(is_ip_address, col("name")).otherwise(
            expr("substring_index(name, '.', -labels - 1)")
        ),
        "suffix": when(is_ip_address, col("name")).otherwise(
            expr("substring_index(name, '.', -labels)")
        ),
        "world": lit(0),
    }
    return (
        hosts.withColumn("name", hostname)
        .withColumn("labels", n_labels)
        .withColumns(ancestors)
        .drop("name", "labels")
    )


def _estimate_prior_strength(groups: DataFrame, parent: str) -> float:
    """Estimate the prior strength (the sum of the beta parameters) from the overdispersion of sibling bad rates.

    Uses Kleinman's moment estimator (JASA 68, 1973), pooled over all parents. Weights saturate, so a large group counts
    as one observation. Returns the minimum strength if there are no siblings or only one label value is observed.
    """
    n, rate = col("n"), col("bad") / col("n")
    weight = n / (n + _HALF_WEIGHT)
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / F.sum(weight)

    def expected_sum_of_squares(variances: Column) -> Column:
        return F.sum(weight * variances) - F.sum(weight**2 * variances) / total_weight

    disagreements = total_weight**2 * mean * (1 - mean) - F.sum(
        weight**2 * rate * (1 - rate)
    )
    variance = try_divide(disagreements, total_weight**2 - F.sum(weight**2))
    excess = (
        F.sum(weight * rate**2)
        - total_weight * mean**2
        - variance * expected_sum_of_squares(1 / n)
    )
    scale = variance * expected_sum_of_squares(1 - 1 / n)
    aggregations = (
        F.count("*").alias("siblings"),
        excess.alias("excess"),
        scale.alias("scale"),
    )
    parent_stats = (
        groups.filter(n > 0)
        .groupBy(parent)
        .agg(*aggregations)
        .filter(col("siblings") > 1)
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if not scale or scale < 1e-9:
        return _WEAKEST
    correlation = min(max(excess / scale, 1 / (_STRONGEST + 1)), 1 / (_WEAKEST + 1))
    # Round so that the model does not depend on floating-point summation order.
    return round(1 / correlation - 1, 6)


def _correlation_discount(strength: float) -> Column:
    """Return the weight that each of a group's ``n`` correlated pages contributes to its parent."""
    return (strength + 1) / (strength + greatest("n", lit(1.0)))


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the value that a Beta(a, b) variable exceeds with probability ``confidence``.

    Uses Paulson's cube-root approximation (1942). For parameters too small for it, the bound is underestimated.
    """
    z = NormalDist().inv_cdf(confidence)
    b = greatest(b, lit(0.3))
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    numerator = (1 - var_a) ** 2 - z * z * var_a
    root = numerator / (
        (1 - var_a) * (1 - var_b)
        + z * sqrt(numerator * var_b + (1 - var_b) ** 2 * var_a)
    )
    return when(1 - var_a > z * sqrt(var_a), 1 / (1 + b / (a * root**3))).otherwise(0.0)


def compute_host_reputation(
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return one row per host in ``labelled_pages``, which has ``url`` and a boolean ``is_bad`` (null if unlabelled).

    The output columns are ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean ``bad_rate``,
    and ``bad_rate_bound``, which the true rate exceeds with the given ``confidence``. ``suffixes`` lists multi-label
    public suffixes; ``*.`` matches any single label, and ``!`` marks an exception to a wildcard. Duplicate rows are
    counted separately, URLs without a host are grouped under the empty host, and other columns are ignored. If no pages
    are labelled, every rate is 0.5.
    """
    is_bad = col("is_bad").cast("boolean")
    by_host = labelled_pages.select(extract_host_and_path()[0], is_bad).groupBy("host")
    counts = by_host.agg(
        F.count(is_bad).cast("double").alias("n"),
        count_if(is_bad).cast("double").alias("bad"),
    )
    with scratch_tables(labelled_pages.sparkSession) as store:
        levels = [store(_with_domain_and_suffix(counts, suffixes))]
        strengths = []
        for height, parent in enumerate(_HIERARCHY_LEVELS[1:], 1):
            strengths.append(_estimate_prior_strength(levels[-1], parent))
            evidence = (
                F.sum(col(name) * _correlation_discount(strengths[-1])).alias(name)
                for name in ("n", "bad")
            )
            levels.append(
                store(levels[-1].groupBy(*_HIERARCHY_LEVELS[height:]).agg(*evidence))
            )

        # Use the Jeffreys prior for the global rate.
        posterior = levels.pop().withColumns(
            {"all_n": col("n") + 1, "all_bad": col("bad") + 0.5}
        )
        for level, parent, groups, strength in reversed(
            list(zip(_HIERARCHY_LEVELS, _HIERARCHY_LEVELS[1:], levels, strengths))
        ):
            parent_posterior = posterior.select(parent, "all_n", "all_bad")
            parents = aggregate_salted(groups, [parent], [level]).join(
                parent_posterior, parent
            )
            n, n_bad = (
                col(f"all_{name}") - col(name) * _correlation_discount(strength)
                for name in ("n", "bad")
            )
            # The prior's variance combines uncertainty in the parent's rate with the variation around that rate.
            prior_weight = strength / (n + strength + 1)
            posterior_counts = {
                "all_n": col("n") + prior_weight * n,
                "all_bad": col("bad") + prior_weight * n_bad,
            }
            posterior = join_salted(groups, parents, [parent], [level]).withColumns(
                posterior_counts
            )

        n_bad, n = col("all_bad"), col("all_n")
        return materialize(
            posterior.select(
                *_HIERARCHY_LEVELS[:-1],
                col("n").cast("long").alias("n_labelled"),
                col("bad").cast("long").alias("n_bad"),
                F.round(n_bad / n, 9).alias("bad_rate"),
                F.round(beta_lower_bound(n_bad, n - n_bad, confidence), 9).alias(
                    "bad_rate_bound"
                ),
            )
        )


def _with_matching_rules(hosts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each host's matching ``rules`` in priority order: longest rule, longest host, then block before allow."""
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"there can be {MAX_RULES} rules, and each must say {ALLOW!r} or {BLOCK!r}"
        )
    rules_json = lit(json.dumps([rule._asdict() for rule in rules]))
    rules_df = hosts.sparkSession.range(1, numPartitions=1).select(
        inline(
            from_json(
                rules_json, "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )
    host = ascii_lower("host")
    name = concat(host, "path").alias("name")
    sortable_rule = struct(
        -length(name), -length(host), col("verdict") != BLOCK, name, "path", "verdict"
    )
    rules_by_host = broadcast(
        rules_df.select(host.alias("ending"), sortable_rule.alias("rule"))
    )
    label_counts = sorted({rule.host.count(".") + 1 for rule in rules} or {1})
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -count) for count in label_counts))
    )
    matches = hosts.select("host", explode(host_suffixes).alias("ending")).join(
        rules_by_host, "ending"
    )
    return hosts.join(
        matches.groupBy("host").agg(sort_array(collect_list("rule")).alias("rules")),
        "host",
        "left",
    )


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` based on each row's ``url``.

    The longest matching rule determines the verdict. If no rule matches, a page is blocked when its host's lower bound,
    computed from ``labelled_pages`` by :func:`compute_host_reputation`, is strictly greater than ``max_bad_rate``. A
    URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated. All rows are preserved, as
    are columns whose names do not collide with the added ones. Empty input returns no rows.

    The host table is broadcast if Spark considers it small enough. Otherwise pages are shuffled, with salting for
    skewed hosts, so select only the columns you need first.
    """
    all_pages = labelled_pages.select("url", "is_bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    reputation = compute_host_reputation(all_pages, confidence, suffixes).select(
        "host", "bad_rate", "bad_rate_bound"
    )
    # Alias passthrough columns by position so that they can have arbitrary names.
    passthrough = {
        f"c{index}": name
        for index, name in enumerate(pages.drop(*_OUTPUT_COLUMNS).columns)
    }
    # Include small fixed-width columns in the salt to spread duplicate URLs across partitions.
    salt_columns = [
        quoted(name)
        for name, dtype in pages.dtypes
        if dtype in ("bigint", "int", "timestamp")
    ]
    salt = xxhash64("url", *salt_columns).alias("spread")
    parsed = pages.select(
        *(col(quoted(name)).alias(alias) for alias, name in passthrough.items()),
        *extract_host_and_path(),
        salt,
    )
    hosts = materialize(
        aggregate_salted(parsed, ["host"], ["spread"]).join(
            _with_matching_rules(reputation, rules), "host"
        )
    )

    best_rule = get(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"])), 0
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    verdict_columns = {
        "rule": col("winner.name"),
        "verdict": coalesce("winner.verdict", reputation_verdict),
    }
    classified = (
        join_salted(parsed, hosts, ["host"], ["spread"])
        .withColumn("winner", best_rule)
        .withColumns(verdict_columns)
    )
    return classified.select(*passthrough, *_OUTPUT_COLUMNS).toDF(
        *passthrough.values(), *_OUTPUT_COLUMNS
    )

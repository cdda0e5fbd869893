"""URL classification by explicit rules, with a fallback to host reputation.

Reputation is a hierarchical empirical Bayes estimate. A suffix's bad-page rate is shrunk towards
the global rate, a registered domain's towards its suffix, and a host's towards its domain. The
prior strength is estimated per level from the variance of the labeled outcomes. Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritline.llm.columns import ascii_lower, columns_except, quoted
from meritline.operators.relational import lookup, salted_lookup
from meritline.sources.scratch import materialize

# Labels that form a public suffix together with a two-letter country code, as in co.uk or com.cn.
SECOND_LEVEL_DOMAINS = (
    "ac co com edu go gob gouv gov govt ltd mil ne net nom or org plc sch".split()
)

# Prior strength bounds, in labeled pages. The cap lets a host's own data outweigh the prior.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 200.0


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    The longest matching rule takes precedence, with ties broken by host length and then rule order.
    If no rule matches, a page is blocked when its host's bad-page rate, estimated from
    ``outcomes (url, bad)``, exceeds ``max_bad_rate`` at the given ``confidence``. A host without
    outcomes inherits the prior of its domain or suffix. The suffix is the longest match in
    ``long_suffixes``, falling back to one of ``SECOND_LEVEL_DOMAINS`` under a country code, and
    then to the last label.

    The host is parsed after the first ``://`` in ``url`` and ASCII-lowercased. A URL that is null
    or lacks ``://`` has an empty host and path, is excluded from the statistics, and gets the
    global prior. Null outcomes are ignored, and duplicate outcomes are each counted. The result has
    one row per page and preserves input columns unless they are overwritten. URLs may be of any
    length, and empty input produces no rows.
    """
    global_rate, level_stats = _compute_reputation_stats(outcomes, long_suffixes)
    host, path = _extract_host_and_path(F.col("url"))
    parsed_pages = pages.select(
        F.struct(*map(quoted, pages.columns)).alias("page"),
        host.alias("host"),
        path.alias("path"),
    )
    hosts = _with_domain_hierarchy(
        parsed_pages.select("host").distinct(), long_suffixes
    )
    hosts = hosts.withColumn("bad_rate", F.lit(global_rate))
    for level, (counts, prior_strength) in level_stats.items():
        hosts = _update_posterior(
            lookup(hosts, counts, [level], "left"), prior_strength
        ).drop("pages", "bad_pages")
    hosts = hosts.select(
        "host", "bad_rate", _posterior_lower_bound(confidence).alias("bad_rate_bound")
    )

    rule = _best_matching_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        "bad_rate": F.col("bad_rate"),
        "bad_rate_bound": F.col("bad_rate_bound"),
    }
    passthrough_cols = {
        name: F.col("page")[name] for name in columns_except(pages.columns, added_cols)
    }
    output_cols = [
        column.alias(name) for name, column in (passthrough_cols | added_cols).items()
    ]
    return salted_lookup(parsed_pages, hosts, ["host"]).select(*output_cols)


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    url, pattern = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(
        url, pattern, 2
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def _with_domain_hierarchy(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without userinfo and port), ``domain`` and ``suffix`` columns.

    An IP address is its own domain, and all IP addresses share one placeholder suffix.
    """
    site = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    suffix_lengths = sorted(
        {suffix.count(".") + 1 for suffix in long_suffixes}, reverse=True
    )
    has_country_sld = site.rlike(
        rf"(^|\.)({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}$"
    )

    def extract_suffix(extra_labels: int) -> Column:
        long_suffix_matches = [
            F.when(
                F.substring_index(site, ".", -length).isin(*long_suffixes),
                F.substring_index(site, ".", -length - extra_labels),
            )
            for length in suffix_lengths
        ]
        country_sld_match = F.when(
            has_country_sld, F.substring_index(site, ".", -2 - extra_labels)
        )
        return F.coalesce(
            *long_suffix_matches,
            country_sld_match,
            F.substring_index(site, ".", -1 - extra_labels),
        )

    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    return hosts.withColumns(
        {
            "site": site,
            "domain": F.when(is_ip_address, site).otherwise(extract_suffix(1)),
            "suffix": F.when(is_ip_address, "[address]").otherwise(extract_suffix(0)),
        }
    )


def _compute_reputation_stats(
    outcomes: DataFrame, long_suffixes: Sequence[str]
) -> tuple[float, dict[str, tuple[DataFrame, float]]]:
    """Return the global bad rate and each level's counts and prior strength, coarsest first."""
    agg_exprs = [F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages")]
    labeled_pages = outcomes.select(
        _extract_host_and_path(F.col("url"))[0].alias("host"),
        F.lit(1).alias("pages"),
        F.col("bad").cast("boolean").cast("int").alias("bad_pages"),
    ).filter("host != '' AND bad_pages IS NOT NULL")
    host_counts = materialize(
        _with_domain_hierarchy(
            labeled_pages.groupBy("host").agg(*agg_exprs), long_suffixes
        )
    )
    n_pages, n_bad_pages = host_counts.agg(*agg_exprs).first()
    global_rate = ((n_bad_pages or 0) + 0.5) / ((n_pages or 0) + 1)

    level_stats: dict[str, tuple[DataFrame, float]] = {}
    for level in "suffix", "domain", "site":
        level_counts = host_counts.groupBy(*level_stats, level).agg(*agg_exprs)
        observations = level_counts.selectExpr(
            *level_stats, "pages AS n", "bad_pages AS k"
        )
        observations = observations.withColumn("bad_rate", F.lit(global_rate))
        for parent_level, (parent_counts, prior_strength) in level_stats.items():
            observations = _update_posterior(
                lookup(observations, parent_counts, [parent_level]), prior_strength
            )
            observations = observations.drop("pages", "bad_pages")
        level_stats[level] = level_counts.select(
            level, "pages", "bad_pages"
        ), _fit_prior_strength(observations)
    return global_rate, level_stats


def _fit_prior_strength(observations: DataFrame) -> float:
    """Estimate the beta prior strength s by the method of moments.

    Each row is a group with ``k`` bad pages out of ``n`` and prior mean ``bad_rate``. A
    beta-binomial count has ``1 + (n - 1) / (s + 1)`` times the binomial variance. Dividing by n
    weights large groups about equally, so that a single hot key cannot dominate the estimate.
    """
    excess_variance, max_excess_variance = observations.selectExpr(
        "sum((pow(k - n * bad_rate, 2) / (n * bad_rate * (1 - bad_rate)) - 1) / n)",
        "sum((n - 1) / n)",
    ).first()
    if not max_excess_variance or excess_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _update_posterior(df: DataFrame, prior_strength: float) -> DataFrame:
    """Update ``bad_rate`` from the prior to the posterior mean, treating null counts as zero."""
    weight = F.coalesce("pages", F.lit(0)) + prior_strength
    mean = (
        F.coalesce("bad_pages", F.lit(0)) + prior_strength * F.col("bad_rate")
    ) / weight
    clamped_mean = F.greatest(F.lit(1e-9), F.least(mean, F.lit(1 - 1e-9)))
    return df.withColumns({"bad_rate": clamped_mean, "weight": weight})


def _posterior_lower_bound(confidence: float) -> Column:
    """Approximate the lower quantile of the beta posterior with the Wilson score interval."""
    z = NormalDist().inv_cdf(confidence)
    mean = F.col("bad_rate")
    n = F.col("weight") + 1
    margin = z * F.sqrt(mean * (1 - mean) / n + z**2 / (4 * n * n))
    return (mean + z**2 / (2 * n) - margin) / (1 + z**2 / n)

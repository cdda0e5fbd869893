"""Test URL parsing and rules on hand-checked cases, and reputation scores on synthetic hosts."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from meritline.llm import queries
from meritline.llm.url_filter import _fit_prior_strength, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_arrow_table, get_final_plan, make_df, rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def judge(spark, urls, outcomes=(), **options):
    pages = make_df(spark, "page_id bigint, url string", list(enumerate(urls)))
    pages = with_conflicting_columns(pages, "HOST", "page", "verdict")
    return classify_urls(pages, make_df(spark, OUTCOMES_SCHEMA, outcomes), **options)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.NET/x", "a.net", "/x", "net/", "block"),
        ("http://a.NET/x", "a.net", "/x", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        (
            "http://w.example.net/en/1?q#f",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?next=/x", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("ftp://ÉX.org/fr/a://b\nc#d", "Éx.org", "/fr/a://b\nc", "org/fr/", "allow"),
        ("://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "http://" + "a." * 50_000 + "net/",
            "a." * 50_000 + "net",
            "/",
            "net/",
            "block",
        ),
    ]
    classified_df = judge(spark, [case[0] for case in cases], rules=queries.URL_RULES)
    assert classified_df.columns[:4] == ["page_id", "url", "page", "odd.name"]
    actual = rows(classified_df, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == cases
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(classified_df)
    )


def test_reputation_propagates_from_host_to_domain_but_not_across_public_suffix(spark):
    def make_outcomes(host, n_bad, n_good):
        return [
            (f"http://{host}/", outcome)
            for outcome in [True] * n_bad + [False] * n_good
        ]

    outcomes = [
        o for n in range(40) for o in make_outcomes(f"h{n}.fine{n % 10}.com", 1, 19)
    ]
    outcomes += [o for n in range(4) for o in make_outcomes(f"h{n}.spam.co.uk", 19, 1)]
    outcomes += [o for n in range(8) for o in make_outcomes(f"fine{n}.co.uk", 1, 19)]
    outcomes += make_outcomes("rotten.fine0.com", 60, 2) + make_outcomes(
        "unlucky.fine1.com", 1, 0
    )
    outcomes += (
        make_outcomes("10.0.0.1", 30, 0)
        + make_outcomes("10.9.9.9", 0, 60)
        + make_outcomes("spam.org", 50, 0)
    )
    outcomes += [(None, True), ("no host", True), ("http://h0.fine0.com/", None)] * 200
    expected_verdicts = {
        "http://h0.fine0.com/": "allow",
        "http://rotten.fine0.com/": "block",
        "http://user@rotten.fine0.com.:8080/": "block",
        "http://unlucky.fine1.com/": "allow",
        "http://never-seen.spam.co.uk/": "block",
        "http://never-seen.co.uk/": "allow",
        "http://10.0.0.1/": "block",
        "http://11.1.0.1/": "allow",
        "http://spam.org/en/": "block",
        "http://spam.org/fr/": "allow",
        "http://unknown.suffix/": "allow",
        None: "allow",
    }
    classified_rows = judge(
        spark, expected_verdicts, outcomes, rules=queries.URL_RULES
    ).collect()
    assert {row.url: row.verdict for row in classified_rows} == expected_verdicts
    assert all(0 < row.bad_rate_bound < row.bad_rate < 1 for row in classified_rows)


@pytest.mark.parametrize("strength", [4, 30])
def test_fit_recovers_prior_strength(spark, strength):
    rng, groups = random.Random(strength), []
    for n in rng.choices([1, 3, 10, 50, 400], k=6000):
        rate = rng.betavariate(0.3 * strength, 0.7 * strength)
        groups.append((n, rng.binomialvariate(n, rate), 0.3))
    groups_df = make_df(spark, "n bigint, k bigint, bad_rate double", groups)
    assert _fit_prior_strength(groups_df) == pytest.approx(strength, rel=0.25)


def test_handles_empty_pages_table(spark):
    assert rows(judge(spark, [])) == []


def test_sample_pages_join_to_labels_and_all_get_a_verdict(spark, data_dir):
    n_pages = queries.read_corpus_table(spark, data_dir, "pages").count()
    assert n_pages / 10 < queries.get_page_labels(spark, data_dir).count() < n_pages
    verdicts = rows(queries.url_filter_report(spark, data_dir), "verdict")
    assert len(verdicts) == n_pages and set(verdicts) == {("allow",), ("block",)}


def write_site_tables(output_dir, records):
    """Write a document, an optional label and a page for each ``(url, text, quality)`` record."""

    def render_page(text):
        title = html.escape(text.split("\n")[0][:60])
        first_line, *other_lines = map(html.escape, text.split("\n"))
        body = f"<p><b>{first_line}<br>" + "".join(
            f"<p>{line}</p>" for line in other_lines
        )
        return f"<title>{title}</title><p>menu</p><article><h1>{title}</h1>{body}</article>footer"

    tables = {
        "documents": make_arrow_table(
            "doc_id bigint, text string",
            [(n, text) for n, (_, text, _) in enumerate(records)],
        ),
        "labels": make_arrow_table(
            "doc_id bigint, quality int, toxic int",
            [
                (n, quality, 0)
                for n, (_, _, quality) in enumerate(records)
                if quality is not None
            ],
        ),
        "pages": make_arrow_table(
            "page_id bigint, url string, html string",
            [
                (-n, url, text and render_page(text))
                for n, (url, text, _) in enumerate(records)
            ],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_blocks_bad_host_whose_pages_share_a_prefix_with_good_pages(spark, tmp_path):
    # The hosts and texts are synthetic.
    records = [
        (f"http://{host}.com/{n}", f"Welcome\nPage {n} of {host}", quality)
        for host, quality in [("poor", 0), ("fine", 1)]
        for n in range(30)
    ]
    report_df = queries.url_filter_report(spark, write_site_tables(tmp_path, records))
    assert set(rows(report_df, "host", "verdict")) == {
        ("poor.com", "block"),
        ("fine.com", "allow"),
    }


def fit_reference_posteriors(outcomes):
    """Return a function mapping (suffix, domain, host) to its beta posterior's mean and weight."""
    global_rate = (sum(is_bad for _, is_bad in outcomes) + 0.5) / (len(outcomes) + 1)
    labels_by_key, strengths = defaultdict(list), []
    for key, is_bad in outcomes:
        for depth in 1, 2, 3:
            labels_by_key[key[:depth]].append(is_bad)

    def posterior(key):
        if not key:
            return global_rate, None
        labels = labels_by_key.get(key, [])
        strength = strengths[len(key) - 1]
        weight = len(labels) + strength
        return (sum(labels) + strength * posterior(key[:-1])[0]) / weight, weight

    for depth in 1, 2, 3:
        groups = [
            (len(labels), sum(labels), posterior(key[:-1])[0])
            for key, labels in labels_by_key.items()
            if len(key) == depth
        ]
        excess_variance = sum(
            ((k - n * p) ** 2 / (n * p * (1 - p)) - 1) / n for n, k, p in groups
        )
        expected = sum((n - 1) / n for n, _, _ in groups)
        strengths.append(
            min(max(expected / excess_variance - 1, 1), 200)
            if excess_variance > 0
            else 200
        )
    return posterior


def test_rates_bounds_and_verdicts_match_reference(spark, tmp_path):
    # The hosts and texts are synthetic.
    rng, host_keys, records = random.Random(6), [], []
    for suffix in "com", "io", "com.cn", "gov.uk":
        for domain in (f"d{n}.{suffix}" for n in range(6)):
            domain_rate = rng.betavariate(1, 1)
            for host in (f"h{n}.{domain}" for n in range(4)):
                host_rate = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
                labels = [
                    int(rng.random() > host_rate) for _ in range(rng.choice([0, 2, 30]))
                ]
                for quality in [*labels, None]:
                    host_keys.append((suffix, domain, host))
                    records.append((f"http://{host}/", f"page {len(records)}", quality))
    outcomes = [
        (key, not r[2]) for key, r in zip(host_keys, records) if r[2] is not None
    ]
    posterior = fit_reference_posteriors(outcomes)
    np_rng = np.random.default_rng(6)

    report_rows = queries.url_filter_report(
        spark, write_site_tables(tmp_path, records)
    ).collect()
    assert len(report_rows) == len(records)
    for row in report_rows:
        mean, weight = posterior(host_keys[-row.page_id])
        quantile = np.quantile(
            np_rng.beta(mean * weight, (1 - mean) * weight, 4000), 0.05
        )
        assert row.bad_rate == pytest.approx(mean)
        # The Wilson lower bound is conservative when the rate is near 1.
        assert quantile - 0.13 < row.bad_rate_bound < quantile + 0.03
        assert row.verdict == ("block" if row.bad_rate_bound > 0.5 else "allow")
    assert (
        0.1
        < sum(row.verdict == "block" for row in report_rows) / len(report_rows)
        < 0.6
    )


def test_page_labels_handle_empty_tables_and_conflicting_columns(spark, tmp_path):
    assert rows(queries.get_page_labels(spark, write_site_tables(tmp_path, []))) == []
    write_site_tables(tmp_path, [("a", "some text", 0)])
    for name in "documents", "labels", "pages":
        df = queries.read_corpus_table(spark, str(tmp_path), name)
        with_conflicting_columns(df, "bad", "digest").write.parquet(
            f"{tmp_path}/b/{name}.parquet"
        )
    assert rows(queries.get_page_labels(spark, f"{tmp_path}/b")) == [("a", True)]


def test_page_labels_require_a_full_text_match(spark, tmp_path):
    # The texts are synthetic.
    records = [
        ("escaped", 'Hello\n<p> & &lt; "é"\r\n\n\tit\'s </article> ', 0),
        ("labelled", "Same start\none ending", 1),
        ("unlabelled", "Same start\nanother ending", None),
        *[("mostly good", "copied thrice", quality) for quality in (1, 1, 0)],
        *[("tied", "copied twice", quality) for quality in (1, 0)],
        ("blank", " \n", 0),
        ("null", None, 0),
    ]
    labels_df = queries.get_page_labels(spark, write_site_tables(tmp_path, records))
    duplicate_labels = [("mostly good", False)] * 3 + [("tied", True)] * 2
    assert rows(labels_df) == [
        ("escaped", True),
        ("labelled", False),
        *duplicate_labels,
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(labels_df)
    )

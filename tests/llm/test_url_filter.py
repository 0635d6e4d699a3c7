"""Tests for URL filtering. All hosts and pages are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyhall.llm import queries
from tallyhall.llm.hosts import read_suffix_list, with_suffix_and_domain
from tallyhall.llm.queries import URL_RULES
from tallyhall.llm.reputation import beta_quantile, compute_host_reputation
from tallyhall.llm.url_filter import (
    classify_urls,
    create_rule_table,
    extract_visible_text,
)
from tests.llm.corpora import generate_text, to_sorted_tuples

PAGES = "page_id long, url string"
OUTCOMES = "page_id long, bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "x" * 10**6
    cases = [
        (
            "https://A.Example.ORG/es/1?q=/x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/\n://y/", "É.com", "/de/\n://y/", "com/de/", "block"),
        ("://com/fr/#", "com", "/fr/", "com/fr/", "allow"),
        ("http://a.tie/bc", "a.tie", "/bc", "tie/bc", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    page_ids = [*range(len(cases) - 1), None]
    pages_df = spark.createDataFrame(
        [(page_id, case[0]) for page_id, case in zip(page_ids, cases)] * 2, PAGES
    )
    rules_df = create_rule_table(
        spark, URL_RULES | {"a.tie/": "allow", "tie/bc": "block"}
    )
    result_df = classify_urls(pages_df, spark.createDataFrame([], OUTCOMES), rules_df)
    expected = [(page_id, *case[1:]) for page_id, case in zip(page_ids, cases)] * 2
    assert to_sorted_tuples(
        result_df.select("page_id", "host", "path", "rule", "verdict")
    ) == to_sorted_tuples(expected)


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark):
    counts_by_host = {
        f"h{host}.good{domain}.test": (20, 1)
        for domain in range(12)
        for host in range(4)
    }
    counts_by_host |= {f"h{host}.spam.co.uk": (20, 18) for host in range(5)}
    counts_by_host |= {
        "new.spam.co.uk": (0, 0),
        "new.other.co.uk": (0, 0),
        "unlucky.good0.test": (1, 1),
    }
    counts_by_host |= {
        "hacked.good1.test": (400, 390),
        "me@hacked.good1.test.:8080": (0, 0),
    }
    pages, outcomes = [], []
    for host, (labelled_count, bad_count) in counts_by_host.items():
        outcomes += [
            (len(pages) + page, page < bad_count) for page in range(labelled_count)
        ]
        pages += [
            (len(pages) + page, f"http://{host}/") for page in range(labelled_count + 1)
        ]
    outcomes += [(None, True), (0, None), outcomes[0]]
    rules_df = create_rule_table(spark, {"h0.spam.co.uk/": "allow"})
    result_df = classify_urls(
        spark.createDataFrame(pages, PAGES),
        spark.createDataFrame(outcomes, OUTCOMES),
        rules_df,
    )
    blocked_hosts = {
        row.host for row in result_df.filter("verdict = 'block'").collect()
    }
    assert blocked_hosts == {
        host for host in counts_by_host if "spam" in host or "hacked" in host
    } - {"h0.spam.co.uk"}


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 6, 100).repeat(6)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    page_counts = rng.integers(1, 20, 600)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [f"{i:03}.d{i // 6}.test" for i in range(600)]
    rows = [
        (host, bool(page < bad_counts[i]))
        for i, host in enumerate(hosts)
        for page in range(page_counts[i])
    ]
    reputation_df = compute_host_reputation(
        spark.createDataFrame(rows, "site string, bad boolean")
    ).orderBy("site")
    posterior_mean, lower_bound = np.array(
        reputation_df.select("bad_rate", "bad_rate_at_least").collect()
    ).T
    assert ((posterior_mean - true_rates) ** 2).mean() < 0.4 * (
        (bad_counts / page_counts - true_rates) ** 2
    ).mean()
    assert 0.91 < (true_rates > lower_bound).mean() < 0.99


def test_beta_quantile_approximates_simulated_quantile():
    shapes = [
        (0.05, 3.0),
        (1.0, 1.0),
        (2.0, 30.0),
        (18.0, 2.0),
        (300.0, 700.0),
        (40.0, 0.6),
    ]
    shapes += [(1.4, 0.2), (1e-9, 5.0), (5.0, 1e-9), (3e9, 7e9)]
    simulated = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert beta_quantile(*np.array(shapes).T, 0.05) == pytest.approx(
        simulated, abs=0.005
    )


def test_extracts_registrable_domain_under_public_suffix(spark, tmp_path):
    def get_domains(sites, suffix_list=None):
        sites_df = spark.createDataFrame([(site,) for site in sites], "site string")
        return dict(
            with_suffix_and_domain(sites_df, suffix_list)
            .select("site", "domain")
            .collect()
        )

    domains = [
        "tax.gov.uk",
        "tienda.com.mx",
        "shop.co.kr",
        "ann.github.io",
        "example.com",
        "example.de",
    ]
    expected = {f"www.{domain}": domain for domain in domains} | {
        "192.0.2.1": "192.0.2.1",
        "": "",
    }
    assert get_domains(expected) == expected
    (tmp_path / "list.dat").write_text(
        "// A comment\n\npages.test\n*.wild\n!own.wild\n"
    )
    expected = {
        "a.b.pages.test": "b.pages.test",
        "a.b.c.wild": "b.c.wild",
        "a.own.wild": "own.wild",
        "a.b.c": "b.c",
    }
    assert get_domains(expected, read_suffix_list(spark, str(tmp_path))) == expected


def test_visible_text_has_one_line_per_block_element(spark):
    page = "<head><title>T</title></head><nav><li>Home</li></nav><p>One <b>bold</b>\n word&amp;<br>Two</p><!-- ad -->"
    html = [page, f"Start<script>{'x = 1; ' * 500_000}", "<p" * 500_000, None]
    pages_df = spark.createDataFrame(list(enumerate(html)), "page_id long, html string")
    rows = to_sorted_tuples(
        pages_df.select("page_id", extract_visible_text(pages_df.html))
    )
    assert [text for _, text in rows] == ["One bold word\nTwo", "Start", "", None]


def test_query_matches_brute_force_rules_and_blocks_low_quality_host(
    spark, data_root, tmp_path
):
    for name in ("documents", "labels"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.01/{name}.parquet")
    pages = to_sorted_tuples(queries.read_table(spark, f"{data_root}/sf0.01", "pages"))
    pages += [
        (
            -n,
            f"http://junk.test/{n}",
            f"<p>{generate_text(n, 90).replace(' ', '$$$ ')}</p>",
        )
        for n in range(1, 30)
    ]
    spark.createDataFrame(pages, f"{PAGES}, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, url, _ in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        parsed_rules = (re.match("([^/]*)(.*)", rule) for rule in URL_RULES)
        matching_rules = [
            parsed[0]
            for parsed in parsed_rules
            if f".{host.lower()}".endswith(f".{parsed[1]}")
            and path.startswith(parsed[2])
        ]
        rule = max(matching_rules, key=len, default=None)
        expected.append(
            (
                page_id,
                host.lower(),
                path,
                rule,
                URL_RULES.get(rule, "block" if page_id < 0 else "allow"),
            )
        )
    result_df = queries.url_verdicts(spark, str(tmp_path)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert Counter(to_sorted_tuples(result_df)) == Counter(expected)

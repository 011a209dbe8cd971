"""Tests for URL filtering and host trust scores. All hosts and pages are synthetic."""

import numpy as np
import pytest

from barmart.llm import queries, queries_sql
from barmart.llm.urls import filter_urls, compute_host_trust
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import assert_columns_preserved, add_conflicting_columns

PAGES_SCHEMA = "url string, html string"


def test_host_trust_matches_closed_form_pagerank(spark):
    rng = np.random.default_rng(0)
    pairs = rng.integers(0, 25, (70, 2))
    links = spark.createDataFrame(
        [(f"h{src}", f"h{dst}") for src, dst in pairs], "host string, target string"
    )
    seeds = [("h0", True, 1.0), ("h1", True, 0.5), ("h2", False, 1.0)]
    seeds_df = spark.createDataFrame(seeds, "host string, trusted boolean, mass double")
    rows_by_host = {
        row.host: row
        for row in compute_host_trust(links, seeds_df, 0.4, 1e-4).collect()
    }

    adjacency = np.zeros((25, 25))
    adjacency[pairs[:, 0], pairs[:, 1]] = pairs[:, 0] != pairs[:, 1]
    for column, edges, seed_mass in (
        ("trust", adjacency, [1, 0.5, 0]),
        ("distrust", adjacency.T, [0, 0, 1]),
    ):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = 0.6 * np.linalg.solve(
            np.eye(25) - 0.4 * transitions.T, np.pad(seed_mass, (0, 22))
        )
        scores = [
            rows_by_host[f"h{host}"][column] if f"h{host}" in rows_by_host else 0
            for host in range(25)
        ]
        assert scores == pytest.approx(expected, abs=2e-4)


def test_url_rules_take_precedence_over_link_graph(spark):
    spam_link = '<a class=x href="https://SPAM.net/buy">'
    cases = {
        ("http://spam.net/buy", '<a href="http://victim.com/">'): ("net/", "block"),
        ("http://junk.net/", None): ("net/", "block"),
        ("http://junk.net", None): (None, "block"),
        ("http://victim.com/", '<a href="/local"><link href="http://spam.net/">'): (
            None,
            "allow",
        ),
        ("http://farm.com/", spam_link): (None, "block"),
        ("http://feeder.com/", "<A HREF=//farm.com>"): (None, "block"),
        ("http://news.org/fr/1", "<a href='http://vouched.com'>"): ("org/fr/", "allow"),
        ("http://vouched.com/", spam_link): (None, "allow"),
        ("http://a.example.net/en/1", spam_link): ("example.net/en/", "allow"),
        ("http://anexample.net/en/1", ""): ("net/", "block"),
        ("http://example.com/de/1", ""): ("example.com/de/", "block"),
        ("http://example.com/DE/1", ""): (None, "allow"),
    }
    rows = filter_urls(
        spark.createDataFrame(list(cases), PAGES_SCHEMA), queries.URL_RULES
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in rows} == {
        url: expected for (url, _), expected in cases.items()
    }


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    cases = [
        (None, "", ""),
        ("", "", ""),
        ("spam.net/x", "", ""),
        ("spam.net/x", "", ""),
        ("://", "", ""),
        ("HTTP://Me@ÉX.Org:80?q=/a", "me@Éx.org:80", ""),
        ("a://b.org/C\nd://e#f", "b.org", "/C\nd://e"),
    ]
    html = "<a " * 100_000 + '<a href="//spam.net">'
    pages = spark.createDataFrame([(url, html) for url, _, _ in cases], PAGES_SCHEMA)
    result = filter_urls(
        add_conflicting_columns(pages, "host", "ruling", "trust"), queries.URL_RULES
    )
    actual = result.select("url", "host", "path", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((*case, "allow") for case in cases), key=str
    )
    assert_columns_preserved(result)
    assert filter_urls(pages.limit(0), []).isEmpty()


def test_query_rule_verdicts_match_reference_sql(spark, realistic_folder):
    result = queries.url_verdicts(spark, realistic_folder)
    rule_matches = result.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_matches, run_sql(realistic_folder, queries_sql.URL_RULE_MATCHES_SQL)
    )

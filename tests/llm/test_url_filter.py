"""Test URL rules, link extraction, and score propagation against a matrix reference. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from courtlens.llm.link_graph import PropagationConfig, compute_host_reputation
from courtlens.llm.queries import URL_RULES, url_verdicts
from courtlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    classify_urls,
)
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import to_multiset, make_df

NO_PROPAGATION = PropagationConfig(steps=0)


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string", enumerate(urls))
    )


def make_links_df(spark, edges):
    return make_df(spark, "source string, target string", edges)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "x" * 200_000
    expected = {
        "HTTP://WWW.Example.NET/en/A?q=/x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        f"a://net{long_path}": ("net", long_path, "net/", BLOCK),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://bare.net?to=http://a.net/": ("bare.net", "", None, ALLOW),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://tie.example/": ("tie.example", "/", "tie.example/", BLOCK),
        **dict.fromkeys([None, "", "example.net/"], ("", "", None, ALLOW)),
    }
    rules = [
        *URL_RULES,
        UrlRule(ALLOW, "tie.example", "/"),
        UrlRule(BLOCK, "tie.example", "/"),
    ]
    pages = make_pages_df(spark, expected)
    duplicated_df = pages.union(pages.withColumn("page_id", lit(None)))
    classified_df = classify_urls(
        duplicated_df, make_links_df(spark, []), rules, settings=NO_PROPAGATION
    )
    assert to_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == to_multiset([*expected.values()] * 2)


def test_extracts_links_from_anchor_tags(spark):
    html = """<A class="x" HREF='HTTPS://One.example/a'> <a href=//two.example?x> <a href="/relative">
        <a href="http://no.example" rel="ugc nofollow"> <img src="http://img.example"> <article href="//no.example">"""
    pages = make_df(
        spark,
        "url string, html string",
        [("http://a/", html), ("http://b/", None), (None, html)],
    )
    assert to_multiset(extract_host_links(pages)) == to_multiset(
        [("a", "one.example"), ("a", "two.example")]
    )


def test_scores_match_matrix_reference_with_salted_hub(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(60)] + [
        (source, 0) for source in range(25)
    ] * 2
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)

    def propagate_scores(matrix, seeds):
        scores = weights = np.array([seeds.get(host, 0) for host in range(30)])
        for _ in range(7):
            scores = (
                0.15 * weights
                + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        return scores

    links = make_links_df(
        spark, [*((str(a), str(b)) for a, b in edges), (None, "1"), ("1", None)]
    )
    seeds = [("1", 1.0, None), ("1", 0.2, 0.0), ("2", 0.5, 0.5), ("0", 0.0, 1.0)]
    seeds_df = make_df(spark, "host string, trust double, distrust double", seeds)
    scores = np.zeros((2, 30))
    for host, *host_scores in compute_host_reputation(
        links, seeds_df, PropagationConfig(steps=7, edges_per_lane=4)
    ).collect():
        scores[:, int(host)] = host_scores
    assert scores[0] == pytest.approx(
        propagate_scores(adjacency, {1: 1, 2: 0.5}), abs=1e-9
    )
    assert scores[1] == pytest.approx(
        propagate_scores(adjacency.T, {0: 1, 2: 0.5}), abs=1e-9
    )


def test_scores_converge_early_to_exact_solution(spark):
    adjacency = (np.random.default_rng(2).random((20, 20)) < 0.7) & ~np.eye(
        20, dtype=bool
    )
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(20) - 0.85 * transition_matrix.T, 0.15 * np.eye(20)[0]
    )

    links = make_links_df(spark, [(str(a), str(b)) for a, b in np.argwhere(adjacency)])
    seeds_df = make_df(
        spark, "host string, trust double, distrust double", [("0", 1.0, 0.0)]
    )
    scores = compute_host_reputation(
        links, seeds_df, PropagationConfig(steps=10**6)
    ).collect()
    assert {int(row.host): row.trust for row in scores} == pytest.approx(
        dict(enumerate(expected)), abs=1e-4
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark):
    expected = {
        "spam": BLOCK,
        "feeder": BLOCK,
        "vouched": ALLOW,
        "victim": ALLOW,
        "good": ALLOW,
        "unknown": ALLOW,
    }
    links = make_links_df(
        spark,
        [
            ("feeder", "spam"),
            ("vouched", "spam"),
            ("good", "vouched"),
            ("spam", "victim"),
        ],
    )
    host_list_df = make_df(
        spark,
        "host string, verdict string",
        [("spam", BLOCK), ("spam", ALLOW), ("victim", None)],
    )
    pages = make_pages_df(spark, [f"http://{host}/" for host in expected])
    classified_df = classify_urls(
        pages, links, [UrlRule(ALLOW, "good")], host_list_df, PropagationConfig(steps=2)
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_empty_input(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), make_links_df(spark, []), settings=NO_PROPAGATION
        ).collect()
        == []
    )


def test_report_matches_reference_sql_for_rule_based_verdicts(spark, sample_tables):
    report = url_verdicts(spark, sample_tables).collect()
    rule_verdicts = ((*row[:4], row.verdict if row.rule else None) for row in report)
    assert to_multiset(rule_verdicts) == to_multiset(
        run_reference_sql(url_verdicts, sample_tables)
    )
    assert {row.verdict for row in report if not row.rule} == {ALLOW, BLOCK}

"""Tests for URL rules on hand-written cases and host reputation against dense power iteration.

All hosts are fictitious.
"""

import numpy as np
import pytest

from skyledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    host_reputation,
    extract_hyperlinks,
)
from tests.llm import corpora
from tests.llm.corpora import create_df

LINK_SCHEMA = "src STRING, dst STRING"


def reference_page_rank(adjacency, seeds, iterations):
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = restart = seeds / seeds.sum()
    for _ in range(iterations):
        scores = 0.15 * restart + 0.85 * scores @ transition_matrix
    return scores


def test_reputation_matches_power_iteration(spark):
    rng = np.random.default_rng(8)
    adjacency = rng.random((40, 40)) < 0.05
    adjacency[::3, 7] = True
    weights = rng.random((2, 40)) * (rng.random((2, 40)) < 0.2)
    links = [(f"h{src}", f"h{dst}") for src, dst in np.argwhere(adjacency)] * 2 + [
        (None, "h1"),
        ("h1", ""),
    ]
    seeds = [(f"h{n}", *pair) for n, pair in enumerate(weights.T.tolist())] + [
        (None, 1.0, None)
    ]
    seeds = create_df(spark, seeds, "host STRING, trust DOUBLE, distrust DOUBLE")
    actual = np.zeros((2, 40))
    for row in host_reputation(
        create_df(spark, links, LINK_SCHEMA), seeds, iterations=6
    ).collect():
        actual[:, int(row.host[1:])] = row.trust, row.distrust
    np.fill_diagonal(adjacency, False)
    assert actual[0] == pytest.approx(reference_page_rank(adjacency, weights[0], 6))
    assert actual[1] == pytest.approx(reference_page_rank(adjacency.T, weights[1], 6))


def test_distrust_propagates_to_link_sources_but_not_targets(spark):
    pages = {
        "http://good.test/": '<a class="x" href="https://Friend.test/a">',
        "http://friend.test/": "<a href='/inside'> <img src='http://bad.test/'>",
        "http://bad.test/": "<A HREF=//victim.test>",
        "http://victim.test/": None,
        "http://tout.test/": '<a href="http://bad.test?x">',
        "http://feeder.test/": "filler " * 100_000 + '<a href="http://tout.test#x">',
    }
    pages = create_df(spark, list(pages.items()), "url STRING, html STRING")
    rules = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    results = filter_urls(
        pages, extract_hyperlinks(pages), rules, iterations=3
    ).collect()
    blocked_hosts = {row.host for row in results if row.verdict == BLOCK}
    assert blocked_hosts == {"bad.test", "tout.test", "feeder.test"}


def test_rules_with_edge_case_rows_and_conflicting_columns(spark):
    rules = [
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "x.org", "/es/"),
        Rule(ALLOW, "x.org", "/es/"),
    ]
    expected = {
        "HTTP://A.X.ORG/es/1?u=http://b/#c": ("a.x.org", "/es/1", "x.org/es/", BLOCK),
        "http://ax.org/es/": ("ax.org", "/es/", "org/", ALLOW),
        "http://org/ES/\n": ("org", "/ES/\n", "org/", ALLOW),
        "http://É.org?/": ("É.org", "", None, ALLOW),
        "://x.org:80/es/": ("x.org:80", "/es/", None, ALLOW),
        "http://a.x.org": ("a.x.org", "", None, BLOCK),
        "x.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = corpora.add_conflicting_columns(
        create_df(spark, [(url,) for url in expected] * 2, "url STRING")
    )
    results = filter_urls(
        pages, create_df(spark, [], LINK_SCHEMA), rules, iterations=1
    ).collect()
    assert len(results) == 2 * len(expected)
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.url] for r in results)
    corpora.assert_conflicting_columns_preserved(results, replaced=["verdict", "trust"])


def test_empty_table(spark):
    pages = create_df(spark, [], "url STRING, html STRING")
    assert (
        filter_urls(pages, extract_hyperlinks(pages), [], iterations=1).collect() == []
    )

"""Tests for URL filtering by rule, with link-based host reputation as the fallback."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from wickwork.llm.queries import URL_RULES, url_verdicts
from wickwork.llm.queries_sql import URL_RULE_MATCHES
from wickwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    filter_urls,
    compute_host_reputation,
)


def pages(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id BIGINT, url STRING, html STRING")
    return df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "digest"], F.lit("clash"))
    )


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    # These URLs are synthetic.
    cases = {
        "HTTP://WWW.Example.ORG/en/19?x=/es/": (
            "www.example.org",
            "/en/19",
            "example.org/en/1",
        ),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?next=ftp://a.com/de/": ("example.org", "", None),
        "x://É.com/de/\n" + "a" * 50_000: ("É.com", "/de/\n" + "a" * 50_000, "com/de/"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None),
        "http://a.com/DE/": ("a.com", "/DE/", None),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None)),
    }
    rows = [(n or None, url, None) for n, url in enumerate(cases)] * 2
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES} | {
        None: ALLOW
    }
    assert_rows_equal(
        filter_urls(pages(spark, rows), URL_RULES).drop("trust", "distrust"),
        ((page_id, *cases[url], verdicts[cases[url][2]]) for page_id, url, _ in rows),
    )


def test_tied_rules_block_and_empty_input_returns_no_rows(spark):
    tied_rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "test", "/xy")]
    assert (
        filter_urls(pages(spark, [(1, "http://a.test/xy", "")]), tied_rules)
        .first()
        .verdict
        == BLOCK
    )
    assert filter_urls(pages(spark, [])).collect() == []


def test_distrust_propagates_along_inbound_links_only(spark):
    markup = {
        "casino.test": '<a href="http://victim.test/">',
        "farm.test": "x" * 100_000 + "<A class=x HREF = 'HTTPS://Casino.test/win'>",
        "feeder.test": "<a href=//farm.test><a href='/casino.test'>",
        "victim.test": '<img src="http://casino.test/"><a data-href="//casino.test">',
        "library.org": '<a href="https://friend.test?q">',
        "friend.test": None,
    }
    rows = [
        (n, f"http://{host}/", html) for n, (host, html) in enumerate(markup.items())
    ]
    results = {
        row.host: row for row in filter_urls(pages(spark, rows), URL_RULES).collect()
    }
    blocked = {host for host, row in results.items() if row.verdict == BLOCK}
    assert blocked == {"casino.test", "farm.test", "feeder.test"}
    assert results["friend.test"].trust == pytest.approx(0.85 / 1.85)


def test_distrust_propagates_through_link_farm_to_owner(spark):
    farm = [f"farm{n}.test" for n in range(2_000)]
    links = [
        link for host in farm for link in [("owner.test", host), (host, "casino.test")]
    ]
    reputation_df = compute_host_reputation(
        spark.createDataFrame(links, ["host", "target"]),
        spark.createDataFrame([("casino.test", BLOCK)], ["host", "verdict"]),
        PropagationConfig(lane_links=300),
    )
    total_mass = 1 + 0.85 + 0.85**2
    assert_rows_equal(
        reputation_df.filter(F.col("verdict") == BLOCK).select("host", "distrust"),
        [("casino.test", 1 / total_mass), ("owner.test", 0.85**2 / total_mass)],
    )


@pytest.mark.parametrize("settings", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_converging_propagation_config(settings):
    with pytest.raises(ValueError, match="between 0 and 1"):
        PropagationConfig(**settings)


@pytest.mark.parametrize("lane_links", [PropagationConfig.lane_links, 2])
def test_scores_match_personalised_pagerank(spark, lane_links):
    rng, n_hosts, damping = Random(1), 12, 0.3
    links = [(rng.randrange(9), rng.randrange(n_hosts)) for _ in range(40)]
    seeds = {0: ALLOW, 1: ALLOW, 11: BLOCK}
    results = compute_host_reputation(
        spark.createDataFrame(
            [(*map(str, link),) for link in links], "host STRING, target STRING"
        ),
        spark.createDataFrame(
            [(str(n), verdict) for n, verdict in seeds.items()], ["host", "verdict"]
        ),
        PropagationConfig(damping=damping, tolerance=1e-3, lane_links=lane_links),
    ).collect()

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)
    for column, verdict, edges in [
        ("trust", ALLOW, adjacency),
        ("distrust", BLOCK, adjacency.T),
    ]:
        restart = np.array([seeds.get(n) == verdict for n in range(n_hosts)], float)
        transitions = np.where(edges.any(axis=1, keepdims=True), edges, restart)
        transitions /= transitions.sum(axis=1, keepdims=True)
        ranks = np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T, (1 - damping) * restart
        )
        scores = {int(row.host): row[column] for row in results}
        assert [scores.get(n, 0) for n in range(n_hosts)] == pytest.approx(
            ranks, abs=2e-3
        )


def test_url_verdicts_on_sample_data(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(
        rule_verdicts_df.drop("trust", "distrust"), sample_dir, URL_RULE_MATCHES
    )
    assert_rows_equal(
        verdicts_df.filter("rule IS NULL").select("verdict").distinct(),
        [(ALLOW,), (BLOCK,)],
    )

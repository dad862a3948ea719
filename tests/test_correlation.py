"""Tests that blockwise correlation and star-contraction components match all-pairs results."""

from random import Random

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from wickwork.operators import correlation
from wickwork.operators.components import find_connected_components
from wickwork.plans import analytics_sql
from wickwork.plans.analytics import read_clean_bars


@pytest.fixture
def series(spark, sample_dir):
    return correlation.build_return_series(read_clean_bars(spark, sample_dir, "close"))


def test_peers_are_independent_of_block_size(series, sample_dir):
    peers = correlation.find_most_correlated_peers(series, block_symbols=4)
    assert_matches_sql(peers, sample_dir, analytics_sql.MOST_CORRELATED_PEERS)


def test_groups_are_independent_of_block_size(series, sample_dir):
    groups = correlation.find_comovement_groups(series, block_symbols=4)
    assert_matches_sql(groups, sample_dir, analytics_sql.COMOVEMENT_GROUPS)


def test_breaks_ties_by_peer_symbol_and_excludes_constant_overlaps(spark):
    days = list(range(10))
    returns = [0.01 * (n % 4) for n in range(10)]
    rows = [
        *(
            (symbol, days, [ret * n for ret in returns])
            for n, symbol in enumerate("Ａ😀bZ", 1)
        ),
        ("opposite", days, [-ret for ret in returns]),
        ("few days", days[1:] + [99], returns),
        ("constant where shared", list(range(30)), [0.1] * 10 + [0.7] * 20),
    ]
    series = spark.createDataFrame(
        rows, "symbol STRING, days ARRAY<INT>, returns ARRAY<DOUBLE>"
    )
    peers = correlation.find_most_correlated_peers(series, n=9)
    assert_rows_equal(
        peers.filter("symbol = 'b'").drop("symbol"),
        [(1, "Z", 10, 1), (2, "Ａ", 10, 1), (3, "😀", 10, 1), (4, "opposite", 10, -1)],
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    rng = Random(8)
    nodes = rng.sample(range(1_000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges * 2, "a BIGINT, b BIGINT")
    )
    assert_rows_equal(
        roots,
        [
            (node, min(group))
            for group in (chain, star, ring)
            for node in group
            if node > min(group)
        ],
    )

"""Tests for candle aggregation and symbol filters against hand-computed values."""

from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.tables import make_bar, frame, minute
from wickwork.operators.candles import build_candles
from wickwork.operators.members import (
    ALL_MEMBERS,
    exclude_symbols,
    include_symbols,
    make_member_set,
)
from wickwork.plans import changes, dashboard, dashboard_sql
from wickwork.schemas import PRICE_COLUMNS


def make_bars_df(spark, *rows):
    bars = [
        make_bar(
            n,
            symbol=symbol,
            time=minute(offset),
            **dict(zip(PRICE_COLUMNS, prices, strict=True)),
        )
        for n, (symbol, offset, *prices) in enumerate(rows)
    ]
    return frame(spark, "served_bars", bars)


@pytest.fixture
def served(spark):
    return make_bars_df(
        spark,
        ("A", 0, 10, 13, 9, 12),
        ("A", 1, 12, 13, 10, 11),
        ("A", 1, 12, 13, 10, 11),
        ("A", 2, 11, 12, 10, 11),
        ("a", 0, 20, 22, 19, 21),
        ("A ", 0, 40, 41, 35, 36),
        (None, 0, 1, 1, 1, 1),
    )


def test_duplicate_bar_doubles_body_and_wick(served):
    assert_rows_equal(
        build_candles(include_symbols(served, ["A"])),
        [
            (minute(0), 10, 9, 9, 2, 4, 12, 13, "up", 1),
            (minute(1), 12, 10, 20, -2, 6, 10, 16, "down", 2),
            (minute(2), 11, 10, 10, 0, 2, 11, 12, "up", 1),
        ],
    )


def test_non_excluded_symbols_aggregate_into_one_candle(served):
    assert_rows_equal(
        build_candles(exclude_symbols(served, ["A", None])),
        [(minute(0), 30, 27, 54, -3, 9, 27, 36, "down", 2)],
    )


def test_sums_ignore_nulls_per_column(spark):
    bars = make_bars_df(spark, ("A", 0, 10, None, 9, None), ("A", 0, None, None, 7, 4))
    assert_rows_equal(
        build_candles(bars), [(minute(0), 10, 8, 16, -6, None, 4, None, "down", 2)]
    )


def test_zero_body_has_no_floating_point_error(spark):
    candle = build_candles(
        make_bars_df(spark, ("A", 0, 0.1, 1, 0, 0.3), ("A", 0, 0.2, 1, 0, 0))
    ).first()
    assert (candle.body, candle.direction) == (0.0, "up")


def test_sums_match_decimal_arithmetic_exactly(spark):
    rng = Random(5)
    opens = [Decimal(rng.randrange(-(10**14), 10**15)) / 10_000 for _ in range(2_000)]
    closes = [
        price + Decimal(rng.randrange(-3, 4)) / 10_000 for price in reversed(opens)
    ]
    rows = [
        ("A", 0, float(a), 0, 0, float(b)) for a, b in zip(opens, closes, strict=True)
    ]
    assert build_candles(make_bars_df(spark, *rows)).first().body == float(
        sum(closes) - sum(opens)
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.candles_one_symbol,
        dashboard.candles_other_symbols,
        changes.messages_to_candles,
    ],
)
def test_candle_queries_sort_by_time(spark, odd_dir, query):
    times = [row.time for row in query(spark, odd_dir).collect()]
    assert times == [None, *sorted(times[1:])]


def test_restated_candles_match_sql_without_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("wickwork.operators.candles.MAX_BROADCAST_ROWS", 0)
    restated = dashboard.candles_restated_since(spark, odd_dir)
    assert_matches_sql(restated, odd_dir, dashboard_sql.CANDLES_RESTATED_SINCE)


def test_member_set_union_and_difference_match_python_sets(spark):
    universe = {"A", "B", "C", None}
    operands = [
        (ALL_MEMBERS, universe),
        (make_member_set(), set()),
        (make_member_set("A", None), {"A", None}),
        (ALL_MEMBERS - make_member_set("A", "B"), {"C", None}),
    ]
    cases = [
        case
        for (left, left_set), (right, right_set) in product(operands, repeat=2)
        for case in [
            (left | right, left_set | right_set),
            (left - right, left_set - right_set),
        ]
    ]
    symbols = spark.createDataFrame([(symbol,) for symbol in universe], "symbol STRING")
    assert_rows_equal(
        symbols.select(
            "symbol", *(members.holds(F.col("symbol")) for members, _ in cases)
        ),
        [
            (symbol, *(symbol in expected for _, expected in cases))
            for symbol in universe
        ],
    )

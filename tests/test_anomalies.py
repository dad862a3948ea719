"""Tests for anomaly checks that depend on distant rows in a symbol's history."""

from tests.comparing import assert_rows_equal
from tests.tables import make_bar, frame, minute
from wickwork.operators.anomalies import compute_freshness


def test_detects_out_of_order_bars_across_large_id_gaps(spark, separate_tasks):
    minutes_by_id = {
        -(2**63): 5,
        -1: 4,
        0: 9,
        1: 9,
        2**30: 1,
        2**30 + 1: 8,
        2**40: 10,
        2**63 - 1: 2,
    }
    bars = [
        make_bar(n, symbol=s, time=minute(m))
        for n, m in minutes_by_id.items()
        for s in ("A", None)
    ]
    bars += [
        make_bar(2**40, symbol="B", time=minute(7)),
        make_bar(3, symbol="B", time=None),
    ]
    assert_rows_equal(
        compute_freshness(frame(spark, "served_bars", bars)),
        [
            ("A", 8, minute(10), 0, 4),
            (None, 8, minute(10), 0, 4),
            ("B", 1, minute(7), 180, 0),
        ],
    )

"""Tests for cursor-based pagination of a symbol's history."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.shuffles import count_shuffled_rows
from tests.tables import frame
from wickwork.operators.history import get_next_bars
from wickwork.schemas import HISTORY_FIELDS

N_BARS = 45
CURSORS = [
    (symbol, position)
    for symbol in ("A", "a", None)
    for position in (*range(-2, 48), 2**63 - 1, None)
]


def pages(spark, page_size):
    bars_df = spark.range(N_BARS).select(
        F.lit("A").alias("symbol"),
        *(F.col("id").alias(name) for name in ("bar_position", *HISTORY_FIELDS)),
    )
    requests = [
        {"request_id": request_id, "symbol": symbol, "bar_position": start}
        for request_id, (symbol, start) in enumerate(CURSORS)
    ]
    return get_next_bars(bars_df, frame(spark, "bar_requests", requests), page_size)


@pytest.mark.parametrize("n", [1, 2, 10, 100])
def test_pagination_handles_any_cursor_position(spark, n):
    expected = [
        (request_id, position, position)
        for request_id, (symbol, start) in enumerate(CURSORS)
        if symbol == "A" and start is not None and start >= 0
        for position in range(start, min(start + n, N_BARS))
    ]
    assert_rows_equal(
        pages(spark, n).select("request_id", "bar_position", "close"), expected
    )


def test_pagination_does_not_broadcast_requests_or_bars(spark, capsys):
    pages_df = pages(spark, 10)
    pages_df.collect()
    pages_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_request_is_shuffled_at_most_twice_regardless_of_page_size(spark):
    assert count_shuffled_rows(pages(spark, 100)) <= N_BARS + 2 * len(CURSORS)

"""Tests that dashboard sheets exclude superseded candles without a full-table shuffle."""

from datetime import datetime
from functools import partial

import pytest

from tests.comparing import assert_rows_equal
from tests.shuffles import count_shuffled_rows
from tests.tables import make_bar, frame, minute, with_old_lineage
from wickwork.operators.candles import build_candles
from wickwork.operators.keyed import Policy
from wickwork.operators.members import ALL_MEMBERS
from wickwork.sources import keyed_tables
from wickwork.sources.served import ServedTable
from wickwork.streaming.candles import CandleTable

SYMBOLS = [None, "__OTHER__", *(f"S{n}" for n in range(38))]
TIMES = [None, *map(minute, range(49))]
STORED_BARS = [
    make_bar(n, symbol=SYMBOLS[n % 40], time=TIMES[n // 40]) for n in range(2_000)
]
CORRECTED_BARS = {
    n: {**STORED_BARS[n], "close": 1.0, "time": minute(0)} for n in range(0, 2_000, 101)
}


@pytest.mark.parametrize("max_broadcast", [1_000, 10])
def test_sheet_reflects_corrections_without_full_shuffle(
    spark, workspace, monkeypatch, max_broadcast
):
    monkeypatch.setattr(keyed_tables, "MAX_BROADCAST_ROWS", max_broadcast)
    served_table = ServedTable(spark, workspace.address("served"))
    served_table.load(frame(spark, "served_bars", map(with_old_lineage, STORED_BARS)))
    candle_table = CandleTable(spark, workspace.address("candles"))
    candle_table.start_from(served_table)
    changes_df = frame(spark, "served_bars", CORRECTED_BARS.values())
    refresh = partial(candle_table.refresh, served_table)
    served_table.upsert(
        changes_df, Policy.NEWEST, datetime(2025, 3, 12), "first", refresh
    )

    sheet_df = candle_table.sheet(ALL_MEMBERS)
    assert count_shuffled_rows(sheet_df) < len(STORED_BARS) / 4
    current_df = frame(
        spark, "served_bars", (dict(enumerate(STORED_BARS)) | CORRECTED_BARS).values()
    )
    assert_rows_equal(sheet_df, build_candles(current_df).collect())

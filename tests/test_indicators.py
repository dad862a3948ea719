"""Tests for indicators at the limits of double precision and the 64-bit integer range."""

from tests.tables import make_bar, frame, minute
from wickwork.operators.anomalies import find_stale_price_runs
from wickwork.operators.indicators import compute_macd, compute_running_vwap
from wickwork.operators.market import compute_volume_profile
from wickwork.operators.series import clean_bars


def series(spark, n_bars, **overrides):
    bars = [make_bar(n, time=minute(n), **overrides) for n in range(n_bars)]
    return clean_bars(frame(spark, "served_bars", bars))


def test_macd_is_zero_for_large_constant_price(spark):
    macd_df = compute_macd(series(spark, 900, close=712345.6789)).drop("symbol", "time")
    assert macd_df.distinct().collect() == [(712345.6789, 712345.6789, 0, 0)]


def test_volume_totals_are_null_on_int64_overflow(spark):
    clean_df = series(spark, 6, volume=2**62)
    vwap_rows = compute_running_vwap(clean_df).orderBy("time").collect()
    assert [row.running_volume for row in vwap_rows] == [2**62, *[None] * 5]
    assert find_stale_price_runs(clean_df).first().total_volume is None
    assert compute_volume_profile(clean_df).select(
        "total_volume", "volume_share"
    ).collect() == [(None, 1)]

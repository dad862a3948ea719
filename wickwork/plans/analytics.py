"""Technical indicator and market summary queries over the served table's cleaned bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import correlation, indicators, market, series
from wickwork.schemas import OHLCV_COLUMNS, PRICE_COLUMNS
from wickwork.sources.dataset import read_table


def read_clean_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of valid served bars, deduplicated by symbol and time."""
    return series.clean_bars(read_table(spark, data_dir, "served_bars"), columns)


def resample_bars(
    spark: SparkSession, data_dir: str, *, widths_minutes: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample OHLCV bars to each of the given intervals for zoomed-out charts."""
    return series.resample(
        read_clean_bars(spark, data_dir, *OHLCV_COLUMNS), widths_minutes
    )


def fill_missing_minutes(
    spark: SparkSession, data_dir: str, *, max_carry: int = 5
) -> DataFrame:
    """Forward-fill each symbol's gaps with the last close, for up to ``max_carry`` minutes."""
    return series.forward_fill_minutes(
        read_clean_bars(spark, data_dir, *OHLCV_COLUMNS), max_carry
    )


def price_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested symbol's latest price as of each request time."""
    requests = read_table(spark, data_dir, "bar_requests")
    return series.lookup_prices_as_of(
        requests.select("request_id", "symbol", "requested_at"),
        read_clean_bars(spark, data_dir, "close"),
    )


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars per symbol, with the return and opening gap from the previous close."""
    return market.aggregate_daily_bars(read_clean_bars(spark, data_dir, *OHLCV_COLUMNS))


def top_daily_movers(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` gainers and losers for each day."""
    return market.find_top_movers(read_clean_bars(spark, data_dir, "open", "close"), n)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per timestamp and compute the advance-decline line."""
    return market.compute_market_breadth(read_clean_bars(spark, data_dir, "close"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's volume into 30-minute time-of-day buckets."""
    return market.compute_volume_profile(read_clean_bars(spark, data_dir, "volume"))


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from intraday returns."""
    return market.realized_volatility(read_clean_bars(spark, data_dir, "close"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery time."""
    return market.compute_max_drawdowns(read_clean_bars(spark, data_dir, "close"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) per symbol and day."""
    bars = read_clean_bars(spark, data_dir, "high", "low", "close", "volume")
    return indicators.compute_running_vwap(bars)


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: a 20-bar moving average plus or minus two standard deviations."""
    return indicators.compute_bollinger_bands(read_clean_bars(spark, data_dir, "close"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD and its 9-bar signal line."""
    return indicators.compute_macd(read_clean_bars(spark, data_dir, "close"))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI), an overbought/oversold indicator."""
    return indicators.compute_rsi(read_clean_bars(spark, data_dir, "close"))


def smoothed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin-Ashi candles for a smoothed chart."""
    return indicators.compute_heikin_ashi(
        read_clean_bars(spark, data_dir, *PRICE_COLUMNS)
    )


def most_correlated_peers(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Return each symbol's top ``n`` peers by correlation of daily returns."""
    returns = correlation.build_return_series(read_clean_bars(spark, data_dir, "close"))
    return correlation.find_most_correlated_peers(returns, n)


def comovement_groups(
    spark: SparkSession, data_dir: str, *, min_correlation: float = 0.8
) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    returns = correlation.build_return_series(read_clean_bars(spark, data_dir, "close"))
    return correlation.find_comovement_groups(returns, min_correlation)

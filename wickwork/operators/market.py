"""Aggregations of clean bars by day, by time of day and across the market."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import price_ticks
from wickwork.operators.medians import clamp_around_median
from wickwork.operators.ordering import (
    SliceSpec,
    preceding_maximum,
    lag_value,
    running_total,
    with_window_measures,
)
from wickwork.operators.series import TRADING_DAY_SLICING, ohlcv_aggregates

_MARKET_DAY_SLICING = SliceSpec(by=(), slice="bar_date", order="time")


def aggregate_daily_bars(clean_bars: DataFrame) -> DataFrame:
    """Aggregate daily bars per symbol, with the return and opening gap from the previous close."""
    return (
        clean_bars.groupBy(*TRADING_DAY_SLICING.keys)
        .agg(*ohlcv_aggregates())
        .drop("n_bars")
        .withColumn("prev_close", F.lag("close").over(TRADING_DAY_SLICING.across))
        .selectExpr(
            "*",
            "close / prev_close - 1 AS day_return",
            "open / prev_close - 1 AS opening_gap",
        )
    )


def find_top_movers(clean_bars: DataFrame, n: int = 10) -> DataFrame:
    """Return each date's top ``n`` gainers and top ``n`` losers by open-to-close return."""
    intraday_return = F.col("move")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.abs(intraday_return).desc(), "symbol"
    )
    open_ticks = price_ticks(F.col("day_open"))
    close_ticks = price_ticks(F.col("day_close"))
    return (
        clean_bars.groupBy(*TRADING_DAY_SLICING.keys)
        .agg(
            F.min_by("open", "time").alias("day_open"),
            F.max_by("close", "time").alias("day_close"),
        )
        .withColumn("move", close_ticks / open_ticks - 1)
        .filter(intraday_return != 0)
        .withColumn("side", F.when(intraday_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("bar_date", "side", "place", "symbol", "day_open", "day_close", "move")
    )


def compute_market_breadth(clean_bars: DataFrame) -> DataFrame:
    """Count advancing, declining and flat symbols per timestamp, with the advance-decline line."""
    breadth_df = (
        with_window_measures(
            clean_bars, TRADING_DAY_SLICING, prev_close=lag_value(F.col("close"))
        )
        .groupBy("bar_date", "time")
        .agg(
            F.count("*").alias("n_symbols"),
            F.expr("count_if(close > prev_close) AS n_up"),
            F.expr("count_if(close < prev_close) AS n_down"),
            F.expr("count_if(close = prev_close) AS n_flat"),
        )
    )
    advance_decline = running_total(F.expr("n_up - n_down"))
    return with_window_measures(
        breadth_df, _MARKET_DAY_SLICING, running_net=advance_decline
    ).drop("bar_date")


def compute_volume_profile(
    clean_bars: DataFrame, slot_width: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Aggregate each symbol's volume by time-of-day slot across all dates."""
    slot_minutes = slot_width // timedelta(minutes=1)
    slot_start = F.expr(
        f"(hour(time) * 60 + minute(time)) DIV {slot_minutes} * {slot_minutes}"
    )
    # With a non-nullable join key, Spark infers no filter and both passes share one scan.
    slots_df = clean_bars.withColumn("slot", F.zeroifnull(slot_start))
    slot_key = ["symbol", "slot"]
    symbol_volume = F.sum("rough_volume").over(Window.partitionBy("symbol"))
    return (
        clamp_around_median(slots_df, slot_key, "volume", "central_volume")
        .groupBy(*slot_key)
        .agg(
            F.size(F.collect_set("bar_date")).cast("bigint").alias("n_days"),
            F.try_sum("volume").alias("total_volume"),
            F.sum(F.col("volume").cast("double")).alias("rough_volume"),
            F.median("central_volume").alias("median_volume"),
        )
        .withColumn(
            "slot", F.expr("format_string('%02d:%02d', slot DIV 60, slot % 60)")
        )
        .withColumn("volume_share", F.try_divide("rough_volume", symbol_volume))
        .drop("rough_volume")
    )


def with_log_returns(clean_bars: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the previous intraday close; null for each day's first bar."""
    return clean_bars.withColumn(
        "log_return",
        F.log(F.col("close") / F.lag("close").over(TRADING_DAY_SLICING.within)),
    )


def realized_volatility(clean_bars: DataFrame) -> DataFrame:
    """Compute the root sum of squares and absolute maximum of log returns per symbol and date."""
    return (
        with_log_returns(clean_bars)
        .groupBy(*TRADING_DAY_SLICING.keys)
        .agg(
            F.count("log_return").alias("n_returns"),
            F.expr("sqrt(sum(log_return * log_return)) AS realized_volatility"),
            F.max(F.abs("log_return")).alias("largest_move"),
        )
    )


def compute_max_drawdowns(clean_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown of the close, with its peak, trough and recovery.

    The bars after each close at the running peak form a drawdown period: any bars below the peak,
    then at most one that reaches it again. Grouping by period finds the trough and recovery without
    a second pass.
    """
    close, time = F.col("close"), F.col("time")
    negated_time = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - time AS earliness")
    peak_close = F.col("peak.close")
    periods_df = (
        with_window_measures(
            clean_bars,
            TRADING_DAY_SLICING,
            peak=preceding_maximum(F.struct(close, negated_time, time)),
            last_visit=preceding_maximum(F.struct(close, time)),
        )
        .groupBy(
            "symbol",
            F.col("last_visit.time").alias("spell"),
            peak_close.alias("peak_close"),
            F.col("peak.time").alias("peak_time"),
        )
        .agg(
            F.min(F.when(close < peak_close, F.struct(close, time))).alias("trough"),
            F.min(F.when(close >= peak_close, time)).alias("recovery_time"),
        )
    )
    drawdown = F.struct(
        (price_ticks(F.col("trough.close")) / price_ticks(F.col("peak_close"))).alias(
            "retained"
        ),
        F.col("trough.time").alias("trough_time"),
        "peak_close",
        "peak_time",
        "recovery_time",
    )
    return (
        periods_df.groupBy("symbol")
        .agg(F.min(F.when(F.isnotnull("trough"), drawdown)).alias("worst"))
        .select(
            "symbol",
            F.zeroifnull(1 - F.col("worst.retained")).alias("max_drawdown"),
            "worst.peak_close",
            "worst.peak_time",
            "worst.trough_time",
            "worst.recovery_time",
        )
    )

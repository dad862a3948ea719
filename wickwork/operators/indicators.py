"""Technical indicators computed over each symbol's time series of clean bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.operators.ordering import (
    first,
    lag_value,
    running_total,
    cumulative_window,
    with_window_measures,
)
from wickwork.operators.series import BAR_KEY, TRADING_DAY_SLICING
from wickwork.operators.smoothing import ExponentialSmoother, with_prior_levels


def compute_running_vwap(clean_bars: DataFrame) -> DataFrame:
    """Compute the cumulative intraday volume and VWAP at each bar, using the typical price."""
    day_window = cumulative_window(TRADING_DAY_SLICING.within)
    turnover = F.sum(F.expr("(high + low + close) / 3 * volume")).over(day_window)
    volume = F.try_sum("volume").over(day_window)
    return clean_bars.select(
        *BAR_KEY,
        volume.alias("running_volume"),
        F.try_divide(turnover, volume).alias("vwap"),
    )


def compute_bollinger_bands(
    clean_bars: DataFrame, n_bars: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute the ``n_bars`` moving average of the close, with bands at ``n_stddevs`` on each side.

    The window frame spans dates. The preceding closes are copied into each day's partition, so
    each day can be computed independently.
    """
    rolling_window = TRADING_DAY_SLICING.within.rowsBetween(1 - n_bars, 0)
    is_full_window = F.count("*").over(rolling_window) == n_bars
    stddev = F.col("deviation")
    # Averaging identical closes can differ from the close because of floating-point error.
    mean = F.when(stddev == 0, F.col("close")).when(stddev > 0, F.col("mean"))
    return (
        clean_bars.select(
            *TRADING_DAY_SLICING.keys, "time", "close", F.lit(False).alias("borrowed")
        )
        .unionByName(
            _get_lookback_closes(clean_bars, n_bars - 1).withColumn(
                "borrowed", F.lit(True)
            )
        )
        .withColumns(
            {
                "mean": F.avg("close").over(rolling_window),
                "deviation": F.when(
                    is_full_window, F.stddev_pop("close").over(rolling_window)
                ),
            }
        )
        .filter(~F.col("borrowed"))
        .select(
            *BAR_KEY,
            "close",
            mean.alias("moving_average"),
            (mean + stddev * n_stddevs).alias("upper_band"),
            (mean - stddev * n_stddevs).alias("lower_band"),
        )
    )


def _get_lookback_closes(clean_bars: DataFrame, n: int) -> DataFrame:
    """Return each symbol's last ``n`` closes before each day, keyed by that day."""

    def take_latest(quotes: Column) -> Column:
        return F.slice(F.sort_array(quotes, asc=False), 1, n)

    # Every day has at least one bar, so a lookback of n days is always enough.
    prior_day_tails = F.collect_list("tail").over(
        TRADING_DAY_SLICING.across.rowsBetween(-max(n, 1), -1)
    )
    return (
        clean_bars.groupBy(*TRADING_DAY_SLICING.keys)
        .agg(take_latest(F.collect_list(F.struct("time", "close"))).alias("tail"))
        .withColumn("quotes", take_latest(F.flatten(prior_day_tails)))
        .select(*TRADING_DAY_SLICING.keys, F.inline("quotes"))
    )


def compute_macd(
    clean_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    The signal line is an EMA of a difference of EMAs. An EMA of an EMA equals a weighted sum of
    the two individual EMAs, so all four columns derive from three EMAs of the close in one pass.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("The three spans must differ.")
    # Smooth the change since the first close to keep rounding errors proportional to price changes.
    baseline = F.col("first_close")
    smoothers = {
        f"ema_{span}": ExponentialSmoother(
            F.col("close") - baseline, decay=1 - 2 / (span + 1), start=F.lit(0.0)
        )
        for span in (fast, slow, signal)
    }
    baseline_df = with_window_measures(
        clean_bars, TRADING_DAY_SLICING, first_close=first(F.col("close"))
    )
    ema_df = with_prior_levels(
        baseline_df, TRADING_DAY_SLICING, **smoothers
    ).withColumns(
        {name: smoother.step(F.col(name)) for name, smoother in smoothers.items()}
    )

    def compute_signal_term(span: int) -> Column:
        return (F.col(f"ema_{span}") - F.col(f"ema_{signal}")) * (
            (span - 1) / (span - signal)
        )

    indicators = {
        f"ema_{fast}": baseline + F.col(f"ema_{fast}"),
        f"ema_{slow}": baseline + F.col(f"ema_{slow}"),
        "macd": F.col(f"ema_{fast}") - F.col(f"ema_{slow}"),
        "macd_signal": compute_signal_term(fast) - compute_signal_term(slow),
    }
    return ema_df.select(
        *BAR_KEY,
        *(_snap_to_zero(expr).alias(name) for name, expr in indicators.items()),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def compute_rsi(clean_bars: DataFrame, n_bars: int = 14) -> DataFrame:
    """Compute the relative strength index: smoothed gains as a percentage of gains plus losses.

    The averages are seeded with simple means of the first ``n_bars`` price changes. Those changes
    are therefore scaled up to offset the decay applied to them before the first RSI value.
    """
    decay = 1 - 1 / n_bars
    n_changes = F.col("bar_no") - 1
    warmup_weight = F.pow(decay, F.least(n_changes - n_bars, F.lit(0)))
    price_changes_df = with_window_measures(
        clean_bars,
        TRADING_DAY_SLICING,
        bar_no=running_total(F.lit(1)),
        prev_close=lag_value(F.col("close")),
    ).withColumn(
        "move", F.zeroifnull(F.col("close") - F.col("prev_close")) * warmup_weight
    )
    zero = F.lit(0.0)
    gain_smoother = ExponentialSmoother(F.greatest("move", zero), decay, zero)
    loss_smoother = ExponentialSmoother(F.greatest(-F.col("move"), zero), decay, zero)
    avg_gain = gain_smoother.step(F.col("gain"))
    avg_loss = loss_smoother.step(F.col("loss"))
    rsi = F.when(n_changes >= n_bars, F.try_divide(avg_gain, avg_gain + avg_loss) * 100)
    return with_prior_levels(
        price_changes_df, TRADING_DAY_SLICING, gain=gain_smoother, loss=loss_smoother
    ).select(*BAR_KEY, rsi.alias("rsi"))


def compute_heikin_ashi(clean_bars: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi candles: open is the prior body's midpoint, close is the OHLC mean."""
    open_smoother = ExponentialSmoother(
        F.col("smooth_close"), decay=0.5, start=F.expr("(open + close) / 2")
    )
    smooth_close_df = clean_bars.withColumn(
        "smooth_close", F.expr("(open + high + low + close) / 4")
    )
    return with_prior_levels(
        smooth_close_df, TRADING_DAY_SLICING, smooth_open=open_smoother
    ).select(
        *BAR_KEY,
        "smooth_open",
        F.greatest("high", "smooth_open", "smooth_close").alias("smooth_high"),
        F.least("low", "smooth_open", "smooth_close").alias("smooth_low"),
        "smooth_close",
    )

"""Data quality checks for invalid, missing, stale and late bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.clock import floor_time, seconds_between
from wickwork.functions.numbers import TICKS_PER_UNIT, price_ticks
from wickwork.operators.ordering import (
    SliceSpec,
    preceding_maximum,
    cumulative_window,
    with_window_measures,
)
from wickwork.operators.series import MINUTE, TRADING_DAY_SLICING, bar_date
from wickwork.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

# IDs are unique per symbol, so an ID block holds at most about four million rows per symbol.
_ID_BLOCK_BITS = 22
_ID_BLOCK_SLICING = SliceSpec(by=("series",), slice="id_block", order="record_id")

_VIOLATION_CONDITIONS = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS),
    "non_positive_price": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "low <= high AND (least(open, close) < low OR greatest(open, close) > high)",
    "negative_volume": "volume < 0",
    "inserted_before_time": "event_time < time",
}


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation rule."""
    violations = F.array(
        *(
            F.when(F.expr(condition), rule)
            for rule, condition in _VIOLATION_CONDITIONS.items()
        )
    )
    has_violation = " OR ".join(
        f"({condition})" for condition in _VIOLATION_CONDITIONS.values()
    )
    return bars.filter(has_violation).select(
        "symbol",
        "record_id",
        "time",
        F.explode(F.array_compact(violations)).alias("fault"),
    )


def find_minute_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing minutes between consecutive bars of the same symbol and date."""
    time, next_time = F.col("time"), F.col("resumed")
    return (
        bars.filter("symbol IS NOT NULL AND time IS NOT NULL")
        .select("symbol", floor_time(time, MINUTE).alias("time"))
        .distinct()
        .withColumn("bar_date", bar_date())
        .withColumn("resumed", F.lead(time).over(TRADING_DAY_SLICING.within))
        .select(
            "symbol",
            (time + F.lit(MINUTE)).alias("gap_start"),
            (next_time - F.lit(MINUTE)).alias("gap_end"),
            (seconds_between(time, next_time) / 60 - 1)
            .cast("bigint")
            .alias("n_minutes"),
        )
        .filter(F.col("n_minutes") > 0)
    )


def find_stale_price_runs(clean_bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with identical OHLC prices.

    Runs are found within each day first. Only a day's first and last run can cross a day
    boundary, so only those two are then merged across the symbol's history.
    """
    day_window = TRADING_DAY_SLICING.within
    prices = F.col("prices")
    daily_runs = (
        clean_bars.withColumn("prices", F.struct(*PRICE_COLUMNS))
        .withColumns(
            {
                "moved": ~F.equal_null(prices, F.lag(prices).over(day_window)),
                "ends_day": F.lead("time").over(day_window).isNull(),
            }
        )
        .withColumn("piece_no", F.count_if("moved").over(cumulative_window(day_window)))
        .groupBy(*TRADING_DAY_SLICING.keys, "piece_no", *PRICE_COLUMNS)
        .agg(
            F.min("time").alias("run_start"),
            F.max("time").alias("run_end"),
            F.count("*").alias("n_bars"),
            F.try_sum("volume").alias("total_volume"),
            F.bool_or("ends_day").alias("ends_day"),
        )
    )
    starts_day = F.col("piece_no") == 1
    at_day_boundary = starts_day | F.col("ends_day")
    merge_window = Window.partitionBy("symbol", "inside_day").orderBy("run_start")
    continues_run = starts_day & F.equal_null(prices, F.lag(prices).over(merge_window))
    return (
        daily_runs.filter(at_day_boundary | (F.col("n_bars") >= min_bars))
        .withColumns(
            {
                "prices": F.struct(*PRICE_COLUMNS),
                "inside_day": F.when(~at_day_boundary, F.col("bar_date")),
            }
        )
        .withColumn("moved", ~continues_run)
        .withColumn("run_no", F.count_if("moved").over(cumulative_window(merge_window)))
        .groupBy("symbol", "inside_day", "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_bars").alias("n_bars"),
            F.max("close").alias("close"),
            F.when(
                F.every(F.isnotnull("total_volume")), F.try_sum("total_volume")
            ).alias("total_volume"),
        )
        .filter(F.col("n_bars") >= min_bars)
        .drop("inside_day", "run_no")
    )


def find_price_spikes(
    clean_bars: DataFrame, half_window: int = 5, threshold_pct: int = 10
) -> DataFrame:
    """Find bars whose close is more than ``threshold_pct`` percent from the rolling median close.

    The window covers the bar and up to ``half_window`` bars of the same date on either side.
    """
    window_ticks = F.collect_list("ticks").over(
        TRADING_DAY_SLICING.within.rowsBetween(-half_window, half_window)
    )
    median_sql = "(around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2"
    return (
        clean_bars.withColumn("ticks", price_ticks(F.col("close")))
        .withColumn("around", F.sort_array(window_ticks))
        .withColumn("median", F.expr(median_sql))
        .filter(F.expr("abs(ticks - median) * 100") > F.col("median") * threshold_pct)
        .select(
            "symbol",
            "time",
            "record_id",
            "close",
            (F.col("median") / TICKS_PER_UNIT).alias("local_median"),
            F.expr("ticks / median - 1 AS deviation"),
        )
    )


def compute_freshness(bars: DataFrame) -> DataFrame:
    """Compute each symbol's lag behind the table's latest bar and its out-of-order bar count.

    A bar is out of order if its symbol has a later bar with a lower ``record_id``.
    """
    timestamped_bars = bars.filter(F.isnotnull("time")).select(
        F.struct("symbol").alias("series"),
        F.shiftright("record_id", _ID_BLOCK_BITS).alias("id_block"),
        "record_id",
        "time",
    )
    latest_time = bars.agg(F.max("time")).scalar()
    return (
        with_window_measures(
            timestamped_bars,
            _ID_BLOCK_SLICING,
            reached=preceding_maximum(F.col("time")),
        )
        .groupBy("series.symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("time").alias("last_time"),
            F.expr("count_if(time < reached) AS n_out_of_order"),
        )
        .withColumn("newest", latest_time)
        .withColumn(
            "seconds_behind", seconds_between(F.col("last_time"), F.col("newest"))
        )
        .select("symbol", "n_rows", "last_time", "seconds_behind", "n_out_of_order")
    )

"""Per-symbol time series of clean bars, the input to indicators, screens and models.

A clean series has one bar per symbol and timestamp, so the daily row count is bounded even for hot
symbols. Work is therefore partitioned by day: windows over bars never span multiple days, and
only one summary row per day is ever sorted across a symbol's full history.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.clock import epoch_micros, floor_time, seconds_between
from wickwork.operators.keyed import get_latest_per_key
from wickwork.operators.ordering import SliceSpec, running_maximum, with_window_measures
from wickwork.schemas import OHLCV_COLUMNS, PRICE_COLUMNS
from wickwork.session import prepare_join_side

BAR_KEY = ("symbol", "time")
TRADING_DAY_SLICING = SliceSpec(by=("symbol",), slice="bar_date", order="time")
MINUTE = timedelta(minutes=1)

_VALID_BAR_CONDITION = " AND ".join(
    [
        *(f"{price} > 0 AND {price} < double('inf')" for price in PRICE_COLUMNS),
        "volume >= 0",
    ]
)


def bar_date() -> Column:
    """Return the date of a bar's market time."""
    return F.col("time").cast("date")


def deduplicate_bars(bars: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate bars by symbol and time, keeping the latest insert and dropping null keys."""
    keyed_bars = bars.filter("symbol IS NOT NULL AND time IS NOT NULL")
    return get_latest_per_key(
        keyed_bars, BAR_KEY, "event_time", ["record_id"], count_as
    )


def clean_bars(bars: DataFrame, columns: Sequence[str] = OHLCV_COLUMNS) -> DataFrame:
    """Keep bars with finite positive prices and non-negative volume, one per symbol and time.

    Returns ``symbol``, ``time``, ``bar_date`` and the given columns; unused ones aren't shuffled.
    """
    required_columns = dict.fromkeys([*BAR_KEY, "event_time", "record_id", *columns])
    valid_bars = bars.filter(_VALID_BAR_CONDITION).select(*required_columns)
    return deduplicate_bars(valid_bars).select(
        *BAR_KEY, bar_date().alias("bar_date"), *columns
    )


def ohlcv_aggregates() -> list[Column]:
    """Return aggregates that roll up bars with distinct timestamps into one OHLCV bar."""
    return [
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    ]


def resample(bars: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Resample clean bars into midnight-aligned buckets of each width, in a single shuffle."""
    if any(width < 1 or 24 * 60 % width for width in widths_minutes):
        raise ValueError("Each width must divide a day into whole buckets.")
    buckets = (
        F.struct(
            F.lit(width).alias("width_minutes"),
            floor_time(F.col("time"), width * MINUTE).alias("bucket_start"),
        )
        for width in dict.fromkeys(widths_minutes)
    )
    return (
        bars.repartition(*TRADING_DAY_SLICING.keys)
        .select("*", F.inline(F.array(*buckets)))
        .groupBy("width_minutes", "symbol", "bucket_start", "bar_date")
        .agg(*ohlcv_aggregates())
        .drop("bar_date")
    )


def forward_fill_minutes(bars: DataFrame, max_fill: int) -> DataFrame:
    """Keep minute-aligned clean bars and forward-fill intraday gaps with the last close.

    A close is filled forward for at most ``max_fill`` minutes, after which it is considered stale.
    Generated rows have zero volume and are flagged as ``filled``.
    """
    time = F.col("time")
    minutes_to_next = (
        seconds_between(time, F.lead(time).over(TRADING_DAY_SLICING.within)) / 60
    )
    n_added = F.least(F.zeroifnull(minutes_to_next.cast("int") - 1), F.lit(max_fill))
    is_filled = F.col("step") > 0
    return (
        bars.filter(time == floor_time(time, MINUTE))
        .withColumn("n_added", n_added)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "n_added")))
        .select(
            "symbol",
            (time + F.lit(MINUTE) * F.col("step")).alias("time"),
            *(
                F.expr(f"IF(step > 0, close, {price}) AS {price}")
                for price in PRICE_COLUMNS
            ),
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def with_next_minute_bar(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_*`` columns from the symbol's clean bar exactly one minute later, or null if none.

    Bars in a day's first minute are copied to the previous day's partition for cross-day lookups.
    """
    actual_date = bar_date()
    partition_dates = F.array_distinct(
        F.array(actual_date, F.to_date(F.col("time") - F.lit(MINUTE)))
    )
    minute_micros = MINUTE // timedelta(microseconds=1)
    next_minute_window = (
        Window.partitionBy(*TRADING_DAY_SLICING.keys)
        .orderBy("_micros")
        .rangeBetween(minute_micros, minute_micros)
    )
    return (
        bars.withColumn("bar_date", F.explode(partition_dates))
        .withColumns(
            {
                "_micros": epoch_micros(F.col("time")),
                "_lent": F.col("bar_date") < actual_date,
            }
        )
        .withColumns(
            {f"next_{name}": F.first(name).over(next_minute_window) for name in columns}
        )
        .filter(~F.col("_lent"))
        .drop("_micros", "_lent")
    )


def lookup_prices_as_of(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each request to the latest close for its ``symbol`` at or before ``requested_at``.

    Expects clean bars. Requests may be skewed by symbol or timestamp, so only one probe row per
    requested symbol and minute enters the window. Each minute is aggregated into one row holding
    the quote in effect at its start and any quotes during it, then equi-joined to the requests.
    """
    keyed_requests = requests.withColumn(
        "minute", floor_time(F.col("requested_at"), MINUTE)
    )
    probes = (
        keyed_requests.select("symbol", F.col("minute").alias("time"))
        .dropna()
        .distinct()
    )
    timeline = (
        bars.select(*BAR_KEY, F.struct("time", "close").alias("quote"))
        .unionByName(probes, allowMissingColumns=True)
        .withColumn("bar_date", bar_date())
    )
    minute = floor_time(F.col("time"), MINUTE)
    quotes_by_minute = (
        with_window_measures(
            timeline, TRADING_DAY_SLICING, standing=running_maximum(F.col("quote"))
        )
        .filter(F.isnull("quote") | (F.col("time") > minute))
        .groupBy("symbol", minute.alias("minute"))
        .agg(F.collect_list("standing").alias("quotes"))
    )
    eligible_quotes = F.filter(
        "quotes", lambda quote: quote["time"] <= F.col("requested_at")
    )
    return (
        keyed_requests.join(
            prepare_join_side(quotes_by_minute), ["symbol", "minute"], "left"
        )
        .withColumn("quote", F.array_max(eligible_quotes))
        .select(
            *requests.columns,
            F.col("quote.time").alias("bar_time"),
            "quote.close",
            seconds_between(F.col("quote.time"), F.col("requested_at")).alias(
                "age_seconds"
            ),
        )
    )

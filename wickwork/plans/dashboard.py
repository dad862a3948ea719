"""Queries for the candlestick dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import candles
from wickwork.operators.members import (
    ALL_MEMBERS,
    MemberSet,
    exclude_symbols,
    include_symbols,
    make_member_set,
    get_symbol_domain,
)
from wickwork.operators.series import BAR_KEY, bar_date
from wickwork.plans.settings import FEATURED_SYMBOL, LAST_SEEN_COMMIT
from wickwork.sources.catalog import read_snapshot
from wickwork.sources.dataset import register_input_table, read_table

OTHER_SYMBOLS = ALL_MEMBERS - (make_member_set(FEATURED_SYMBOL) | make_member_set(None))


def candles_one_symbol(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] = (FEATURED_SYMBOL,)
) -> DataFrame:
    """Build the first sheet's time-ordered candles, by default for the featured symbol."""
    served = read_snapshot(spark, register_input_table(spark, data_dir, "served_bars"))
    return candles.sort_by_time(candles.build_candles(include_symbols(served, symbols)))


def candles_other_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded: Sequence[str | None] = (FEATURED_SYMBOL, None)
) -> DataFrame:
    """Build the second sheet's time-ordered candles, aggregated across all non-excluded symbols."""
    served = read_snapshot(spark, register_input_table(spark, data_dir, "served_bars"))
    return candles.sort_by_time(
        candles.build_candles(exclude_symbols(served, excluded))
    )


def candles_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles per symbol, for sheets that must not aggregate across symbols."""
    return candles.build_candles(read_table(spark, data_dir, "served_bars"), by=BAR_KEY)


def candles_restated_since(
    spark: SparkSession, data_dir: str, *, commit: str = LAST_SEEN_COMMIT
) -> DataFrame:
    """Return the candles changed since ``commit``, for an incremental dashboard refresh."""
    return candles.get_restated_candles(
        read_table(spark, data_dir, "served_bars"), commit
    )


def price_measures_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC averages, sums, and open-close and high-low spreads per symbol and date."""
    served = read_table(spark, data_dir, "served_bars").withColumn(
        "bar_date", bar_date()
    )
    return candles.aggregate_price_measures(served, by=["symbol", "bar_date"])


def symbol_filter_members(
    spark: SparkSession, data_dir: str, *, selection: MemberSet = OTHER_SYMBOLS
) -> DataFrame:
    """List the symbols available in the dashboard filter and flag those in ``selection``."""
    return get_symbol_domain(read_table(spark, data_dir, "served_bars"), selection)

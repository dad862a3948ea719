"""Landing table transformations: parsing raw records, validating them and assigning IDs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import parse_bar_time
from wickwork.functions.numbers import parse_decimal
from wickwork.operators.ordering import with_global_row_number
from wickwork.operators.rows import evaluate_once
from wickwork.schemas import HISTORY_FIELDS, MAX_SYMBOL_LENGTH, OHLCV_COLUMNS


def with_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Add a constant ``symbol`` column to the rows of a single-symbol file or feed."""
    return df.withColumn("symbol", F.lit(symbol))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union several feeds by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, feeds)


def conform_bars(raw_df: DataFrame) -> DataFrame:
    """Parse the string fields of feed records and set a rejection ``reason`` on invalid ones.

    An existing reason from an earlier step takes precedence. Otherwise it is the first of
    ``bad_time``, ``bad_number`` and ``long_symbol`` that applies. Numbers are neither rounded nor
    range-checked.
    """
    parsed_fields = F.struct(
        parse_bar_time(F.col("time")).alias("time"),
        *(parse_decimal(F.col(name)).alias(name) for name in OHLCV_COLUMNS),
    )
    reason = (
        F.when(F.isnull("time"), "bad_time")
        .when(F.greatest(*map(F.isnull, OHLCV_COLUMNS)), "bad_number")
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "long_symbol")
    )
    if "reason" in raw_df.columns:
        reason = F.coalesce("reason", reason)
    return (
        evaluate_once(raw_df, "typed", parsed_fields)
        .withColumns({name: F.col(f"typed.{name}") for name in HISTORY_FIELDS})
        .withColumn("reason", reason)
        .drop("typed")
    )


def fill_missing_event_time(df: DataFrame, now: Column) -> DataFrame:
    """Default a missing or null ``event_time`` to the insertion time ``now``.

    The caller supplies the timestamp so that retries are idempotent.
    """
    event_time = F.coalesce("event_time", now) if "event_time" in df.columns else now
    return df.withColumn("event_time", event_time)


def assign_record_ids(
    df: DataFrame, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Assign sequential record IDs in the given order, starting at ``after + 1``."""
    return with_global_row_number(df, order_by, "record_id", start=after + 1)

"""Validation, replay ordering and lookups for the vendor's CSV history.

The input has one row per line, with ``file_id``, ``line_no``, ``symbol`` and the raw ``line``.
Line 0 of each file is its header, and the newest bar comes first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_ntz_literal
from wickwork.functions.csv_text import split_csv_line
from wickwork.functions.json_text import encode_message
from wickwork.operators.keyed import get_latest_per_key, null_safe_anti_join
from wickwork.operators.landing import conform_bars
from wickwork.operators.messages import symbol_or_null
from wickwork.operators.ordering import with_group_row_number
from wickwork.operators.rows import filter_valid, evaluate_once, filter_rejected
from wickwork.schemas import FEED_FIELDS, HISTORY_FIELDS, OHLCV_COLUMNS
from wickwork.session import cached, truncate_lineage

SOURCE_COLUMNS = ("file_id", "line_no")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each data line into six string fields, or reject it with the reason ``field_count``."""
    fields = split_csv_line(F.col("line"), len(HISTORY_FIELDS))
    return evaluate_once(lines.filter(F.col("line_no") > 0), "fields", fields).select(
        *lines.columns,
        *(
            F.get("fields", index).alias(name)
            for index, name in enumerate(HISTORY_FIELDS)
        ),
        F.when(F.isnull("fields"), "field_count").alias("reason"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its six typed values or a rejection ``reason``."""
    return conform_bars(split_lines(lines))


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the bars from valid lines, with their symbol and source columns."""
    return filter_valid(validated).select("symbol", *SOURCE_COLUMNS, *HISTORY_FIELDS)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reasons."""
    return filter_rejected(validated).select(
        *SOURCE_COLUMNS, "symbol", "line", "reason"
    )


def to_feed_records(lines: DataFrame) -> DataFrame:
    """Convert six-field lines to feed records: unvalidated strings and a flat JSON ``body``."""
    return filter_valid(split_lines(lines)).select(
        *SOURCE_COLUMNS,
        "symbol",
        *HISTORY_FIELDS,
        encode_message(*FEED_FIELDS).alias("body"),
    )


def replay_order() -> list[Column]:
    """Return oldest-first sort keys. Files are newest-first, so later lines sort first on ties."""
    return [F.asc("time"), F.asc("file_id"), F.desc("line_no")]


def with_bar_position(bars: DataFrame) -> DataFrame:
    """Add ``bar_position``, each bar's 0-based index in its symbol's replay order."""
    # Row numbering samples its input first, so cache it to avoid parsing the lines twice.
    with cached(bars):
        return with_group_row_number(
            bars, by=["symbol"], order=replay_order(), name="bar_position"
        )


def lookup_bars(indexed_bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each requested ``symbol`` and ``bar_position``; ``found`` indicates a match.

    Each request matches at most one bar, and adaptive execution handles skew from repeated keys.
    """
    return requests.join(indexed_bars, ["symbol", "bar_position"], "left").select(
        "request_id",
        "symbol",
        "bar_position",
        F.isnotnull("time").alias("found"),
        *HISTORY_FIELDS,
    )


def get_next_bars(
    indexed_bars: DataFrame, cursors: DataFrame, page_size: int
) -> DataFrame:
    """Return up to ``page_size`` bars from each request's ``bar_position``, without wraparound.

    A page spans at most two blocks of ``page_size`` positions, so the range join becomes an
    equi-join. Neither side is broadcast, as both grow and use far more memory than their file
    sizes suggest.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one bar.")
    position = F.col("bar_position")
    block = F.call_function("div", position, F.lit(page_size))
    blocks = F.sequence(block, block + (position % page_size > 0).cast("bigint"))
    requested_blocks = cursors.filter((position >= 0) & F.isnotnull("symbol")).select(
        "request_id",
        "symbol",
        position.alias("cursor"),
        F.explode(blocks).alias("block"),
    )
    bars = indexed_bars.select(
        "symbol", position, *HISTORY_FIELDS, block.alias("block")
    )
    return (
        requested_blocks.join(bars.hint("merge"), ["block", "symbol"])
        .filter((position - F.col("cursor")).between(0, page_size - 1))
        .select("request_id", "symbol", "bar_position", *HISTORY_FIELDS)
    )


def find_missing_bars(bars: DataFrame, served_bars: DataFrame) -> DataFrame:
    """Return one history bar for each symbol and time missing from the served table.

    Deduplication keeps the first matching line of the latest download. The served table is only
    read for the time range that the history covers.
    """
    key = ("symbol", "time")
    candidates = bars.withColumns(
        {"symbol": symbol_or_null(), "earliness": -F.col("line_no")}
    )
    missing = truncate_lineage(
        get_latest_per_key(candidates, key, "file_id", ["earliness"])
    )
    min_time, max_time = missing.agg(F.min("time"), F.max("time")).first()
    if min_time is not None:
        served_in_range = served_bars.filter(
            F.col("time").between(
                timestamp_ntz_literal(min_time), timestamp_ntz_literal(max_time)
            )
        )
        # An anti join can't split skewed partitions on its right side, so deduplicate it first.
        missing = null_safe_anti_join(missing, served_in_range.select(*key).distinct())
    return missing.select("symbol", *HISTORY_FIELDS, *SOURCE_COLUMNS)


def find_conflicting_downloads(bars: DataFrame) -> DataFrame:
    """Find the symbols and times whose history lines have conflicting OHLCV values."""
    variants = bars.groupBy("symbol", "time", "file_id", *OHLCV_COLUMNS).agg(
        F.count("*").alias("n")
    )
    return (
        variants.groupBy("symbol", "time")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_distinct(*OHLCV_COLUMNS).alias("n_variants"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .filter(F.col("n_variants") > 1)
    )

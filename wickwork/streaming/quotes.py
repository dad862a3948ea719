"""Live tables built from the change stream: five-minute bars and each symbol's latest quote."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.clock import floor_time
from wickwork.operators.keyed import get_latest_per_key
from wickwork.operators.messages import decode_messages
from wickwork.operators.series import BAR_KEY, bar_date, ohlcv_aggregates
from wickwork.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    FEED_FIELDS,
    OHLCV_COLUMNS,
    TOPIC_TIEBREAK,
)
from wickwork.sources.catalog import Address
from wickwork.sources.keyed_tables import KeyedTable
from wickwork.sources.tables import PartitionedTable, symbol_shard
from wickwork.streaming.runner import StreamSettings, start_foreach_batch

_CHANGE_SCHEMA = f"{BAR_SCHEMA}, topic_offset BIGINT, topic_partition BIGINT"
_SYMBOL_OHLCV_SCHEMA = (
    "symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
)
_BUCKET_SCHEMA = (
    f"bucket_start TIMESTAMP_NTZ, {_SYMBOL_OHLCV_SCHEMA}, n_bars BIGINT, day DATE"
)
_MINUTE_SCHEMA = (
    f"bucket_start TIMESTAMP_NTZ, {_SYMBOL_OHLCV_SCHEMA}, time TIMESTAMP_NTZ, event_time TIMESTAMP_NTZ, "
    "record_id BIGINT, topic_offset BIGINT, topic_partition BIGINT, day DATE"
)
_BUCKET_KEY = ("day", "symbol", "bucket_start")
_SAME_VERSION_TIEBREAK = ("record_id", *TOPIC_TIEBREAK)


def stream_resampled_bars(
    messages: DataFrame,
    target: Address,
    settings: StreamSettings,
    bucket_width: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Maintain bars resampled to ``bucket_width`` in the ``target`` table.

    A running aggregate would double-count a corrected minute bar. The latest version of each minute
    bar is therefore stored too, and the buckets affected by a batch are recomputed.
    """
    if timedelta(days=1) % bucket_width:
        raise ValueError("The width must divide a day into whole buckets.")
    spark = messages.sparkSession
    minute_key = [*_BUCKET_KEY, "time"]
    minute_table = KeyedTable(
        spark, target.part("minutes"), _MINUTE_SCHEMA, minute_key, "day"
    )
    bucket_table = KeyedTable(
        spark, target.part("bars"), _BUCKET_SCHEMA, _BUCKET_KEY, "day"
    )
    bucket_table.create_view(
        target.name, ["symbol", "bucket_start", *OHLCV_COLUMNS, "n_bars"]
    )

    def get_latest_minute_bars(existing: DataFrame, changes: DataFrame) -> DataFrame:
        combined = existing.unionByName(changes, allowMissingColumns=True)
        return get_latest_per_key(
            combined, BAR_KEY, "event_time", [*_SAME_VERSION_TIEBREAK, "commit_id"]
        )

    def recompute_buckets(written_bars: DataFrame, batch_id: str) -> None:
        affected_keys = written_bars.select(*_BUCKET_KEY)
        minute_bars = minute_table.matching(affected_keys, along="bucket_start")
        bucket_table.replace(
            affected_keys,
            minute_bars.groupBy(*_BUCKET_KEY).agg(*ohlcv_aggregates()),
            batch_id,
        )

    def merge_batch(changes: DataFrame, batch_id: str) -> None:
        minute_table.merge(
            changes, get_latest_minute_bars, batch_id, then=recompute_buckets
        )

    complete_bars = (
        decode_messages(messages).drop("broker_time").dropna(subset=FEED_FIELDS)
    )
    bucket_columns = {
        "bucket_start": floor_time(F.col("time"), bucket_width),
        "day": bar_date(),
    }
    return start_foreach_batch(
        complete_bars.withColumns(bucket_columns), settings, merge_batch
    )


def stream_latest_quote_table(
    messages: DataFrame, target: Address, settings: StreamSettings, n_shards: int = 1
) -> StreamingQuery:
    """Maintain each symbol's latest bar in the ``target`` table.

    A late or replayed bar never overwrites a newer one, but a correction to the latest bar applies.
    """
    quote_table = PartitionedTable(
        messages.sparkSession, target.store, f"{_CHANGE_SCHEMA}, shard INT", ["shard"]
    )
    quote_table.create_view(target.name, BAR_COLUMNS)

    def get_latest_quotes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        combined = existing.unionByName(changes)
        return get_latest_per_key(
            combined, ["symbol"], "time", ["event_time", *_SAME_VERSION_TIEBREAK]
        )

    def merge_batch(changes: DataFrame, batch_id: str) -> None:
        quote_table.merge(changes, get_latest_quotes, batch_id)

    quotes = (
        decode_messages(messages)
        .drop("broker_time")
        .dropna(subset=["symbol", "time", "close"])
        .withColumn(
            "shard", symbol_shard(quote_table.fixed_setting("n_shards", n_shards))
        )
    )
    return start_foreach_batch(quotes, settings, merge_batch)

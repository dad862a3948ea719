"""A materialized candlestick table, refreshed incrementally from the served table.

Each refresh uses the served bars to recompute only the candles whose bars the batch wrote or
replaced. A correction therefore fully replaces the old value, and one that changes a bar's time
updates both the old and the new candle.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.operators.candles import (
    CANDLE_COLUMNS,
    STORED_CANDLE_SCHEMA,
    merge_price_totals,
    sort_by_time,
    aggregate_price_totals,
    with_candles,
)
from wickwork.operators.keyed import is_from_batch
from wickwork.operators.members import MemberSet
from wickwork.operators.series import BAR_KEY, bar_date
from wickwork.sources.catalog import Address
from wickwork.sources.keyed_tables import KeyedTable
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamSettings
from wickwork.streaming.upserts import stream_upsert


class CandleTable(KeyedTable):
    """One candle per symbol and time. Readers use ``address.name``, a view without the totals."""

    def __init__(self, spark: SparkSession, address: Address) -> None:
        schema = f"time TIMESTAMP_NTZ, symbol STRING, {STORED_CANDLE_SCHEMA}, day DATE"
        super().__init__(spark, address.store, schema, BAR_KEY, partition="day")
        self.name = address.name
        self.create_view(self.name, [*BAR_KEY, *CANDLE_COLUMNS])

    def start_from(self, served_table: ServedTable) -> None:
        """Backfill candles from all served bars, unless the backfill has already run."""
        if self.is_done("start"):
            return
        served_table.finish_interrupted()
        self.load(_build_candles(served_table.read()))
        self.mark_done("start")

    def refresh(
        self, served_table: ServedTable, changes: DataFrame, commit_id: str
    ) -> None:
        """Recompute the candles affected by one commit to the served table."""
        written_keys = changes.filter(is_from_batch()).select(*BAR_KEY)
        replaced_keys = changes.filter("outcome = 'replaced'").select(
            "symbol", "former_time"
        )
        affected_keys = written_keys.union(replaced_keys)
        candles = _build_candles(served_table.matching(affected_keys, along="time"))
        self.replace(affected_keys.withColumn("day", bar_date()), candles, commit_id)

    def sheet(self, symbols: MemberSet) -> DataFrame:
        """Aggregate candles across ``symbols`` from the stored totals alone, sorted by time."""
        totals = merge_price_totals(
            self.read().filter(symbols.holds(F.col("symbol"))), ["time"]
        )
        return sort_by_time(with_candles(totals).select("time", *CANDLE_COLUMNS))


def _build_candles(bars: DataFrame) -> DataFrame:
    return with_candles(aggregate_price_totals(bars, BAR_KEY)).withColumn(
        "day", bar_date()
    )


def stream_candlesticks(
    spark: SparkSession,
    topic: Topic,
    table: ServedTable,
    candles: CandleTable,
    quarantine: str,
    settings: StreamSettings,
    **options: Any,
) -> StreamingQuery:
    """Upsert the topic into the served table and refresh the candles after each batch.

    ``settings.every`` is the refresh interval, 30 seconds by default. This stream must be the
    served table's only writer, or the candles will miss other writers' changes. Additional
    ``options`` are passed to ``stream_upsert``.
    """

    def refresh_candles(changes: DataFrame, commit_id: str) -> None:
        candles.refresh(table, changes, commit_id)

    candles.start_from(table)
    return stream_upsert(
        spark, topic, table, quarantine, settings, then=refresh_candles, **options
    )

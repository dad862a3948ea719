"""Streams that monitor the feed: when it was active, and whether its bars reached the topic.

Spark's session windows and stream-stream outer joins both require a watermark and drop late rows.
These streams must accept arbitrarily late data, so each stores its results in a table partitioned
by day. A late row recomputes only the sessions for its day, or the deliveries for its bar.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.operators.feed import (
    extract_bar_keys,
    with_first_delivery_time,
    merge_sessions,
    extract_heartbeats,
    build_partial_sessions,
)
from wickwork.operators.messages import decode_messages
from wickwork.sources.catalog import Address, read_snapshot
from wickwork.sources.keyed_tables import KeyedTable
from wickwork.sources.tables import PartitionedTable, symbol_shard
from wickwork.streaming.runner import StreamSettings, start_foreach_batch

SESSION_GAP = timedelta(minutes=5)

_SESSION_SCHEMA = (
    "symbol STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_records BIGINT, "
    "day DATE, shard INT"
)
_TRACE_SCHEMA = (
    "time TIMESTAMP_NTZ, symbol STRING, feed_id BIGINT, received_at TIMESTAMP_NTZ, "
    "delivered_at TIMESTAMP_NTZ, broker_time TIMESTAMP_NTZ, day DATE"
)


def stream_sessions(
    replies: DataFrame,
    target: Address,
    settings: StreamSettings,
    max_gap: timedelta = SESSION_GAP,
    n_shards: int = 1,
) -> StreamingQuery:
    """Maintain each symbol's sessions, split at midnight, in the ``target`` table.

    ``read_sessions`` merges sessions that span midnight.
    """
    session_table = PartitionedTable(
        replies.sparkSession, target, _SESSION_SCHEMA, ["day", "shard"]
    )
    shard = symbol_shard(session_table.fixed_setting("n_shards", n_shards))

    def merge_daily_sessions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return merge_sessions(
            existing.unionByName(incoming), ["day", "shard", "symbol"], max_gap
        )

    def merge_batch(heartbeats: DataFrame, batch_id: str) -> None:
        partition_columns = {"day": F.col("session_start").cast("date"), "shard": shard}
        session_table.merge(
            build_partial_sessions(heartbeats, max_gap).withColumns(partition_columns),
            merge_daily_sessions,
            batch_id,
        )

    return start_foreach_batch(extract_heartbeats(replies), settings, merge_batch)


def read_sessions(
    spark: SparkSession, name: str, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Read complete sessions from a table written by ``stream_sessions`` with the same ``max_gap``.

    Only the partial sessions near midnight are sorted across a symbol's full history.
    """
    margin, day = F.lit(2 * max_gap), F.col("day")
    is_within_day = (F.to_date(F.col("session_start") - margin) == day) & (
        F.to_date(F.col("session_end") + margin) == day
    )
    partial_sessions = read_snapshot(spark, name).withColumn(
        "inside_day", F.when(is_within_day, day)
    )
    return merge_sessions(partial_sessions, ["symbol", "inside_day"], max_gap).drop(
        "inside_day"
    )


def stream_deliveries(
    replies: DataFrame,
    messages: DataFrame,
    target: Address,
    settings: StreamSettings,
    deadline: timedelta = timedelta(seconds=30),
) -> StreamingQuery:
    """Track in ``target`` whether and when each feed record reached the topic within ``deadline``.

    ``target`` is a view over one table of both feed records and topic events. An event just after
    midnight is also stored under the previous day, so that each day can be joined independently.
    """
    if deadline > timedelta(days=1):
        raise ValueError("The deadline must not exceed a day.")
    key_columns = ["day", "symbol", "time"]
    trace_table = KeyedTable(
        replies.sparkSession, target.store, _TRACE_SCHEMA, key_columns, partition="day"
    )
    trace_table.create_view(
        target.name,
        [
            "feed_id",
            "symbol",
            "time",
            "delivered_at IS NOT NULL AS delivered",
            "delivered_at",
        ],
        where="feed_id IS NOT NULL",
    )

    def match_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.drop("delivered_at", "commit_id").unionByName(incoming)
        topic_events = combined.filter(F.isnull("feed_id"))
        feed_records = with_first_delivery_time(
            combined.filter(F.isnotnull("feed_id")), topic_events, deadline
        )
        return feed_records.unionByName(
            topic_events.distinct(), allowMissingColumns=True
        )

    def merge_batch(incoming: DataFrame, batch_id: str) -> None:
        trace_table.merge(incoming, match_deliveries, batch_id)

    broker_time = F.col("broker_time")
    candidate_days = F.sequence(
        F.to_date(broker_time - F.lit(deadline)), F.to_date(broker_time)
    )
    topic_events = (
        decode_messages(messages, ["symbol", "time"])
        .dropna(subset=["symbol", "time"])
        .select("symbol", "time", broker_time, F.explode(candidate_days).alias("day"))
    )
    feed_records = extract_bar_keys(replies).withColumn("day", F.to_date("received_at"))
    combined = feed_records.unionByName(topic_events, allowMissingColumns=True)
    return start_foreach_batch(combined, settings, merge_batch)

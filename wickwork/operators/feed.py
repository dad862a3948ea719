"""Validation, heartbeat sessionisation and bar delivery tracking for the feed's reply log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.functions.clock import floor_time, parse_bar_time
from wickwork.functions.json_text import json_kind, json_string, parse_message
from wickwork.operators.landing import conform_bars
from wickwork.operators.ordering import before, cumulative_window
from wickwork.operators.rows import evaluate_once, filter_rejected
from wickwork.schemas import FEED_BODY_SCHEMA, FEED_FIELDS


def parse_replies(replies: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Extract ``fields`` from each ``body`` as string columns and add a rejection ``reason``.

    ``fields`` must include ``symbol``. The reason is ``unparsable`` if the body is not a JSON
    object, ``bad_symbol`` if the symbol is present but not a string, and null otherwise.
    """
    schema = StructType([FEED_BODY_SCHEMA[name] for name in fields])
    reason = F.when(F.isnull("reply"), "unparsable").when(
        ~json_kind(F.col("reply.symbol")).isin("string", "null"), "bad_symbol"
    )
    return evaluate_once(replies, "reply", parse_message(F.col("body"), schema)).select(
        *replies.columns,
        *(json_string(F.col(f"reply.{name}")).alias(name) for name in fields),
        reason.alias("reason"),
    )


def validate_replies(replies: DataFrame) -> DataFrame:
    """Return every reply with its typed bar or a rejection ``reason``."""
    return conform_bars(parse_replies(replies))


def get_rejected_replies(validated: DataFrame) -> DataFrame:
    """Return the raw rejected replies with their rejection reasons."""
    return filter_rejected(validated).select("feed_id", "received_at", "body", "reason")


def extract_heartbeats(replies: DataFrame) -> DataFrame:
    """Return ``symbol`` and ``received_at`` for every reply with a non-empty symbol."""
    replies_with_symbol = parse_replies(replies, ["symbol"]).filter(
        F.col("symbol") != ""
    )
    return replies_with_symbol.select("symbol", "received_at")


def extract_bar_keys(replies: DataFrame) -> DataFrame:
    """Return the keys of replies with a symbol and a valid time, without validating prices."""
    return (
        parse_replies(replies, ["symbol", "time"])
        .select(
            "feed_id",
            "symbol",
            parse_bar_time(F.col("time")).alias("time"),
            "received_at",
        )
        .filter((F.col("symbol") != "") & F.isnotnull("time"))
    )


def build_partial_sessions(heartbeats: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate heartbeats into partial sessions too short to contain a gap over ``max_gap``.

    This yields at most one row per symbol and ``max_gap`` time bucket, regardless of reply volume.
    """
    return (
        heartbeats.groupBy(
            "symbol", floor_time(F.col("received_at"), max_gap).alias("bucket")
        )
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("n_records"),
        )
        .drop("bucket")
    )


def merge_sessions(
    partial_sessions: DataFrame, by: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each group's partial sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*by).orderBy("session_start")
    expires_at = F.max("session_end").over(before(window)) + F.lit(max_gap)
    new_session_start = F.when(F.col("session_start") <= expires_at, None).otherwise(
        F.col("session_start")
    )
    return (
        partial_sessions.withColumn("opens", new_session_start)
        .withColumn("session_start", F.max("opens").over(window))
        .groupBy(*by, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_records").alias("n_records"),
        )
    )


def with_first_delivery_time(
    records: DataFrame, deliveries: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add ``delivered_at``: when each record's bar first reached the topic within ``max_delay``.

    ``deliveries`` holds the ``symbol``, ``time`` and ``broker_time`` of change messages. A bar that
    is replayed in a loop has many records and many deliveries, so a forward as-of join is used to
    avoid a many-to-many join. The distinct timestamps of both sides are unioned and split into
    buckets of length ``max_delay``, and a window finds the next delivery for each timestamp.
    """

    def time_bucket(timestamp: Column) -> Column:
        return floor_time(timestamp, max_delay)

    broker_time = F.col("broker_time")
    received_at = F.col("received_at")
    candidate_buckets = F.array(
        time_bucket(broker_time), time_bucket(broker_time) - F.lit(max_delay)
    )
    timeline = (
        deliveries.select(
            "symbol", "time", "broker_time", broker_time.alias("received_at")
        )
        .withColumn("stretch", F.explode(candidate_buckets))
        .unionByName(
            records.select(
                "symbol", "time", received_at, time_bucket(received_at).alias("stretch")
            ),
            allowMissingColumns=True,
        )
        .distinct()
    )
    descending_window = Window.partitionBy("symbol", "time", "stretch").orderBy(
        received_at.desc(), broker_time.desc_nulls_last()
    )
    delivered_at = F.col("delivered_at")
    first_deliveries = (
        timeline.withColumn(
            "delivered_at",
            F.min(broker_time).over(cumulative_window(descending_window)),
        )
        .filter(broker_time.isNull() & (delivered_at <= received_at + F.lit(max_delay)))
        .select("symbol", "time", "received_at", "delivered_at")
    )
    return records.join(first_deliveries, ["symbol", "time", "received_at"], "left")

"""Batch queries that decode, encode and audit change data capture (CDC) messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.json_text import message_text
from wickwork.operators import message_shapes, messages, topic_audit
from wickwork.operators.candles import build_candles, sort_by_time
from wickwork.operators.landing import union_feeds
from wickwork.operators.lineage import format_commit_time
from wickwork.operators.rows import filter_valid
from wickwork.plans.settings import FEATURED_SYMBOL, RUN_TIME
from wickwork.schemas import BAR_COLUMNS, TOPIC_COLUMNS, build_message_schema
from wickwork.session import truncate_lineage
from wickwork.sources.dataset import Workspace, read_raw_table, read_sample, read_table
from wickwork.sources.files import append_idempotent, materialize_batch
from wickwork.sources.topics import FolderTopic

_PLACE = ("topic_partition", "topic_offset")


def decode_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid change messages into typed, normalized bars, keeping redelivered duplicates."""
    return _read_changes(spark, data_dir).select(*_PLACE, *BAR_COLUMNS)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine messages without a valid key and return each with its rejection reason."""
    topic = read_raw_table(spark, data_dir, "change_messages")
    validated = messages.validate_messages(
        topic, build_message_schema(columns=["record_id"])
    )
    quarantine_path = Workspace.new(spark).path("quarantine")
    return (
        materialize_batch(
            messages.get_rejected_messages(validated),
            quarantine_path,
            format_commit_time(at),
        )
        .groupBy(
            *TOPIC_COLUMNS, "reason", F.length("value").cast("bigint").alias("n_bytes")
        )
        .agg(F.count("*").alias("n_deliveries"))
    )


def decode_change_envelopes(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str = messages.ENVELOPE_PATH,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Decode CDC envelopes into bars, quarantining envelopes with no row at ``path``."""
    envelopes = read_raw_table(spark, data_dir, "change_envelopes")
    validated = truncate_lineage(
        messages.clear_valid_raw_values(messages.validate_envelopes(envelopes, path))
    )
    quarantine_path = Workspace.new(spark).path("quarantine")
    append_idempotent(
        messages.get_rejected_messages(validated),
        quarantine_path,
        format_commit_time(at),
    )
    return filter_valid(validated).select(*_PLACE, "op", *BAR_COLUMNS)


def encode_change_messages(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Publish the whole landing table to a new folder topic and return the messages as stored."""
    topic = FolderTopic(Workspace.new(spark).path("topic"))
    topic.publish(
        read_table(spark, data_dir, "landing_bars"), at, format_commit_time(at)
    )
    schema = build_message_schema(columns=["record_id", "time", "event_time"])
    return messages.parse_messages(topic.read(spark), schema).selectExpr(
        "message.payload.record_id",
        "message.payload.time AS time_ms",
        "message.payload.event_time AS event_time_ms",
        "string(value) AS message",
    )


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a stream schema from each sample message, returning one row per leaf field."""
    samples = read_table(spark, data_dir, "message_samples")
    return message_shapes.infer_leaf_types(samples, "sample_name", F.col("body"))


def infer_topic_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of all messages in each topic, returning one row per leaf field."""
    topics = (
        read_raw_table(spark, data_dir, name).select(
            F.lit(name).alias("topic"), "value"
        )
        for name in ("change_messages", "change_envelopes")
    )
    return message_shapes.infer_leaf_types(
        union_feeds(*topics), "topic", message_text(F.col("value"))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how live messages drift from the sample's schema and when each drift first appeared."""
    topic = read_raw_table(spark, data_dir, "change_messages")
    return message_shapes.detect_schema_drift(
        topic, read_sample(spark, data_dir, "flat")
    )


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record and its message count, excluding redeliveries."""
    deduplicated = (
        _read_changes(spark, data_dir).select(*BAR_COLUMNS, *_PLACE).distinct()
    )
    return messages.get_latest_changes(deduplicated, count_as="n_messages")


def messages_to_candles(
    spark: SparkSession, data_dir: str, *, symbol: str = FEATURED_SYMBOL
) -> DataFrame:
    """Build one symbol's time-ordered candles from the topic, with no intermediate table."""
    bars = messages.get_latest_bars_for_symbols(
        read_table(spark, data_dir, "change_messages"), [symbol]
    )
    return sort_by_time(build_candles(bars))


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, redelivered and resent messages per topic partition."""
    return topic_audit.audit_offsets(read_table(spark, data_dir, "change_messages"))


def audit_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates and deletes whose before image does not match the record's prior after image."""
    return topic_audit.find_lost_changes(
        read_raw_table(spark, data_dir, "change_envelopes")
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's version history from the topic, with validity intervals (SCD Type 2)."""
    return topic_audit.build_version_history(_read_changes(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot symbols with over 1% of the topic's messages, which would cause partition skew."""
    topic = read_raw_table(spark, data_dir, "change_messages")
    hot_symbols = topic_audit.find_hot_symbols(
        messages.decode_messages(topic, ["symbol"])
    )
    return hot_symbols.withColumnRenamed("n_messages", "approx_messages")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(read_raw_table(spark, data_dir, "change_messages"))

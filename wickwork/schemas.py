"""Column names and schemas for the bar pipeline's tables and messages.

All timestamps are timezone-naive. ``time`` is market time; ``event_time`` is
when the source inserted the row, and serves as the row's version.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
HISTORY_FIELDS = ("time", *OHLCV_COLUMNS)
FEED_FIELDS = (*HISTORY_FIELDS, "symbol")
BAR_COLUMNS = ("record_id", *FEED_FIELDS, "event_time")
LINEAGE_COLUMNS = (
    "commit_time",
    "commit_seqno",
    "record_key",
    "partition_path",
    "file_name",
)

# Record IDs are scoped to a symbol, so the same ID under two symbols identifies two records.
RECORD_KEY = ("record_id", "symbol")
# Message metadata: topic partition, offset and broker timestamp.
TOPIC_COLUMNS = ("topic_partition", "topic_offset", "broker_time")
# Corrections usually keep their event_time, so break ties by offset and partition.
TOPIC_TIEBREAK = ("topic_offset", "topic_partition")

MAX_SYMBOL_LENGTH = 40

TOPIC_METADATA_SCHEMA = (
    "topic_partition BIGINT, topic_offset BIGINT, broker_time TIMESTAMP_NTZ"
)
TOPIC_SCHEMA = f"{TOPIC_METADATA_SCHEMA}, value BINARY"
FEED_LOG_SCHEMA = "feed_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"
LANDING_SCHEMA = (
    "record_id BIGINT, time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, symbol STRING, event_time TIMESTAMP_NTZ"
)
BAR_SCHEMA = (
    "record_id BIGINT, time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, symbol STRING, event_time TIMESTAMP_NTZ"
)
LINEAGE_SCHEMA = ", ".join(f"{name} STRING" for name in LINEAGE_COLUMNS)

FEED_BODY_SCHEMA = StructType([StructField(name, StringType()) for name in FEED_FIELDS])

_PAYLOAD_TYPES = {
    "record_id": LongType(),
    "time": LongType(),
    **dict.fromkeys(OHLCV_COLUMNS, DoubleType()),
    "symbol": StringType(),
    "event_time": LongType(),
}


def build_payload_schema(columns: Sequence[str] = BAR_COLUMNS) -> StructType:
    """Build the payload schema for the given bar columns, with times in epoch milliseconds."""
    return StructType([StructField(name, _PAYLOAD_TYPES[name]) for name in columns])


def build_message_schema(
    path: str = "payload", columns: Sequence[str] = BAR_COLUMNS
) -> StructType:
    """Build a message schema with the given bar columns nested under a dotted ``path``."""
    return nest_schema(path, build_payload_schema(columns))


def nest_schema(path: str, schema: DataType) -> StructType:
    """Wrap ``schema`` in one struct per segment of a dotted ``path``, which may be empty."""
    for name in filter(None, reversed(path.split("."))):
        schema = StructType([StructField(name, schema)])
    return schema

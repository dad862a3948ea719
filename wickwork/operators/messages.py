"""Decoding, validation and encoding of bar change messages.

Decoding is row-wise, so it works on both streaming and batch DataFrames.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wickwork.functions.clock import (
    epoch_millis,
    from_epoch_millis,
    timestamp_ntz_literal,
)
from wickwork.functions.json_text import (
    encode_message,
    json_string,
    message_text,
    parse_message,
    unwrap_variant_strings,
)
from wickwork.functions.numbers import round_price, whole_volume
from wickwork.operators.keyed import get_latest_per_key
from wickwork.operators.members import include_symbols
from wickwork.operators.ordering import with_offset_row_number
from wickwork.operators.rows import (
    filter_valid,
    evaluate_once,
    filter_rejected,
    repartition_if_small,
)
from wickwork.schemas import (
    BAR_COLUMNS,
    PRICE_COLUMNS,
    RECORD_KEY,
    TOPIC_COLUMNS,
    TOPIC_TIEBREAK,
    build_message_schema,
    nest_schema,
    build_payload_schema,
)

FLAT_PATH = "payload"
ENVELOPE_PATH = "payload.after"

_TIMESTAMP_COLUMNS = ("time", "event_time")
_NUMERIC_NORMALIZERS = {
    **dict.fromkeys(PRICE_COLUMNS, round_price),
    "volume": whole_volume,
}


def parse_messages(
    messages: DataFrame, schema: StructType, path: str = FLAT_PATH
) -> DataFrame:
    """Add the parsed ``message`` and a rejection ``reason`` if it has no valid row at ``path``."""
    reason = (
        F.when(F.isnull("value"), "tombstone")
        .when(F.isnull("message"), "unparsable")
        .when(F.isnull(f"message.{path}"), "no_payload")
        .when(F.isnull(f"message.{path}.record_id"), "no_key")
    )
    parsed_message = parse_message(message_text(F.col("value")), schema)
    return evaluate_once(messages, "message", parsed_message).withColumn(
        "reason", reason
    )


def flatten_payload(parsed_df: DataFrame, path: str = FLAT_PATH) -> DataFrame:
    """Replace the parsed ``message`` with the fields at ``path`` as top-level columns."""
    flattened_df = parsed_df.select("*", f"message.{path}.*").drop("message")
    variant_fields = (
        field
        for field in flattened_df.schema
        if "variant" in field.dataType.simpleString()
    )
    return flattened_df.withColumns(
        {
            f.name: unwrap_variant_strings(F.col(f.name), f.dataType)
            for f in variant_fields
        }
    )


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Normalize any bar columns present to the served table's format.

    Prices are rounded to four decimal places, volume becomes an integer, an empty symbol becomes
    null, and epoch milliseconds become timestamps. Other columns pass through unchanged.
    """
    dtypes = dict(bars.dtypes)
    normalized_cols = {
        name: normalize(F.col(name))
        for name, normalize in _NUMERIC_NORMALIZERS.items()
        if name in dtypes
    }
    for name in _TIMESTAMP_COLUMNS:
        if dtypes.get(name) == "bigint":
            normalized_cols[name] = from_epoch_millis(F.col(name))
    if "symbol" in dtypes:
        normalized_cols["symbol"] = symbol_or_null()
    return bars.withColumns(normalized_cols)


def symbol_or_null() -> Column:
    """Convert an empty ``symbol`` to null, as partition directories can't distinguish the two."""
    return F.nullif("symbol", F.lit(""))


def validate_messages(
    messages: DataFrame, schema: StructType | None = None, path: str = FLAT_PATH
) -> DataFrame:
    """Return every message with its normalized bar columns, or with a rejection ``reason``."""
    parsed_df = parse_messages(messages, schema or build_message_schema(path), path)
    return normalize_bars(flatten_payload(parsed_df, path))


def validate_envelopes(envelopes: DataFrame, path: str = ENVELOPE_PATH) -> DataFrame:
    """Validate CDC envelopes, in which the row is nested alongside ``op`` and ``before``.

    Works like ``validate_messages``, but also adds ``op`` and, for deletes, ``deleted_id``.
    """
    parent_path, _, row_field = path.rpartition(".")
    fields = {
        "op": StringType(),
        "before": build_payload_schema(["record_id"]),
        row_field: build_payload_schema(),
    }
    schema = nest_schema(
        parent_path, StructType([StructField(*field) for field in fields.items()])
    )
    envelope = F.col(f"message.{parent_path}".rstrip("."))
    parsed_df = (
        parse_messages(envelopes, schema, path)
        .withColumn("op", json_string(envelope["op"]))
        .withColumn(
            "deleted_id", F.when(F.col("op") == "d", envelope["before"]["record_id"])
        )
    )
    return normalize_bars(flatten_payload(parsed_df, path))


def extract_deletes(validated_df: DataFrame) -> DataFrame:
    """Return the topic metadata and ``record_id`` of distinct deletes in validated envelopes."""
    deletes_df = validated_df.filter(F.isnotnull("deleted_id"))
    return deletes_df.select(
        *TOPIC_COLUMNS, F.col("deleted_id").alias("record_id")
    ).distinct()


def get_rejected_envelopes(validated_df: DataFrame) -> DataFrame:
    """Return the envelopes that contain neither a valid row nor a delete, in quarantine format."""
    return get_rejected_messages(validated_df.filter(F.isnull("deleted_id")))


def clear_valid_raw_values(validated_df: DataFrame) -> DataFrame:
    """Null out ``value`` for valid messages to reduce cache size; only the quarantine needs it."""
    return validated_df.withColumn(
        "value", F.when(F.isnotnull("reason"), F.col("value"))
    )


def get_valid_changes(
    validated_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the bars from valid messages, with any ``extra_cols`` and their topic metadata."""
    return filter_valid(validated_df).select(*BAR_COLUMNS, *extra_cols, *TOPIC_COLUMNS)


def get_rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw bytes, in quarantine format."""
    return filter_rejected(validated_df).select(*TOPIC_COLUMNS, "reason", "value")


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Decode flat messages into bars. Selecting fewer ``columns`` avoids parsing the rest."""
    required_cols = list(dict.fromkeys(["record_id", *columns]))
    validated_df = validate_messages(
        messages, build_message_schema(columns=required_cols)
    )
    return filter_valid(validated_df).select(*TOPIC_COLUMNS, *columns)


def get_latest_changes(changes_df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate a batch of decoded changes, keeping the latest version of each record."""
    return get_latest_per_key(
        changes_df, RECORD_KEY, "event_time", TOPIC_TIEBREAK, count_as
    )


def get_latest_bars_for_symbols(
    messages: DataFrame, symbols: Sequence[str]
) -> DataFrame:
    """Return the latest version of each record for the given symbols from a table of flat messages.

    A JSON string contains either its literal text or a backslash escape, so a substring prefilter
    drops most messages for other symbols without parsing them.
    """
    prefilters = (
        F.contains("value", F.lit(text.encode())) for text in (*symbols, "\\")
    )
    candidates_df = repartition_if_small(
        messages.filter(reduce(operator.or_, prefilters))
    )
    return get_latest_changes(include_symbols(decode_messages(candidates_df), symbols))


def encode_change_message() -> Column:
    """Encode the bar columns as a flat change message, with timestamps in epoch milliseconds."""
    fields = (
        epoch_millis(F.col(name)).alias(name) if name in _TIMESTAMP_COLUMNS else name
        for name in BAR_COLUMNS
    )
    return encode_message(F.struct(*fields).alias(FLAT_PATH))


def to_topic_rows(
    landing_df: DataFrame,
    n_partitions: int,
    last_offsets: Mapping[int, int],
    sent_at: datetime,
) -> DataFrame:
    """Encode landing rows as messages, continuing from each topic partition's last offset.

    A record always maps to the same partition, so offsets order its versions. Offsets are
    contiguous.
    """
    partition = F.zeroifnull(F.pmod("record_id", F.lit(n_partitions)))
    partitioned_df = landing_df.select(*BAR_COLUMNS, partition.alias("topic_partition"))
    next_offsets = [last_offsets.get(n, -1) + 1 for n in range(n_partitions)]
    numbered_df = with_offset_row_number(
        partitioned_df, "topic_partition", ["record_id"], "topic_offset", next_offsets
    )
    return numbered_df.select(
        "topic_partition",
        "topic_offset",
        timestamp_ntz_literal(sent_at).alias("broker_time"),
        encode_change_message().cast("binary").alias("value"),
    )

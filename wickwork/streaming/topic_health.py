"""Streaming health jobs for the change topic: deduplication, validation and lag monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.clock import floor_time, millis_between
from wickwork.operators.messages import decode_messages, parse_messages
from wickwork.operators.rows import filter_valid, filter_rejected
from wickwork.schemas import BAR_COLUMNS, TOPIC_COLUMNS, build_message_schema
from wickwork.sources.catalog import Address
from wickwork.sources.files import append_idempotent
from wickwork.sources.tables import PartitionedTable
from wickwork.streaming.runner import (
    StreamSettings,
    start_parquet_append,
    start_foreach_batch,
)

_QUALITY_COUNT_CONDITIONS = {
    "n_rows": "true",
    "n_null_record_id": "record_id IS NULL",
    "n_null_time": "time IS NULL",
    "n_passed": "reason IS NULL",
}
_LAG_KEY = ["topic_partition", "span_start"]
_LAG_SCHEMA = (
    "topic_partition BIGINT, span_start TIMESTAMP_NTZ, n_rows BIGINT, mean_lag_ms DOUBLE, "
    "max_lag_ms BIGINT, n_slow BIGINT, day DATE"
)


def stream_distinct_changes(
    messages: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate decoded changes, appending each to ``output_path`` in the batch it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a change to one task. Partial aggregation
    combines them before the shuffle. A change is new if all its occurrences are in a single batch.
    """
    new_changes = (
        decode_messages(messages)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*BAR_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_parquet_append(
        new_changes, output_path, settings, output_mode="update"
    )


def stream_validate_messages(
    messages: DataFrame,
    output_path: str,
    quarantine: str,
    metrics_address: Address,
    settings: StreamSettings,
) -> StreamingQuery:
    """Forward messages that have a ``record_id`` and a ``time``, and quarantine the rest.

    ``output_path`` is itself a file-based topic. Hourly data quality counts are written to the
    table at ``metrics_address``.
    """
    counts_schema = ", ".join(f"{name} BIGINT" for name in _QUALITY_COUNT_CONDITIONS)
    metrics_table = PartitionedTable(
        messages.sparkSession,
        metrics_address,
        f"hour_start TIMESTAMP_NTZ, {counts_schema}, success BOOLEAN, day DATE",
        ["day"],
    )

    def merge_hourly_counts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        indicators_df = batch_df.selectExpr(
            "day",
            "hour_start",
            *(
                f"int({condition}) AS {name}"
                for name, condition in _QUALITY_COUNT_CONDITIONS.items()
            ),
        )
        return (
            indicators_df.unionByName(existing_df.drop("success"))
            .groupBy("day", "hour_start")
            .agg(*(F.sum(name).alias(name) for name in _QUALITY_COUNT_CONDITIONS))
            .withColumn("success", F.col("n_passed") == F.col("n_rows"))
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Rewriting a committed batch would redeliver its messages to downstream consumers.
        if metrics_table.is_done(batch_id):
            return
        raw_messages = batch_df.select(*TOPIC_COLUMNS, "value", "reason")
        append_idempotent(filter_valid(raw_messages), output_path, batch_id)
        append_idempotent(filter_rejected(raw_messages), quarantine, batch_id)
        metrics_table.merge(batch_df, merge_hourly_counts, batch_id)

    validated_messages = parse_messages(
        messages, build_message_schema(columns=["record_id", "time"])
    ).select(
        *TOPIC_COLUMNS,
        "value",
        "message.payload.*",
        F.coalesce("reason", F.when(F.isnull("message.payload.time"), "no_time")).alias(
            "reason"
        ),
        floor_time(F.col("broker_time"), timedelta(hours=1)).alias("hour_start"),
        F.col("broker_time").cast("date").alias("day"),
    )
    return start_foreach_batch(validated_messages, settings, process_batch)


def stream_lag_metrics(
    messages: DataFrame,
    metrics_address: Address,
    settings: StreamSettings,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
    slow_threshold: timedelta = timedelta(seconds=30),
) -> StreamingQuery:
    """Upsert sliding-window metrics on insert-to-topic lag into the table at ``metrics_address``.

    The state holds one row per topic partition and window, regardless of message volume.
    """
    metrics_table = PartitionedTable(
        messages.sparkSession, metrics_address, _LAG_SCHEMA, ["day"]
    )

    def upsert_windows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, _LAG_KEY, "left_anti").unionByName(
            updates_df
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Force evaluation so the state store advances, even if the batch is already committed.
        batch_df.count()
        metrics_table.merge(batch_df, upsert_windows, batch_id)

    lag_metrics = (
        decode_messages(messages, ["event_time"])
        .withColumn("lag", millis_between(F.col("event_time"), F.col("broker_time")))
        .filter(F.isnotnull("event_time"))
        .groupBy(
            "topic_partition", F.window("broker_time", window_duration, slide_duration)
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("lag").alias("mean_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
            F.count_if(
                F.col("lag") > slow_threshold // timedelta(milliseconds=1)
            ).alias("n_slow"),
        )
        .withColumns(
            {"span_start": F.col("window.start"), "day": F.to_date("window.start")}
        )
        .drop("window")
    )
    return start_foreach_batch(
        lag_metrics, settings, process_batch, output_mode="update"
    )

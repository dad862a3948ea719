"""Helpers for starting named, checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickwork.session import cached, fallback_settings
from wickwork.sources.dataset import Workspace
from wickwork.sources.files import Files, append_idempotent

BatchHandler = Callable[[DataFrame, str], None]
"""Writes one micro-batch. The batch ID is stable across retries."""

# These streams have no watermark, so state is never evicted and must be kept off the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Attributes:
        name: The query's name in logs and metrics.
        checkpoint: The checkpoint directory on shared storage, from which a restart resumes.
        every: The trigger interval.
        drain: Whether to process all available data and stop, instead of running indefinitely.
    """

    name: str
    checkpoint: str
    every: str = "30 seconds"
    drain: bool = False


def build_available_now_settings(workspace: Workspace) -> StreamSettings:
    """Build settings for a workspace's stream to process all available data and stop."""
    return StreamSettings(workspace.prefix, workspace.path("checkpoint"), drain=True)


def start_foreach_batch(
    stream_df: DataFrame,
    settings: StreamSettings,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that caches each micro-batch and passes it to ``handler``."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers reset with a new checkpoint, so prefix the query ID to keep them unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            handler(batch_df, f"{query_id}-{batch_number:010d}")

    trigger = (
        {"availableNow": True} if settings.drain else {"processingTime": settings.every}
    )
    writer = (
        stream_df.writeStream.queryName(settings.name)
        .option("checkpointLocation", settings.checkpoint)
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session config when it starts.
    with fallback_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start()


def start_parquet_append(
    stream_df: DataFrame,
    output_dir: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that appends each row to a Parquet directory exactly once."""
    Files(stream_df.sparkSession).make_folder(output_dir)
    return start_foreach_batch(
        stream_df,
        settings,
        lambda batch_df, batch_id: append_idempotent(batch_df, output_dir, batch_id),
        output_mode,
    )

"""Main streaming job: upsert records from the change topic into the served table.

The stream is stateless and has no watermark. All state lives in the table, so late changes are
never dropped for their age, and the table's commit log makes batch replays idempotent.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickwork.operators.keyed import Policy
from wickwork.operators.message_shapes import get_extra_fields
from wickwork.operators.messages import (
    FLAT_PATH,
    validate_messages,
    get_rejected_messages,
    get_valid_changes,
    clear_valid_raw_values,
)
from wickwork.sources.files import append_idempotent
from wickwork.sources.keyed_tables import CommitCallback
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import Start, Topic
from wickwork.streaming.runner import BatchHandler, StreamSettings, start_foreach_batch


def stream_upsert(
    spark: SparkSession,
    topic: Topic,
    table: ServedTable,
    quarantine: str,
    settings: StreamSettings,
    *,
    schema: StructType | None = None,
    path: str = FLAT_PATH,
    start: Start = Start.EARLIEST,
    policy: Policy = Policy.NEWEST,
    then: CommitCallback | None = None,
    after_batch: BatchHandler | None = None,
) -> StreamingQuery:
    """Decode the topic's messages and upsert every micro-batch into the served table.

    Args:
        spark: The active Spark session.
        topic: The source topic, backed by a broker or a directory of messages.
        table: The target table.
        quarantine: The output directory for messages without a valid key.
        settings: The query name, checkpoint location and trigger.
        schema: The message schema, as inferred from a sample. Defaults to the standard schema.
            Fields other than the bar columns are added to the table as new columns.
        path: The field path of the row within a message.
        start: The starting position, which controls whether the first run skips existing messages.
        policy: With ``NEWEST`` the result doesn't depend on how messages are batched. With
            ``INCOMING`` each batch overwrites existing rows, even newer ones, so batches are
            processed in topic order.
        then: Callback run as part of each commit to keep a derived table in sync.
        after_batch: Called with the decoded messages after a batch is upserted, and before
            the stream commits it to the checkpoint.
    """
    extra_fields = get_extra_fields(schema, path) if schema else []
    table.add_columns(extra_fields)
    if Policy(policy) is Policy.INCOMING:
        topic = topic.in_order()

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_idempotent(get_rejected_messages(batch_df), quarantine, batch_id)
        changes = get_valid_changes(batch_df, [field.name for field in extra_fields])
        table.upsert(changes, policy, datetime.now(UTC), batch_id, then)
        if after_batch is not None:
            after_batch(batch_df, batch_id)

    messages = topic.read_changes(spark, start, settings.checkpoint)
    decoded_messages = clear_valid_raw_values(validate_messages(messages, schema, path))
    return start_foreach_batch(decoded_messages, settings, upsert_batch)

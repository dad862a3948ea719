"""The end-to-end pipeline from feed responses to the served table, as one streaming query."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickwork.jobs.loading import ingest_feed
from wickwork.operators.keyed import Policy
from wickwork.operators.messages import decode_messages
from wickwork.schemas import FEED_LOG_SCHEMA, TOPIC_SCHEMA
from wickwork.session import cached
from wickwork.sources.files import read_batch
from wickwork.sources.landing import LandingTable
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import FolderTopic, stream_folder
from wickwork.streaming.runner import StreamSettings, start_foreach_batch


def stream_feed(
    spark: SparkSession,
    feed_log_dir: str,
    landing_table: LandingTable,
    topic: FolderTopic,
    table: ServedTable,
    quarantine: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Ingest each batch of valid responses, publish the new rows and upsert the published messages.

    All three steps are idempotent per batch ID, so a restart resumes at the interrupted step.
    Record IDs follow arrival order, provided that files appear in ``feed_log_dir`` in that order.
    A backlog is processed as one batch, since its files are not read in any guaranteed order.
    """

    def process_batch(responses: DataFrame, batch_id: str) -> None:
        now = datetime.now(UTC)
        topic.publish(
            ingest_feed(responses, landing_table, quarantine, batch_id), now, batch_id
        )
        published = read_batch(spark, topic.folder, TOPIC_SCHEMA, batch_id)
        with cached(decode_messages(published)) as changes:
            table.upsert(changes, Policy.NEWEST, now, batch_id)

    responses = stream_folder(spark, feed_log_dir, FEED_LOG_SCHEMA, split_backlog=False)
    return start_foreach_batch(responses, settings, process_batch)

"""Stream CDC envelopes into the served table. Deletes are reported but not applied."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickwork.operators.keyed import Policy, get_latest_per_key
from wickwork.operators.messages import (
    get_rejected_envelopes,
    validate_envelopes,
    extract_deletes,
    get_valid_changes,
    clear_valid_raw_values,
)
from wickwork.schemas import TOPIC_COLUMNS
from wickwork.session import prepare_join_side
from wickwork.sources.catalog import Address
from wickwork.sources.files import append_idempotent
from wickwork.sources.keyed_tables import KeyedTable
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import Start, Topic
from wickwork.streaming.runner import StreamSettings, start_foreach_batch

_TOPIC_POSITION_COLUMNS = ("topic_offset", "topic_partition")


class DeleteReport(KeyedTable):
    """Source delete events, deduplicated no matter how often or how late they are redelivered."""

    def __init__(self, spark: SparkSession, address: Address) -> None:
        schema = (
            "topic_offset BIGINT, topic_partition BIGINT, broker_time TIMESTAMP_NTZ, "
            "record_id BIGINT"
        )
        super().__init__(
            spark,
            address.store,
            schema,
            _TOPIC_POSITION_COLUMNS,
            partition="topic_partition",
        )
        self.create_view(address.name, [*TOPIC_COLUMNS, "record_id"])

    def add(self, deletes: DataFrame, commit_id: str) -> None:
        """Insert the delete events that aren't already recorded."""

        def deduplicate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = existing.unionByName(incoming, allowMissingColumns=True)
            return get_latest_per_key(combined, _TOPIC_POSITION_COLUMNS, "commit_id")

        self.merge(deletes, deduplicate, commit_id)

    def annotate(self, bars: DataFrame) -> DataFrame:
        """Add each record's first delete time (``deleted_at``) and delete count (``n_deletes``)."""
        delete_stats = (
            self.read()
            .groupBy("record_id")
            .agg(
                F.min("broker_time").alias("deleted_at"),
                F.count("*").alias("n_deletes"),
            )
        )
        return bars.join(prepare_join_side(delete_stats), "record_id", "left").fillna(
            {"n_deletes": 0}
        )


def stream_envelopes(
    spark: SparkSession,
    topic: Topic,
    table: ServedTable,
    delete_report: DeleteReport,
    quarantine: str,
    settings: StreamSettings,
    start: Start = Start.EARLIEST,
) -> StreamingQuery:
    """Upsert the rows under ``payload.after``, report the deletes and quarantine the rest."""

    def upsert_batch(validated: DataFrame, batch_id: str) -> None:
        append_idempotent(get_rejected_envelopes(validated), quarantine, batch_id)
        delete_report.add(extract_deletes(validated), batch_id)
        table.upsert(
            get_valid_changes(validated), Policy.NEWEST, datetime.now(UTC), batch_id
        )

    envelopes = topic.read_changes(spark, start, settings.checkpoint)
    return start_foreach_batch(
        clear_valid_raw_values(validate_envelopes(envelopes)), settings, upsert_batch
    )

"""Change topics backed by Kafka or by a directory of Parquet files with the same columns."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.clock import from_epoch_millis
from wickwork.operators.messages import to_topic_rows, encode_change_message
from wickwork.operators.rows import has_split_per_core
from wickwork.schemas import TOPIC_COLUMNS, TOPIC_SCHEMA
from wickwork.session import prepare_join_side
from wickwork.sources.files import Files, append_with_sequence

# Approximate file input per core in each micro-batch. Limits batch size when there is a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024**2


class Start(StrEnum):
    """Where a stream starts on its first run. Later runs resume from the checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    max_messages_per_batch: int = 50_000_000

    def read_changes(
        self, spark: SparkSession, start: Start, checkpoint: str
    ) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints the starting offsets itself."""
        options = self.options(start, n_tasks=spark.sparkContext.defaultParallelism)
        return normalize_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def in_order(self) -> "BrokerTopic":
        """Return this topic unchanged, since Kafka batches are always in offset order."""
        return self

    def publish(self, df: DataFrame, sent_at: datetime, batch_id: str) -> None:
        """Publish landing rows as change messages keyed by ``record_id``.

        The broker sets the timestamps. A retry resends the batch, and the upsert deduplicates it.
        """
        records = df.select(
            F.col("record_id").cast("string").alias("key"),
            encode_change_message().alias("value"),
        )
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.save(topic=self.name)

    def options(self, start: Start, n_tasks: int) -> dict[str, str]:
        """Return the Kafka source options. Large partitions are split to reach ``n_tasks``."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": Start(start).value,
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            "minPartitions": str(n_tasks),
        }


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to the common topic schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        from_epoch_millis(F.unix_millis("timestamp")).alias("broker_time"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic whose messages arrive as Parquet files anywhere under a directory or glob pattern.

    Attributes:
        folder: The directory or glob pattern that holds the files.
        n_partitions: The number of topic partitions that ``publish`` distributes messages across.
        split_backlog: Whether to process a backlog in size-limited batches. Files are read in no
            particular order, so a consumer that relies on ordering must read it as one batch.
        position: The columns that order messages within a partition.
    """

    folder: str
    n_partitions: int = 6
    split_backlog: bool = True
    position: tuple[str, ...] = ("topic_offset",)

    def in_order(self) -> "FolderTopic":
        """Return a copy that reads any backlog as one batch, to preserve order across batches."""
        return replace(self, split_backlog=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all of the topic's messages as a stream."""
        return stream_folder(spark, self.folder, TOPIC_SCHEMA, self.split_backlog)

    def read_changes(
        self, spark: SparkSession, start: Start, checkpoint: str
    ) -> DataFrame:
        """Read the topic as a stream from the given starting position.

        With ``LATEST``, each partition's end offset is saved under ``checkpoint`` on the first run.
        A restart reuses those offsets, so it doesn't skip messages that have arrived since.
        """
        fs = Files(spark)
        offsets_dir = f"{checkpoint}/topic_end"
        position = F.struct(*self.position)
        has_started = fs.exists(f"{checkpoint}/metadata") or fs.is_complete(offsets_dir)
        if Start(start) is Start.LATEST and not has_started:
            end_offsets = (
                self.read(spark)
                .groupBy("topic_partition")
                .agg(F.max(position).alias("end"))
            )
            end_offsets.write.parquet(offsets_dir, mode="append")
            fs.mark_complete(offsets_dir)
        if not fs.is_complete(offsets_dir):
            return self.stream(spark)
        end_offsets = (
            spark.read.parquet(offsets_dir)
            .groupBy("topic_partition")
            .agg(F.max("end").alias("end"))
        )
        return (
            self.stream(spark)
            .join(prepare_join_side(end_offsets), "topic_partition", "left")
            .filter(F.isnull("end") | (position > F.col("end")))
            .select(*TOPIC_COLUMNS, "value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return spark.read.schema(TOPIC_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def publish(self, df: DataFrame, sent_at: datetime, batch_id: str) -> None:
        """Append landing rows as change messages. Idempotent per ``batch_id``."""

        def build_messages(last_offsets: dict[int, int]) -> DataFrame:
            return to_topic_rows(df, self.n_partitions, last_offsets, sent_at)

        append_with_sequence(
            df.sparkSession,
            self.folder,
            batch_id,
            "topic_offset",
            build_messages,
            "topic_partition",
        )


Topic = BrokerTopic | FolderTopic


def stream_folder(
    spark: SparkSession, folder: str, schema: str, split_backlog: bool = True
) -> DataFrame:
    """Stream the Parquet files under a directory, in size-limited batches by default.

    If there are too few files to use all cores, batches are repartitioned before parsing.
    """
    n_cores = spark.sparkContext.defaultParallelism
    # By default Spark skips a file that arrives with a modification time over a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if split_backlog:
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * n_cores)
    stream_df = reader.parquet(folder, recursiveFileLookup=True)
    static_df = spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    return (
        stream_df if has_split_per_core(static_df) else stream_df.repartition(n_cores)
    )


def broker_period(days: int) -> Column:
    """Bucket ``broker_time`` into periods of ``days`` days, numbered from the Unix epoch."""
    return F.floor(F.unix_date(F.to_date("broker_time")) / days)


class TopicReplayer:
    """Replays archived messages into a ``FolderTopic``, one delivery at a time.

    The archive is partitioned in a single pass by ``delivery``, an integer expression. A stream run
    to completion after each delivery sees them as separate, ordered batches. Deliveries are based
    on ``broker_time``, so that column also determines the end position of the replayed topic.
    """

    def __init__(self, archive: DataFrame, delivery: Column, folder: str) -> None:
        self.topic = FolderTopic(
            f"{folder}/topic",
            split_backlog=False,
            position=("broker_time", "topic_offset"),
        )
        self._waiting = f"{folder}/waiting"
        self._files = Files(archive.sparkSession)
        self._files.make_folder(self.topic.folder)
        # Without a salt, a time-sorted archive would put a delivery in one file, parsed by one task.
        n_cores = archive.sparkSession.sparkContext.defaultParallelism
        partition_columns = {
            "delivery": delivery,
            "share": F.pmod(F.xxhash64(*TOPIC_COLUMNS), F.lit(n_cores)),
        }
        rebalanced = archive.withColumns(partition_columns).hint(
            "rebalance", *partition_columns
        )
        rebalanced.write.parquet(self._waiting, partitionBy=list(partition_columns))

    def __iter__(self) -> Iterator[int]:
        """Publish the pending deliveries in order, yielding each ID once it is published."""
        for delivery_id in sorted(
            map(int, self._files.values_in(self._waiting, "delivery"))
        ):
            self.deliver(delivery_id)
            yield delivery_id

    def deliver(self, delivery_id: int) -> None:
        """Move one delivery's messages, if any, into the topic."""
        pending_dir = f"{self._waiting}/delivery={delivery_id}"
        if self._files.exists(pending_dir):
            self._files.move(pending_dir, f"{self.topic.folder}/delivery={delivery_id}")

"""Replaying an archived topic through the upsert stream, to rebuild a table or rehearse a crash."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_ntz_literal
from wickwork.operators.keyed import Policy
from wickwork.operators.message_shapes import infer_message_schema
from wickwork.sources.dataset import Workspace
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import TopicReplayer, Start, broker_period
from wickwork.streaming.runner import BatchHandler, build_available_now_settings
from wickwork.streaming.upserts import stream_upsert

_BEFORE_FIRST_START, _WHILE_RUNNING, _WHILE_DOWN = range(3)


class PlannedStop(Exception):
    """Ends a stream on purpose, between writing a batch and recording it as done."""


def replay_daily_batches(
    archive: DataFrame, table: ServedTable, policy: Policy, workspace: Workspace
) -> None:
    """Upsert archived messages in one batch per date of ``broker_time``, oldest first.

    Under ``Policy.INCOMING`` the batches decide the outcome, so this reproduces the table that a
    daily run of the stream has built. Each day resumes from the checkpoint of the day before.
    """
    spark = archive.sparkSession
    quarantine = workspace.path("quarantine")
    replay = TopicReplayer(archive, broker_period(days=1), workspace.path("replay"))
    for _ in replay:
        stream_upsert(
            spark,
            replay.topic,
            table,
            quarantine,
            build_available_now_settings(workspace),
            policy=policy,
        ).awaitTermination()


def replay_with_schema_change(
    archive: DataFrame,
    table: ServedTable,
    samples: tuple[str, str],
    renewed_at: datetime,
    workspace: Workspace,
) -> None:
    """Read the messages before ``renewed_at`` under one sample, and restart under the other.

    The further fields of the second sample reach the table as new columns.
    """
    spark = archive.sparkSession
    quarantine = workspace.path("quarantine")
    is_late = (F.col("broker_time") >= timestamp_ntz_literal(renewed_at)).cast("int")
    replay = TopicReplayer(archive, is_late, workspace.path("replay"))
    for delivery, sample in enumerate(samples):
        replay.deliver(delivery)
        schema = infer_message_schema(spark, sample)
        stream_upsert(
            spark,
            replay.topic,
            table,
            quarantine,
            build_available_now_settings(workspace),
            schema=schema,
        ).awaitTermination()


def simulate_restart(
    archive: DataFrame,
    table: ServedTable,
    first_start: datetime,
    stop: datetime,
    workspace: Workspace,
) -> None:
    """Take the upsert stream through a first start, a stop at the worst moment and a restart.

    The stream first starts at the end of a topic that holds the messages before ``first_start``.
    It writes those before ``stop``, and ends before it has recorded that batch. The rest arrive
    while it is down. After the restart the table must be that of a stream that never stopped.
    """
    spark = archive.sparkSession
    quarantine = workspace.path("quarantine")
    arrival = F.col("broker_time")
    phase = (
        F.when(arrival < timestamp_ntz_literal(first_start), _BEFORE_FIRST_START)
        .when(arrival < timestamp_ntz_literal(stop), _WHILE_RUNNING)
        .otherwise(_WHILE_DOWN)
    )
    replay = TopicReplayer(archive, phase, workspace.path("replay"))
    settings = build_available_now_settings(workspace)

    def run(delivery: int, after_batch: BatchHandler | None = None) -> None:
        replay.deliver(delivery)
        stream_upsert(
            spark,
            replay.topic,
            table,
            quarantine,
            settings,
            start=Start.LATEST,
            after_batch=after_batch,
        ).awaitTermination()

    run(_BEFORE_FIRST_START)
    try:
        run(_WHILE_RUNNING, after_batch=_stop)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    run(_WHILE_DOWN)


def _stop(_: DataFrame, batch_id: str) -> None:
    raise PlannedStop(f"Stopping before batch {batch_id} is recorded.")

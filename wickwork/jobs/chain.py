"""End-to-end pipeline from CSV history to candlesticks, with data quality checks."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from wickwork.jobs.loading import load_history
from wickwork.jobs.validation import ValidationLog, run_checkpoint
from wickwork.operators.candles import build_candles
from wickwork.operators.lineage import make_run_id
from wickwork.operators.quality import DEFAULT_SUITE
from wickwork.sources.catalog import read_snapshot
from wickwork.sources.dataset import Workspace
from wickwork.sources.landing import LandingTable
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import FolderTopic
from wickwork.streaming.runner import build_available_now_settings
from wickwork.streaming.upserts import stream_upsert


def run_chain(
    history_df: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    loader: Callable[
        [DataFrame, LandingTable, str, datetime], DataFrame
    ] = load_history,
) -> DataFrame:
    """Load history through the landing table, topic and served table, and return the candles.

    ``loader`` must match the input format: ``load_history`` for lines, ``load_downloads`` for
    whole files. Tables are created in ``workspace`` on first use and later runs add to them.
    Rerunning with the same time and input resumes an interrupted run. Results of the default
    quality suite are written to the workspace's validation log; failed checks don't stop the job.
    """
    spark = history_df.sparkSession
    landing = LandingTable(spark, workspace.path("landing"))
    loaded_df = loader(history_df, landing, workspace.path("rejected_lines"), run_time)

    topic = FolderTopic(workspace.path("topic"))
    topic.publish(
        loaded_df,
        run_time,
        make_run_id("loaded", run_time, loaded_df.select("record_id")),
    )

    table = ServedTable(spark, workspace.address("served"))
    quarantine = workspace.path("rejected_messages")
    stream_upsert(
        spark, topic, table, quarantine, build_available_now_settings(workspace)
    ).awaitTermination()

    log = ValidationLog(spark, workspace.address("validation"))
    run_checkpoint(spark, table.name, DEFAULT_SUITE, run_time, log)
    return build_candles(read_snapshot(spark, table.name), by=["symbol", "time"])

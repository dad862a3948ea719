"""Queries that run a streaming job to completion on archived input and return its output."""

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.keyed import Policy
from wickwork.operators.members import make_member_set
from wickwork.operators.message_shapes import infer_message_schema
from wickwork.plans.serving import copy_served_table
from wickwork.plans.settings import (
    FEATURED_SYMBOL,
    FIRST_START_TIME,
    EXTRA_FIELDS,
    PLANNED_STOP_TIME,
    SCHEMA_CHANGE_TIME,
)
from wickwork.schemas import BAR_COLUMNS, BAR_SCHEMA, FEED_LOG_SCHEMA
from wickwork.sources.catalog import read_snapshot
from wickwork.sources.dataset import Workspace, read_sample, read_table, get_table_glob
from wickwork.sources.files import read_folder
from wickwork.sources.landing import LandingTable
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import FolderTopic, stream_folder
from wickwork.streaming import alerts, feed_health, quotes, replays, topic_health
from wickwork.streaming.candles import CandleTable, stream_candlesticks
from wickwork.streaming.envelopes import DeleteReport, stream_envelopes
from wickwork.streaming.live_chain import stream_feed
from wickwork.streaming.runner import StreamSettings, build_available_now_settings
from wickwork.streaming.upserts import stream_upsert


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: upsert the change stream into a copy of the served table (newest wins)."""
    workspace = Workspace.new(spark)
    table = copy_served_table(spark, data_dir, workspace)
    stream_upsert(
        spark,
        _get_change_topic(data_dir),
        table,
        workspace.path("quarantine"),
        build_available_now_settings(workspace),
        schema=infer_message_schema(spark, read_sample(spark, data_dir, "flat")),
    ).awaitTermination()
    return read_snapshot(spark, table.name).select(*BAR_COLUMNS)


def stream_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    first_start: datetime = FIRST_START_TIME,
    stop: datetime = PLANNED_STOP_TIME,
) -> DataFrame:
    """Start a stream from the latest offsets, stop and restart it, and return the served table."""
    workspace = Workspace.new(spark)
    table = ServedTable(spark, workspace.address("served"))
    archive = read_table(spark, data_dir, "change_messages")
    replays.simulate_restart(archive, table, first_start, stop, workspace)
    return read_snapshot(spark, table.name).select(*BAR_COLUMNS)


def stream_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served table after daily batches that overwrite rows regardless of version."""
    workspace = Workspace.new(spark)
    table = copy_served_table(spark, data_dir, workspace)
    archive = read_table(spark, data_dir, "change_messages")
    replays.replay_daily_batches(archive, table, Policy.INCOMING, workspace)
    return table.read().select(
        *BAR_COLUMNS, F.to_date("broker_time").alias("batch_date")
    )


def stream_candle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every symbol's candles, refreshed as the topic streams into the served table."""
    workspace = Workspace.new(spark)
    table = copy_served_table(spark, data_dir, workspace)
    candles = CandleTable(spark, workspace.address("candles"))
    stream_candlesticks(
        spark,
        _get_change_topic(data_dir),
        table,
        candles,
        workspace.path("quarantine"),
        build_available_now_settings(workspace),
    ).awaitTermination()
    return read_snapshot(spark, candles.name)


def stream_live_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str = FEATURED_SYMBOL,
    every: str = StreamSettings.every,
) -> DataFrame:
    """Build both dashboard sheets, each sorted by time, from the stream's candle table."""
    workspace = Workspace.new(spark)
    table = copy_served_table(spark, data_dir, workspace)
    candles = CandleTable(spark, workspace.address("candles"))
    settings = replace(build_available_now_settings(workspace), every=every)
    stream_candlesticks(
        spark,
        _get_change_topic(data_dir),
        table,
        candles,
        workspace.path("quarantine"),
        settings,
    ).awaitTermination()
    sheet_filters = {
        "one_symbol": make_member_set(symbol),
        "other_symbols": ~make_member_set(symbol, None),
    }
    featured_sheet, other_symbols_sheet = (
        candles.sheet(symbols).select(F.lit(name).alias("sheet"), "*")
        for name, symbols in sheet_filters.items()
    )
    return featured_sheet.union(other_symbols_sheet)


def stream_upsert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CDC envelopes into a served table; return it with each ID's delete time and count."""
    workspace = Workspace.new(spark)
    table = ServedTable(spark, workspace.address("served"))
    delete_report = DeleteReport(spark, workspace.address("deletes"))
    topic = FolderTopic(get_table_glob(data_dir, "change_envelopes"))
    stream_envelopes(
        spark,
        topic,
        table,
        delete_report,
        workspace.path("quarantine"),
        build_available_now_settings(workspace),
    ).awaitTermination()
    return delete_report.annotate(read_snapshot(spark, table.name).select(*BAR_COLUMNS))


def stream_evolve_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    further: Mapping[str, object] = EXTRA_FIELDS,
    renewed_at: datetime = SCHEMA_CHANGE_TIME,
) -> DataFrame:
    """Return the served table after adding ``further`` fields to the sample payload mid-stream."""
    workspace = Workspace.new(spark)
    table = copy_served_table(spark, data_dir, workspace)
    sample = read_sample(spark, data_dir, "flat")
    evolved_sample = json.dumps(
        {"payload": {**json.loads(sample)["payload"], **further}}
    )
    archive = read_table(spark, data_dir, "change_messages")
    replays.replay_with_schema_change(
        archive, table, (sample, evolved_sample), renewed_at, workspace
    )
    return read_snapshot(spark, table.name).select(*BAR_COLUMNS, *further)


def stream_feed_to_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed responses through the landing table and topic, and return the served table."""
    workspace = Workspace.new(spark)
    landing = LandingTable(spark, workspace.path("landing"))
    landing.adopt(read_table(spark, data_dir, "landing_bars"), "snapshot")
    table = copy_served_table(spark, data_dir, workspace)
    stream_feed(
        spark,
        get_table_glob(data_dir, "feed_records"),
        landing,
        FolderTopic(workspace.path("topic")),
        table,
        workspace.path("quarantine"),
        build_available_now_settings(workspace),
    ).awaitTermination()
    return read_snapshot(spark, table.name).select(*BAR_COLUMNS)


def stream_deduplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, regardless of how often or how late duplicates arrive."""
    workspace = Workspace.new(spark)
    output_dir = workspace.path("changes")
    messages = _read_message_stream(spark, data_dir)
    topic_health.stream_distinct_changes(
        messages, output_dir, build_available_now_settings(workspace)
    ).awaitTermination()
    return read_folder(spark, output_dir, BAR_SCHEMA)


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stream to five-minute bars, using the latest version of each minute bar."""
    workspace = Workspace.new(spark)
    target = workspace.address("five_minute_bars")
    messages = _read_message_stream(spark, data_dir)
    quotes.stream_resampled_bars(
        messages, target, build_available_now_settings(workspace)
    ).awaitTermination()
    return read_snapshot(spark, target.name)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each symbol in the stream."""
    workspace = Workspace.new(spark)
    target = workspace.address("board")
    messages = _read_message_stream(spark, data_dir)
    quotes.stream_latest_quote_table(
        messages, target, build_available_now_settings(workspace)
    ).awaitTermination()
    return read_snapshot(spark, target.name)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, *, percent: float = 2
) -> DataFrame:
    """Return alerts for price moves reaching ``percent``, processing messages in arrival order."""
    workspace = Workspace.new(spark)
    output_dir = workspace.path("alerts")
    messages = _get_change_topic(data_dir).in_order().stream(spark)
    alerts.stream_alerts(
        messages, output_dir, build_available_now_settings(workspace), percent
    ).awaitTermination()
    return read_folder(spark, output_dir, alerts.ALERT_SCHEMA)


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with a null key or time, and return hourly quality metrics."""
    workspace = Workspace.new(spark)
    report = workspace.address("hourly_quality")
    topic_health.stream_validate_messages(
        _read_message_stream(spark, data_dir),
        workspace.path("passed"),
        workspace.path("quarantine"),
        report,
        build_available_now_settings(workspace),
    ).awaitTermination()
    return read_snapshot(spark, report.name).drop("day")


def stream_topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from source insertion to the topic over sliding ten-minute windows."""
    workspace = Workspace.new(spark)
    report = workspace.address("lag")
    messages = _read_message_stream(spark, data_dir)
    topic_health.stream_lag_metrics(
        messages, report, build_available_now_settings(workspace)
    ).awaitTermination()
    return read_snapshot(spark, report.name).drop("day")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's feed into active periods separated by outages."""
    workspace = Workspace.new(spark)
    target = workspace.address("sessions")
    responses = _read_feed_stream(spark, data_dir)
    feed_health.stream_sessions(
        responses, target, build_available_now_settings(workspace)
    ).awaitTermination()
    return feed_health.read_sessions(spark, target.name)


def stream_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed record's bar reached the topic within 30 seconds, and when."""
    workspace = Workspace.new(spark)
    target = workspace.address("deliveries")
    feed_health.stream_deliveries(
        _read_feed_stream(spark, data_dir),
        _read_message_stream(spark, data_dir),
        target,
        build_available_now_settings(workspace),
    ).awaitTermination()
    return read_snapshot(spark, target.name)


def _get_change_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(get_table_glob(data_dir, "change_messages"))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_change_topic(data_dir).stream(spark)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_folder(
        spark, get_table_glob(data_dir, "feed_records"), FEED_LOG_SCHEMA
    )

"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_data import generate_edge_case_tables
from tests.tables import (
    make_bar,
    frame,
    message,
    minute,
    payload,
    with_old_lineage,
    write_rows,
)
from wickwork.functions.clock import epoch_millis
from wickwork.operators.keyed import Policy
from wickwork.operators.message_shapes import infer_message_schema
from wickwork.operators.topic_audit import audit_offsets
from wickwork.plans import streams_sql
from wickwork.plans.dashboard import OTHER_SYMBOLS
from wickwork.plans.serving import copy_served_table
from wickwork.schemas import BAR_COLUMNS, BAR_SCHEMA, FEED_LOG_SCHEMA
from wickwork.sources.catalog import Address, read_snapshot
from wickwork.sources.dataset import read_table
from wickwork.sources.files import read_folder
from wickwork.sources.landing import LandingTable
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import (
    BrokerTopic,
    FolderTopic,
    Start,
    normalize_kafka_records,
    stream_folder,
)
from wickwork.streaming import alerts, feed_health, quotes, topic_health
from wickwork.streaming.candles import CandleTable, stream_candlesticks
from wickwork.streaming.envelopes import DeleteReport, stream_envelopes
from wickwork.streaming.live_chain import stream_feed
from wickwork.streaming.runner import build_available_now_settings
from wickwork.streaming.upserts import stream_upsert

N_ARRIVALS = 3
STREAMED_TABLES = ("change_messages", "feed_records", "change_envelopes")


class StreamRestartHarness:
    """Feeds edge-case data in chunks, restarting the stream for each and replaying one batch."""

    def __init__(self, spark, workspace):
        self.settings = build_available_now_settings(workspace)
        self.topic = FolderTopic(workspace.path("change_messages"))
        self._spark, self._workspace = spark, workspace

    def messages(self):
        return self.topic.stream(self._spark)

    def replies(self):
        return stream_folder(
            self._spark, self._workspace.path("feed_records"), FEED_LOG_SCHEMA
        )

    def run(self, start_query, in_broker_order=False):
        tables = {name: generate_edge_case_tables()[name] for name in STREAMED_TABLES}
        for rows in tables.values():
            Random(6).shuffle(rows)
        if in_broker_order:
            tables["change_messages"].sort(
                key=lambda row: (
                    row["broker_time"],
                    row["topic_partition"],
                    row["topic_offset"],
                )
            )
            tables["feed_records"].sort(
                key=lambda row: (row["received_at"], row["feed_id"])
            )
        for chunk_index in range(N_ARRIVALS):
            for name, rows in tables.items():
                chunk_size = len(rows) // N_ARRIVALS + 1
                path = Path(self._workspace.path(name), f"{chunk_index}.parquet")
                write_rows(
                    path,
                    name,
                    rows[chunk_index * chunk_size : (chunk_index + 1) * chunk_size],
                )
            start_query().awaitTermination()
            if chunk_index == 1:
                simulate_uncommitted_batch(self.settings, chunk_index)


def simulate_uncommitted_batch(settings, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just before the commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(settings.checkpoint, "commits", name).unlink()


@pytest.fixture
def ride(spark, workspace):
    return StreamRestartHarness(spark, workspace)


def test_served_table_and_candles_match_sql(spark, odd_dir, workspace, ride):
    table = copy_served_table(spark, odd_dir, workspace)
    quarantine_path = workspace.path("quarantine")
    candles = CandleTable(spark, workspace.address("candles"))
    ride.run(
        lambda: stream_candlesticks(
            spark, ride.topic, table, candles, quarantine_path, ride.settings
        )
    )
    served_df = read_snapshot(spark, table.name).select(*BAR_COLUMNS)
    assert_matches_sql(served_df, odd_dir, streams_sql.STREAM_UPSERT_BARS)
    candles_df = read_snapshot(spark, candles.name)
    assert_matches_sql(candles_df, odd_dir, streams_sql.STREAM_CANDLE_REFRESH)
    sheets_sql = streams_sql.STREAM_LIVE_SHEETS
    other_symbols_sql = (
        f"SELECT * EXCLUDE sheet FROM ({sheets_sql}) WHERE sheet = 'other_symbols'"
    )
    assert_matches_sql(candles.sheet(OTHER_SYMBOLS), odd_dir, other_symbols_sql)


def test_cdc_envelopes_are_upserted_and_deletes_reported(
    spark, odd_dir, workspace, ride
):
    table = ServedTable(spark, workspace.address("served"))
    quarantine_path = workspace.path("bad")
    delete_report = DeleteReport(spark, workspace.address("deletes"))
    topic = FolderTopic(workspace.path("change_envelopes"))
    ride.run(
        lambda: stream_envelopes(
            spark, topic, table, delete_report, quarantine_path, ride.settings
        )
    )
    served_df = delete_report.annotate(table.read().select(*BAR_COLUMNS))
    assert_matches_sql(served_df, odd_dir, streams_sql.STREAM_UPSERT_ENVELOPES)
    is_delete = """contains(value, '"op": "d"')"""
    offset_columns = ["topic_partition", "topic_offset"]
    delete_offsets_df = (
        topic.read(spark).filter(is_delete).select(offset_columns).distinct()
    )
    assert_rows_equal(
        delete_report.read().select(offset_columns), delete_offsets_df.collect()
    )
    assert spark.read.parquet(quarantine_path).filter(is_delete).isEmpty()


def test_feed_to_served_pipeline_end_to_end(spark, odd_dir, workspace, ride):
    landing = LandingTable(spark, workspace.path("landing"))
    table = copy_served_table(spark, odd_dir, workspace)
    landing.adopt(read_table(spark, odd_dir, "landing_bars"), "snapshot")
    topic = FolderTopic(workspace.path("published"))
    feed_log_path = workspace.path("feed_records")
    pipeline_args = feed_log_path, landing, topic, table, workspace.path("bad")
    ride.run(
        lambda: stream_feed(spark, *pipeline_args, ride.settings), in_broker_order=True
    )
    served_df = table.read().select(*BAR_COLUMNS)
    assert_matches_sql(served_df, odd_dir, streams_sql.STREAM_FEED_TO_SERVED)
    assert {row.n_missing for row in audit_offsets(topic.read(spark)).collect()} == {0}
    n_processed = (
        topic.read(spark).count() + spark.read.parquet(workspace.path("bad")).count()
    )
    assert n_processed == spark.read.parquet(feed_log_path).count()


def test_deduplicated_changes_match_sql(spark, odd_dir, workspace, ride):
    output_path = workspace.path("out")
    ride.run(
        lambda: topic_health.stream_distinct_changes(
            ride.messages(), output_path, ride.settings
        )
    )
    result_df = read_folder(spark, output_path, BAR_SCHEMA)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_DEDUPLICATE_CHANGES)


def test_five_minute_bars_match_sql(spark, odd_dir, workspace, ride):
    target = workspace.address("out")
    ride.run(
        lambda: quotes.stream_resampled_bars(ride.messages(), target, ride.settings)
    )
    result_df = read_snapshot(spark, target.name)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_FIVE_MINUTE_BARS)


def test_latest_quotes_match_sql(spark, odd_dir, workspace, ride):
    target = workspace.address("out")
    ride.run(
        lambda: quotes.stream_latest_quote_table(
            ride.messages(), target, ride.settings, n_shards=2
        )
    )
    assert_matches_sql(
        read_snapshot(spark, target.name), odd_dir, streams_sql.STREAM_LATEST_QUOTES
    )


def test_price_alerts_match_sql(spark, odd_dir, workspace, ride):
    output_path = workspace.path("out")
    ride.run(
        lambda: alerts.stream_alerts(ride.messages(), output_path, ride.settings),
        in_broker_order=True,
    )
    result_df = read_folder(spark, output_path, alerts.ALERT_SCHEMA)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_PRICE_ALERTS)


def test_validation_routes_messages_and_reports_hourly_metrics(
    spark, odd_dir, workspace, ride
):
    valid_path = workspace.path("on")
    quarantine_path = workspace.path("held")
    report = workspace.address("out")
    ride.run(
        lambda: topic_health.stream_validate_messages(
            ride.messages(), valid_path, quarantine_path, report, ride.settings
        )
    )
    hourly_df = read_snapshot(spark, report.name).drop("day")
    assert_matches_sql(hourly_df, odd_dir, streams_sql.STREAM_QUALITY_GATE)
    valid_df, invalid_df = (
        FolderTopic(path).read(spark) for path in (valid_path, quarantine_path)
    )
    assert valid_df.count() == sum(row.n_passed for row in hourly_df.collect())
    assert_rows_equal(valid_df.union(invalid_df), ride.topic.read(spark).collect())


def test_lag_metrics_match_sql(spark, odd_dir, workspace, ride):
    report = workspace.address("out")
    ride.run(
        lambda: topic_health.stream_lag_metrics(ride.messages(), report, ride.settings)
    )
    result_df = read_snapshot(spark, report.name).drop("day")
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_TOPIC_LAG)


def test_feed_sessions_match_sql(spark, odd_dir, workspace, ride):
    target = workspace.address("out")
    ride.run(
        lambda: feed_health.stream_sessions(
            ride.replies(), target, ride.settings, n_shards=2
        )
    )
    result_df = feed_health.read_sessions(spark, target.name)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_FEED_SESSIONS)


def test_feed_deliveries_match_sql(spark, odd_dir, workspace, ride):
    target = workspace.address("out")
    start_query = feed_health.stream_deliveries
    ride.run(
        lambda: start_query(ride.replies(), ride.messages(), target, ride.settings)
    )
    assert_matches_sql(
        read_snapshot(spark, target.name), odd_dir, streams_sql.STREAM_FEED_DELIVERY
    )


class UpsertStreamHarness:
    """Sends small batches of messages through a streaming upsert into an initially empty table."""

    def __init__(self, spark, workspace):
        self.table = ServedTable(spark, workspace.address("served"))
        self.topic = FolderTopic(workspace.path("topic"))
        self.quarantine = workspace.path("quarantine")
        self.settings = build_available_now_settings(workspace)
        self._spark = spark

    def send(self, *rows):
        path = Path(self.topic.folder, f"{rows[-1]['topic_offset']}.parquet")
        write_rows(path, "change_messages", rows)

    def start(self, **options):
        return stream_upsert(
            self._spark,
            self.topic,
            self.table,
            self.quarantine,
            self.settings,
            **options,
        )

    def rows(self):
        return (
            read_snapshot(self._spark, self.table.name).orderBy("record_id").collect()
        )

    def ids(self):
        return [row.record_id for row in self.rows()]


@pytest.fixture
def upserter(spark, workspace):
    return UpsertStreamHarness(spark, workspace)


def test_latest_position_skips_existing_messages_only_on_first_start(upserter):
    upserter.send(message(0, make_bar(1)))
    upserter.start(start=Start.LATEST).awaitTermination()
    assert upserter.ids() == []
    upserter.send(
        message(0, make_bar(1)),
        message(0, make_bar(2), topic_partition=1, broker_time=minute(-60)),
        message(1, make_bar(3), broker_time=minute(-60)),
    )
    upserter.start(start=Start.LATEST).awaitTermination()
    assert upserter.ids() == [2, 3]


def test_restart_resumes_from_checkpoint_regardless_of_starting_position(upserter):
    upserter.send(message(0, make_bar(1)))
    upserter.start(start=Start.EARLIEST).awaitTermination()
    upserter.send(message(1, make_bar(2)))
    os.utime(Path(upserter.topic.folder, "1.parquet"), (1e9, 1e9))
    upserter.start(start=Start.LATEST).awaitTermination()
    assert upserter.ids() == [1, 2]


def test_replayed_batch_leaves_lineage_and_quarantine_unchanged(spark, upserter):
    def raise_connection_error(*_):
        raise ConnectionError

    upserter.send(message(0, make_bar(1)), message(1, None))
    with pytest.raises(StreamingQueryException):
        upserter.start(after_batch=raise_connection_error).awaitTermination()
    rows_before, replayed_counts = upserter.rows(), []
    upserter.start(
        after_batch=lambda batch_df, _: replayed_counts.append(batch_df.count())
    ).awaitTermination()
    assert replayed_counts == [2]
    assert upserter.rows() == rows_before != []
    assert_rows_equal(
        spark.read.parquet(upserter.quarantine).select("reason"), [("tombstone",)]
    )


def test_new_checkpoint_is_not_treated_as_replay(upserter, workspace):
    upserter.send(message(0, make_bar(1)))
    upserter.start().awaitTermination()
    upserter.send(message(1, make_bar(2)))
    upserter.settings = replace(
        upserter.settings, checkpoint=workspace.path("new_checkpoint")
    )
    upserter.start().awaitTermination()
    assert upserter.ids() == [1, 2]


def test_running_stream_moves_corrected_bar_to_new_candle(spark, upserter, workspace):
    upserter.table.load(frame(spark, "served_bars", [with_old_lineage(make_bar(1))]))
    candles = CandleTable(spark, workspace.address("candles"))
    settings = replace(upserter.settings, every="1 second", drain=False)
    next_day = minute(24 * 60)
    upserter.send(message(0, make_bar(1, close=11.0)))
    query = stream_candlesticks(
        spark, upserter.topic, upserter.table, candles, upserter.quarantine, settings
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(
            read_snapshot(spark, candles.name).select("time", "body"), [(minute(0), 1)]
        )
        upserter.send(message(1, make_bar(1, time=next_day, close=7.0)))
        query.processAllAvailable()
        assert_rows_equal(
            read_snapshot(spark, candles.name).select("time", "body"), [(next_day, -3)]
        )
        assert query.name == settings.name
    finally:
        query.stop()


def test_late_bar_writes_one_candle_and_old_day_partition_stays_empty(
    spark, upserter, workspace
):
    bars = [
        make_bar(0, time=minute(-2000)),
        *(make_bar(n, symbol=f"S{n % 3}") for n in range(1, 9)),
    ]
    upserter.table.load(frame(spark, "served_bars", map(with_old_lineage, bars)))
    candles = CandleTable(spark, workspace.address("candles"))
    candles.start_from(upserter.table)
    files_before = set(Path(candles.address.folder).glob("day=*/*.parquet"))
    upserter.send(message(0, make_bar(0)))
    stream_candlesticks(
        spark,
        upserter.topic,
        upserter.table,
        candles,
        upserter.quarantine,
        upserter.settings,
    ).awaitTermination()
    [new_file] = (
        set(Path(candles.address.folder).glob("day=*/*.parquet")) ^ files_before
    )
    assert spark.read.parquet(str(new_file)).count() == 1
    candles.compact()
    assert_rows_equal(candles.read().select("time"), [(minute(0),)] * 4)


def test_stream_handles_extreme_values(spark, upserter, workspace):
    times = [datetime.min, datetime(1582, 10, 10), datetime(9999, 12, 31, 23, 59)]
    symbols = ["x" * 249, "/" * 83, "a\0b", "__HIVE_DEFAULT_PARTITION__"]
    candles = CandleTable(spark, workspace.address("candles"))
    year_57000 = 1_741_000_000_000_000
    batches = [
        [
            *(make_bar(n, time=time, symbol="x" * 248) for n, time in enumerate(times)),
            make_bar(5, high=1e30),
        ],
        [
            make_bar(3, time=times[1], high=1e300),
            *(make_bar(4, symbol=symbol) for symbol in symbols),
        ],
        [make_bar(5), make_bar(6, time=year_57000, event_time=year_57000), make_bar(6)],
    ]
    for batch_id, bars in enumerate(batches):
        upserter.send(*(message(10 * batch_id + n, row) for n, row in enumerate(bars)))
        stream_candlesticks(
            spark,
            upserter.topic,
            upserter.table,
            candles,
            upserter.quarantine,
            upserter.settings,
        ).awaitTermination()
    candles_df = read_snapshot(spark, candles.name)
    expected = [
        *(("x" * 248, time, 4) for time in times),
        *((symbol, minute(0), 4) for symbol in [*symbols, "A"]),
        *(("A", times[1], 1e300), ("A", year_57000, 4)),
    ]
    assert_rows_equal(
        candles_df.select("symbol", epoch_millis(candles_df.time), "wick"),
        (payload(dict(enumerate(row))).values() for row in expected),
    )
    assert not list(Path(upserter.quarantine).glob("*/*.parquet"))


def test_keeps_latest_message_regardless_of_backlog_file_order(upserter, monkeypatch):
    monkeypatch.setattr("wickwork.sources.topics._BATCH_BYTES_PER_CORE", 1)
    upserter.send(message(1, make_bar(1, close=2.0)))
    os.utime(Path(upserter.topic.folder, "1.parquet"), (1e9, 1e9))
    upserter.send(message(0, make_bar(1, close=1.0)))
    upserter.start(policy=Policy.INCOMING).awaitTermination()
    assert [row.close for row in upserter.rows()] == [2.0]


def test_added_columns_persist_after_table_reregistration(spark, upserter):
    row = make_bar(1, venue={"code": "X", "lot": 5})
    upserter.send(message(0, row))
    schema = infer_message_schema(spark, json.dumps({"payload": payload(row)}))
    upserter.start(schema=schema).awaitTermination()
    new_address = Address(f"{upserter.table.name}_again", upserter.table.address.folder)
    assert spark.table(ServedTable(spark, new_address).name).first().venue == ("X", 5)


def test_kafka_source_options_limit_batch_size():
    assert BrokerTopic("broker.invalid:9092", "bars", 500).options(
        Start.LATEST, n_tasks=64
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "bars",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }


def test_kafka_messages_are_keyed_by_record_id(spark):
    bars_df = frame(spark, "landing_bars", [make_bar(7)])
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        BrokerTopic("broker.invalid:9092", "bars").publish(bars_df, minute(0), "first")
    [(key, value)] = mock_save.call_args.args[0]._df.collect()
    assert mock_save.call_args.kwargs == {"topic": "bars"}
    assert (key, json.loads(value)) == ("7", {"payload": payload(make_bar(7))})


def test_kafka_records_are_normalized_to_folder_topic_schema(spark):
    records_df = spark.createDataFrame(
        [(None, b"{}", "bars", 2, 7, datetime(2025, 3, 9, 2, 30, tzinfo=UTC))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP",
    )
    assert_rows_equal(
        normalize_kafka_records(records_df),
        [(2, 7, datetime(2025, 3, 9, 2, 30), b"{}")],
    )

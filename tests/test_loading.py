"""Tests for loading files and feed responses into the landing table and publishing its changes."""

import csv
import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_rows_equal
from tests.tables import make_bar, frame, make_history_rows, minute
from wickwork.jobs import loading
from wickwork.operators.landing import fill_missing_event_time
from wickwork.operators.messages import decode_messages
from wickwork.plans.ingestion import encode_feed_records
from wickwork.schemas import FEED_FIELDS, FEED_LOG_SCHEMA
from wickwork.sources.dataset import read_table
from wickwork.sources.landing import LandingTable, append_to_database
from wickwork.sources.topics import FolderTopic

MONDAY = datetime(2025, 3, 10)
TUESDAY = datetime(2025, 3, 11)
NEWEST_FIRST = [f"{minute(n)},1,2,0.5,1.5,{n}" for n in (2, 1, 0)]


@pytest.fixture
def landing(spark, workspace):
    return LandingTable(spark, workspace.path("landing"))


def test_rerun_load_reuses_record_ids_after_later_loads(spark, landing, workspace):
    quarantine_path = workspace.path("quarantine")
    lines_df = frame(
        spark, "history_lines", make_history_rows(1, "A", [*NEWEST_FIRST, "short"])
    )
    for load_time, first_id in [(MONDAY, 1), (TUESDAY, 4), (MONDAY, 1)]:
        loaded_df = loading.load_history(lines_df, landing, quarantine_path, load_time)
        assert_rows_equal(
            loaded_df.select("record_id", "time", "event_time"),
            [(first_id + n, minute(n), load_time) for n in range(3)],
        )
    assert landing.read().count() == 6
    rejected_df = spark.read.parquet(quarantine_path).select("line", "reason")
    assert_rows_equal(rejected_df, [("short", "field_count")] * 2)


def test_load_interrupted_before_commit_marker_reuses_record_ids(
    spark, landing, workspace
):
    existing_df = frame(spark, "landing_bars", [make_bar(40)])
    landing.adopt(existing_df, "snapshot")
    body = json.dumps({name: str(make_bar(0)[name]) for name in FEED_FIELDS})
    feed_log = [(1, minute(9.01), body), (2, minute(8), body), (3, minute(7), None)]
    responses_df = spark.createDataFrame(
        feed_log, "feed_id LONG, received_at TIMESTAMP_NTZ, body STRING"
    )
    for _ in range(2):
        loaded_df = loading.ingest_feed(
            responses_df, landing, workspace.path("quarantine"), "feed"
        )
        assert_rows_equal(
            loaded_df.select("record_id", "feed_id", "event_time"),
            [(41, 2, minute(8)), (42, 1, minute(9))],
        )
        [commit_marker] = Path(landing.folder, "_finished").glob("feed-*")
        commit_marker.unlink()
    with pytest.raises(RuntimeError, match="interrupted"):
        loading.ingest_feed(
            responses_df, landing, workspace.path("quarantine"), "later"
        )
    assert_rows_equal(landing.read().filter("record_id < 41"), existing_df.collect())
    assert landing.read().count() == 3


def test_new_responses_are_ingested_when_load_name_is_reused(spark, landing, workspace):
    body = json.dumps({name: str(make_bar(0)[name]) for name in FEED_FIELDS})
    quarantine_path = workspace.path("quarantine")
    for n_partitions, first_id in enumerate([1, 3, 1, 3], start=1):
        feed_log = [(first_id, minute(8), body), (first_id + 1, minute(9), None)]
        responses_df = spark.createDataFrame(feed_log, FEED_LOG_SCHEMA).repartition(
            n_partitions
        )
        loading.ingest_feed(responses_df, landing, quarantine_path, "feed")
    assert_rows_equal(landing.read().select("record_id"), [(1,), (2,)])
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("feed_id"), [(2,), (4,)]
    )


def test_fill_missing_event_time_preserves_existing_values(spark):
    bars_df = frame(spark, "landing_bars", [make_bar(1), make_bar(2, event_time=None)])
    filled_df = fill_missing_event_time(bars_df, bars_df["time"])
    assert_rows_equal(
        filled_df.select("record_id", "event_time"), [(1, minute(1)), (2, minute(0))]
    )


def test_changes_are_published_once_in_order_and_deletes_only_reported(
    spark, workspace
):
    topic = FolderTopic(workspace.path("topic"), n_partitions=2)
    report_path = workspace.path("report")
    empty_df, first_df, second_df = (
        frame(spark, "landing_bars", rows)
        for rows in (
            [],
            [make_bar(1), make_bar(2), make_bar(3)],
            [make_bar(1, close=5.0), make_bar(2)],
        )
    )
    loading.publish_changes(empty_df, first_df, topic, report_path, MONDAY)
    for _ in range(2):
        changes_df = loading.publish_changes(
            first_df, second_df, topic, report_path, TUESDAY
        )
    assert_rows_equal(
        changes_df.select("op", "record_id"), [("update", 1), ("delete", 3)]
    )
    published_df = decode_messages(topic.read(spark), ["record_id", "close"])
    assert (
        published_df.select("topic_partition", "topic_offset").distinct().count() == 4
    )
    assert published_df.orderBy("record_id", "topic_offset").drop(
        "topic_offset"
    ).collect() == [
        (1, MONDAY, 1, 12.0),
        (1, TUESDAY, 1, 5.0),
        (0, MONDAY, 2, 12.0),
        (1, MONDAY, 3, 12.0),
    ]


def test_append_to_database_limits_jdbc_connections(spark):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        append_to_database(
            frame(spark, "landing_bars", [make_bar(1)]), "jdbc:none", "bars", 3
        )
    mock_jdbc.assert_called_once_with(
        "jdbc:none", "bars", mode="append", properties={"numPartitions": "3"}
    )


def parse_six_fields(line):
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return None
    return fields if len(fields) == 6 else None


def test_feed_record_fields_match_python_csv_reader(spark, data_dir, query_workspace):
    records = encode_feed_records(spark, data_dir).collect()
    expected = [
        (row.file_id, row.line_no, row.symbol, *fields)
        for row in read_table(spark, data_dir, "history_lines").collect()
        if row.line_no > 0 and (fields := parse_six_fields(row.line))
    ]
    assert_rows_equal([row[:-1] for row in records], expected)
    assert all(
        json.loads(row.body) == {name: row[name] for name in FEED_FIELDS}
        for row in records
    )
    written_df = spark.read.text(query_workspace.path("feed")).select("value")
    assert_rows_equal(written_df, [(row.body,) for row in records])

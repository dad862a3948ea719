"""Tests that batches of late-arriving changes avoid a full-table shuffle and use all cores."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal
from tests.sessions import session_settings
from tests.shuffles import count_shuffled_rows
from tests.tables import make_bar, frame, message, minute, with_old_lineage
from wickwork.operators import keyed
from wickwork.sources import keyed_tables
from wickwork.sources.served import ServedTable
from wickwork.sources.topics import TopicReplayer, broker_period

SYMBOLS = ["A", "B", None, "__OTHER__", "x" * 300]
STORED_BARS = [
    with_old_lineage(make_bar(n, symbol=SYMBOLS[n % 5])) | {"record_id": n or None}
    for n in range(3_000)
]
LATE_CHANGES = [{**row, "close": 1.0} for row in STORED_BARS[::71]]
# Per key, two copies and two versions are each shuffled twice, plus one lookup key and one
# superseded key. The remainder allows for a few Bloom filter false positives.
MAX_PREFILTERED_ROWS = 10 * len(LATE_CHANGES) + 20


@pytest.fixture
def table(spark, workspace):
    served_table = ServedTable(spark, workspace.address("served"))
    served_table.load(frame(spark, "served_bars", STORED_BARS))
    return served_table


@pytest.mark.parametrize(
    ("max_broadcast", "max_stretches", "max_shuffled"),
    [
        (100, 100, 300),
        (20, 100, MAX_PREFILTERED_ROWS),
        (20, 1, MAX_PREFILTERED_ROWS),
        (1, 100, 3_400),
    ],
)
def test_lookup_filters_by_key_before_excluding_superseded_rows(
    spark, table, monkeypatch, max_broadcast, max_stretches, max_shuffled
):
    monkeypatch.setattr(keyed_tables, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(keyed_tables, "MAX_STRETCHES", max_stretches)
    late_df = frame(spark, "served_bars", LATE_CHANGES * 2)
    table.upsert(late_df, keyed.Policy.INCOMING, datetime(2025, 3, 12), "late")
    matched_df = table.matching(
        late_df.select("symbol", "record_id"), along="record_id"
    )
    closes_df = matched_df.select("record_id", "symbol", "close")
    assert count_shuffled_rows(closes_df) < max_shuffled
    assert_rows_equal(
        closes_df, [(row["record_id"], row["symbol"], 1.0) for row in LATE_CHANGES]
    )


def test_lookup_of_scattered_keys_pushes_down_single_range(spark, table, capsys):
    keys_df = spark.range(200).selectExpr("id * 100000 AS record_id", "'A' AS symbol")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        table.matching(keys_df, along="record_id").explain()
    range_filter = (
        "GreaterThanOrEqual(record_id,0), LessThanOrEqual(record_id,19900000)"
    )
    assert range_filter in capsys.readouterr().out


def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(spark):
    df = spark.range(2_000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(0, 2_000, 50).selectExpr("int(nullif(id, 0)) AS id")
    candidates, unmatched = (
        [row.id for row in split_df.collect()]
        for split_df in keyed.split_by_bloom_filter(df, keys_df, 10)
    )
    assert {row.id for row in keys_df.collect()} <= set(candidates) and len(
        candidates
    ) < 200
    assert_rows_equal([(n,) for n in candidates + unmatched], df.collect())


def test_replayed_day_is_partitioned_across_all_cores(spark, workspace):
    messages = [
        message(n, make_bar(n), broker_time=minute(n // 2_000 * 24 * 60))
        for n in range(4_000)
    ]
    archive_df = frame(spark, "change_messages", messages).coalesce(1)
    replayer = TopicReplayer(
        archive_df, broker_period(days=1), workspace.path("replay")
    )
    next(iter(replayer))
    files = Path(replayer.topic.folder).rglob("*.parquet")
    rows_per_core = 2_000 / spark.sparkContext.defaultParallelism
    assert max(pq.read_metadata(path).num_rows for path in files) < 2 * rows_per_core
    assert_rows_equal(
        replayer.topic.read(spark).select("topic_offset"), [(n,) for n in range(2_000)]
    )

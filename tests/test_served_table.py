"""Tests for the served table's file layout, lineage and recovery from interrupted writes."""

import os
import re
import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_data import SYMBOLS
from tests.sessions import session_settings
from tests.tables import make_bar, frame, message, minute, with_old_lineage
from wickwork.jobs import serving
from wickwork.operators.keyed import Policy
from wickwork.plans.common_sql import NORMALIZED_BAR_SELECT_LIST
from wickwork.plans.serving import bootstrap_served_table
from wickwork.schemas import BAR_COLUMNS, LINEAGE_COLUMNS
from wickwork.sources import keyed_tables, tables
from wickwork.sources.catalog import Address, read_snapshot
from wickwork.sources.files import Files
from wickwork.sources.served import ServedTable

COMMIT_TIME = datetime(2025, 3, 12, 6, 0, 0, 7_000)
STORED_BARS = [
    make_bar(1),
    make_bar(2),
    make_bar(3),
    make_bar(15),
    make_bar(4, symbol="B"),
    make_bar(16, symbol="B"),
]
CHANGES = [
    make_bar(1, close=1.0),
    make_bar(2, close=2.0, event_time=minute(0)),
    make_bar(17, symbol="B"),
]
EXPECTED_CLOSES = [
    (1, 1.0),
    (2, 12.0),
    (3, 12.0),
    (15, 12.0),
    (4, 12.0),
    (16, 12.0),
    (17, 12.0),
]


@pytest.fixture
def table(spark, workspace):
    served_table = ServedTable(spark, workspace.address("served"))
    served_table.load(frame(spark, "served_bars", map(with_old_lineage, STORED_BARS)))
    return served_table


def merge(spark, table, rows=CHANGES, commit_id="first", then=None):
    table.upsert(
        frame(spark, "served_bars", rows), Policy.NEWEST, COMMIT_TIME, commit_id, then
    )


def read_ids_by_file(table):
    """Return the record IDs in each data file, keyed by path relative to the table root."""
    root = Path(table.address.folder)
    return {
        str(path.relative_to(root)): pq.read_table(path)["record_id"].to_pylist()
        for path in root.glob("symbol=*/*.parquet")
    }


def count_retired_rows(spark, table):
    return (
        read_snapshot(spark, f"{table.address.name}_retired")
        .dropna(subset="commit_id")
        .count()
    )


def read_close_prices(spark, table):
    return read_snapshot(spark, table.name).select("record_id", "close")


@pytest.mark.parametrize("max_stretches", [keyed_tables.MAX_STRETCHES, 1])
def test_upsert_writes_only_inserted_and_updated_rows(
    spark, table, monkeypatch, max_stretches
):
    monkeypatch.setattr(keyed_tables, "MAX_STRETCHES", max_stretches)
    files_before = read_ids_by_file(table)
    merge(spark, table, CHANGES[1:2], "stale")
    assert read_ids_by_file(table) == files_before
    merge(spark, table)
    files_after = read_ids_by_file(table)
    assert files_after.items() >= files_before.items()
    assert sorted(
        n for path in files_after.keys() - files_before for n in files_after[path]
    ) == [1, 17]
    assert_rows_equal(read_close_prices(spark, table), EXPECTED_CLOSES)
    assert not list(Path(table.address.folder).glob("_pending/*"))


def test_lookup_pushes_down_symbol_and_id_range_filters(spark, table, capsys):
    keys_df = frame(
        spark, "served_bars", [make_bar(2), make_bar(3), make_bar(10**9)]
    ).select("record_id", "symbol")
    matched_df = table.matching(keys_df, along="record_id").select("record_id")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        matched_df.explain()
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(record_id,3)),And(GreaterThanOrEqual(record_id,1000000000)"
        in plan
    )
    assert (
        re.search(r"PartitionFilters: \[[^\]]*symbol#\d+ = A", plan)
        and "close" not in plan
    )
    assert_rows_equal(matched_df, [(2,), (3,)])


def test_compaction_preserves_rows_and_skips_unchanged_partitions(spark, table):
    for commit_id in ("first", "second"):
        merge(spark, table, CHANGES[:1], commit_id)
    rows = table.read().collect()
    files_before = read_ids_by_file(table)
    assert count_retired_rows(spark, table) == 2
    table.compact()
    assert_rows_equal(table.read(), rows)
    assert (
        sum(map(len, read_ids_by_file(table).values())) == len(rows)
        and count_retired_rows(spark, table) == 0
    )
    assert files_before.keys() & read_ids_by_file(table) == {
        path for path in files_before if "symbol=B" in path
    }


def test_skewed_symbol_is_written_by_multiple_tasks(spark, workspace):
    table = ServedTable(spark, workspace.address("served"))
    bars = [
        make_bar(n, symbol="hot" if n % 3 == 0 else f"S{n % 20}") for n in range(6_000)
    ]
    serving.bootstrap(frame(spark, "landing_bars", bars), table, COMMIT_TIME)
    files = Path(table.address.folder).glob("symbol=hot/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) < len(bars) / 5


def test_lineage_is_updated_only_for_upserted_rows(spark, table):
    initial_files = read_ids_by_file(table)
    merge(spark, table)
    [first_file] = [
        path
        for path in read_ids_by_file(table).keys() - initial_files
        if "symbol=A" in path
    ]
    merge(spark, table, [make_bar(5)], "second")
    table.compact()
    lineage = {
        row.record_id: {name: row[name] for name in LINEAGE_COLUMNS}
        for row in read_snapshot(spark, table.name).collect()
    }
    assert lineage[1].pop("commit_seqno").startswith("20250312060000007_")
    assert list(lineage[1].values()) == [
        "20250312060000007",
        "1",
        "symbol=A",
        first_file,
    ]
    for row in map(with_old_lineage, STORED_BARS[1:]):
        assert lineage[row["record_id"]].items() <= row.items()


def test_completed_commit_is_not_reapplied(spark, table):
    merge(spark, table)
    files_before = read_ids_by_file(table)
    merge(spark, table)
    merge(spark, table, [], "empty")
    assert read_ids_by_file(table) == files_before


@pytest.mark.parametrize("next_commit", ["first", "second"])
@pytest.mark.parametrize("n_moves", [1, 2])
def test_recovers_from_interrupted_publish_without_data_loss(
    spark, table, next_commit, n_moves
):
    successful_moves = iter([Files.move_contents] * n_moves)

    def move_or_raise(*args):
        next(successful_moves, Mock(side_effect=ConnectionError))(*args)

    with patch.object(Files, "move_contents", move_or_raise), pytest.raises(
        ConnectionError
    ):
        merge(spark, table, then=Mock())

    callback_commits = []
    restarted_table = ServedTable(
        spark, Address(f"{table.name}_again", table.address.folder)
    )
    merge(
        spark,
        restarted_table,
        CHANGES[:1],
        next_commit,
        lambda _, commit: callback_commits.append(commit),
    )
    assert_rows_equal(read_close_prices(spark, restarted_table), EXPECTED_CLOSES)
    assert callback_commits == list(dict.fromkeys(["first", next_commit]))


def test_recovers_missing_partition_after_interrupted_compaction(spark, table):
    merge(spark, table)
    with patch.object(table, "mark_done", side_effect=OSError), pytest.raises(OSError):
        table.compact()
    shutil.rmtree(Path(table.address.folder, "symbol=A"))
    restarted_table = ServedTable(
        spark, Address(f"{table.name}_again", table.address.folder)
    )
    merge(spark, restarted_table, CHANGES[:1], "second")
    assert_rows_equal(read_close_prices(spark, restarted_table), EXPECTED_CLOSES)


def test_partially_staged_rows_are_not_published(spark, table):
    partial_df = table.read().limit(1)
    partial_df.write.parquet(
        f"{table.address.folder}/_pending/first_0/added", partitionBy="symbol"
    )
    partial_df.write.parquet(f"{table.address.folder}/_staging/compaction_0")
    Path(table.address.folder, "_staging/compaction_0/_SUCCESS").unlink()
    merge(spark, table)
    assert_rows_equal(read_close_prices(spark, table), EXPECTED_CLOSES)


def test_rejects_table_name_registered_at_another_location(spark, table, workspace):
    with pytest.raises(ValueError, match="another folder"):
        ServedTable(spark, Address(table.name, workspace.path("elsewhere")))


def test_rejects_table_if_overwrite_would_drop_all_partitions(spark, workspace):
    address = workspace.address("foreign")
    df = spark.range(2).selectExpr("id", "id AS part")
    df.write.saveAsTable(address.name, partitionBy="part", path=address.folder)
    with pytest.raises(ValueError, match="all of its partitions"):
        tables.PartitionedTable(spark, address, "id BIGINT, part BIGINT", ["part"])


def test_different_jobs_with_same_commit_time_are_both_applied(spark, table, workspace):
    messages_df = frame(spark, "change_messages", [message(0, CHANGES[0])])
    report_path = workspace.path("report")
    serving.merge_messages(
        messages_df,
        table,
        Policy.NEWEST,
        workspace.path("bad"),
        report_path,
        COMMIT_TIME,
    )
    serving.resync(
        frame(spark, "landing_bars", CHANGES[1:]), table, report_path, COMMIT_TIME
    )
    assert_rows_equal(read_close_prices(spark, table), EXPECTED_CLOSES)


def test_new_input_with_same_job_and_commit_time_is_not_a_retry(
    spark, table, workspace
):
    for rows in (CHANGES[:1], CHANGES[1:]):
        serving.resync(
            frame(spark, "landing_bars", rows),
            table,
            workspace.path("report"),
            COMMIT_TIME,
        )
    assert_rows_equal(read_close_prices(spark, table), EXPECTED_CLOSES)


def test_symbols_invalid_in_partition_paths_round_trip(spark, workspace):
    symbols = ["x" * 300, "." * 83, "/" * 83, "a\0b", None]
    symbols += ["__HIVE_DEFAULT_PARTITION__", "__OTHER__"]
    table = ServedTable(spark, workspace.address("served"))
    serving.bootstrap(
        frame(spark, "landing_bars", [make_bar(1, symbol=s) for s in symbols]),
        table,
        COMMIT_TIME,
    )
    messages = [
        message(n, make_bar(1, symbol=symbol, close=n))
        for n, symbol in enumerate(symbols)
    ]
    output_paths = workspace.path("bad"), workspace.path("report")
    merged_df = serving.merge_messages(
        frame(spark, "change_messages", messages),
        table,
        Policy.INCOMING,
        *output_paths,
        COMMIT_TIME,
    )
    expected = [(symbol, n, "replaced") for n, symbol in enumerate(symbols)]
    assert_rows_equal(merged_df.select("symbol", "close", "outcome"), expected)
    table.compact()
    by_month_df = serving.repartition_by_month(
        table.read(), workspace.address("by_month")
    )
    assert_rows_equal(
        by_month_df.select("symbol", "close"), [row[:2] for row in expected]
    )


def test_bootstrap_does_not_overwrite_merged_changes(spark, table):
    merge(spark, table)
    with pytest.raises(ValueError, match="re-sync"):
        serving.bootstrap(frame(spark, "landing_bars", STORED_BARS), table, COMMIT_TIME)


def test_preserves_edge_case_symbols_after_second_bootstrap_and_reregistration(
    spark, workspace
):
    symbols = [*SYMBOLS, " ", "..", "_hidden", "a:b", "*[x]{y}", "a\nb", None]
    landing_df = frame(
        spark, "landing_bars", [make_bar(n, symbol=s) for n, s in enumerate(symbols)]
    )
    address = Address(workspace.prefix, os.path.relpath(workspace.path("served bars")))
    for _ in range(2):
        serving.bootstrap(landing_df, ServedTable(spark, address), COMMIT_TIME)
    recovered_table = ServedTable(
        spark, Address(f"{address.name}_again", address.folder)
    )
    assert_rows_equal(
        spark.table(recovered_table.name).select("record_id", "symbol"),
        enumerate(symbols),
    )
    assert spark.sql(f"SHOW PARTITIONS {recovered_table.address.name}").count() == len(
        symbols
    )


def test_bootstrap_normalizes_bars_and_adds_lineage(spark, data_dir):
    served_df = bootstrap_served_table(spark, data_dir)
    assert served_df.columns == [*BAR_COLUMNS, *LINEAGE_COLUMNS]
    assert_matches_sql(
        served_df.drop("commit_seqno", "file_name"),
        data_dir,
        f"""SELECT {NORMALIZED_BAR_SELECT_LIST}, '20250312060000000' AS commit_time,
            record_id::VARCHAR AS record_key, concat('symbol=', symbol) AS partition_path
        FROM landing_bars""",
    )
    rows = served_df.collect()
    assert len({row.commit_seqno for row in rows}) == len(rows)
    assert all(
        row.commit_seqno.startswith(row.commit_time) and row.file_name for row in rows
    )


def test_file_name_column_matches_data_file(spark, workspace):
    table = ServedTable(spark, workspace.address("served"))
    serving.bootstrap(frame(spark, "landing_bars", STORED_BARS), table, COMMIT_TIME)
    expected = [
        (record_id, path)
        for path, ids in read_ids_by_file(table).items()
        for record_id in ids
    ]
    assert_rows_equal(
        spark.table(table.name).select("record_id", "file_name"), expected
    )


def test_refresh_overwrites_extract_and_is_logged(spark, workspace):
    table_name = workspace.managed_name(spark, "extract")
    log_path = workspace.path("log")
    for day, rows in [(1, STORED_BARS), (2, CHANGES), (2, CHANGES)]:
        served_df = frame(spark, "served_bars", rows)
        extract_df = serving.refresh_extract(
            served_df, table_name, log_path, datetime(2025, 3, day)
        )
        assert_rows_equal(extract_df, served_df.collect())
    assert_rows_equal(
        spark.read.parquet(log_path).select("refreshed_at", "n_rows"),
        [
            (datetime(2025, 3, 1), len(STORED_BARS)),
            (datetime(2025, 3, 2), len(CHANGES)),
        ],
    )


def test_failed_refresh_preserves_previous_extract(spark, workspace):
    table_name = workspace.managed_name(spark, "extract")
    log_path = workspace.path("log")
    served_df = frame(spark, "served_bars", STORED_BARS)
    serving.refresh_extract(served_df, table_name, log_path, COMMIT_TIME)
    with pytest.raises(Exception, match="lost"):
        serving.refresh_extract(
            spark.range(1).filter(F.raise_error("lost").isNull()),
            table_name,
            log_path,
            COMMIT_TIME,
        )
    assert_rows_equal(read_snapshot(spark, table_name), served_df.collect())


def test_reconcile_reports_keys_to_repair(spark, workspace):
    landing_df = frame(spark, "landing_bars", [make_bar(3, close=12.00001), *CHANGES])
    report_path = workspace.path("report")
    counts_df = serving.reconcile(
        landing_df, frame(spark, "served_bars", STORED_BARS), report_path, COMMIT_TIME
    )
    assert_rows_equal(counts_df, [("A", 1, 2, 0, 1), ("B", 0, 0, 1, 2)])
    assert_rows_equal(
        spark.read.parquet(report_path).select("record_id", "agreement"),
        [(1, "different"), (2, "different"), (17, "only_landing")],
    )

"""End-to-end CLI tests, from CSV ingestion to candles."""

import json

import pytest

from tests.comparing import assert_rows_equal
from tests.tables import make_bar, message, minute, payload, write_rows
from wickwork.cli import main
from wickwork.schemas import FEED_FIELDS


@pytest.fixture
def run(spark, tmp_path, workspace):
    """Return a CLI runner that expands ``@`` to the temp directory and TABLE to a unique name."""
    download = tmp_path / "csv" / "symbol=A" / "march.csv"
    download.parent.mkdir(parents=True)
    download.write_text(
        f"time,open,high,low,close,volume\n{minute(0)},10,13,9,12,100\nshort\n"
    )

    def run_command(command):
        argv = (
            command.replace("@", f"{tmp_path}/")
            .replace("TABLE", workspace.prefix)
            .split()
        )
        return main(argv, spark)

    return run_command


def bodies(spark, folder):
    return spark.read.parquet(str(folder)).select("time", "body")


def test_pipeline_runs_stage_by_stage(spark, tmp_path, workspace, run):
    response = json.dumps(
        {name: str(make_bar(0, symbol="B", close=9)[name]) for name in FEED_FIELDS}
    )
    feed_records = [{"feed_id": 1, "received_at": minute(1), "body": response}]
    write_rows(tmp_path / "replies", "feed_records", feed_records)
    write_rows(tmp_path / "old", "landing_bars", [make_bar(1)])
    write_rows(tmp_path / "new", "landing_bars", [make_bar(1, close=15.0)])
    (tmp_path / "sample").write_text(
        json.dumps({"payload": payload(make_bar(1, volume=1.0))}, indent=1)
    )
    suite = {
        "suite_name": "times",
        "rules": [{"rule_type": "unique", "column_name": "time"}],
    }
    (tmp_path / "suite").write_text(json.dumps(suite))

    for command in [
        "load-history --history @csv --landing @landing --quarantine @lines --at 2025-03-01",
        "bootstrap --landing @landing --table TABLE --folder @served --at 2025-03-04",
        "ingest-feed --replies @replies --landing @landing --quarantine @bodies --load-id feed",
        "resync --landing @landing --table TABLE --folder @served --report @merged --at 2025-03-04",
        "publish-changes --old @old --new @new --topic @topic --report @report --at 2025-03-05",
        """stream --topic @topic --table TABLE --folder @served --checkpoint @checkpoint --drain
            --quarantine @messages --sample @sample --start earliest
            --candles TABLE_candles --candles-folder @candles""",
        "live-candles --candles TABLE_candles --candles-folder @candles --symbols B --out @live",
        "compact --table TABLE --folder @served --candles TABLE_candles --candles-folder @candles",
        "check --table TABLE --log @log --at 2025-03-06",
        "reconcile --landing @landing --table TABLE --report @repairs --at 2025-03-06",
        "table-candles --table TABLE --symbols A --out @one",
        "table-candles --table TABLE_again --folder @served --symbols A --except --out @others",
        "topic-candles --topic @topic --symbols A B --out @direct",
        "refresh-extract --table TABLE --extract TABLE_extract --log @refreshes --at 2025-03-06",
    ]:
        assert run(command) == 0
    assert run("check --table TABLE --log @log --at 2025-03-06 --suite @suite") == 1

    assert_rows_equal(bodies(spark, tmp_path / "one"), [(minute(0), 5)])
    assert_rows_equal(bodies(spark, tmp_path / "others"), [(minute(0), -1)])
    assert_rows_equal(bodies(spark, tmp_path / "live"), [(minute(0), -1)])
    assert_rows_equal(bodies(spark, tmp_path / "direct"), [(minute(0), 5)])
    assert_rows_equal(
        bodies(spark, tmp_path / "candles"), [(minute(0), 5), (minute(0), -1)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "repairs")).select("record_id"), [(1,)]
    )
    assert spark.table(f"{workspace.prefix}_extract").count() == 2


def test_feed_and_cdc_envelopes_stream_into_same_table(spark, tmp_path, workspace, run):
    response = json.dumps({name: str(make_bar(0)[name]) for name in FEED_FIELDS})
    feed_records = [{"feed_id": 1, "received_at": minute(1), "body": response}]
    write_rows(tmp_path / "replies" / "0", "feed_records", feed_records)
    changes = [
        {"op": "c", "after": payload(make_bar(2))},
        {"op": "d", "before": payload(make_bar(1))},
    ]
    envelopes = [
        message(n, json.dumps({"payload": change}).encode())
        for n, change in enumerate(changes)
    ]
    write_rows(tmp_path / "nested" / "0", "change_envelopes", envelopes)
    common_args = "--table TABLE --folder @served --quarantine @bad --drain"
    run(
        f"stream-chain --replies @replies --landing @land --topic @topic --checkpoint @a {common_args}"
    )
    run(
        f"stream-nested --topic @nested --report @gone --start earliest --checkpoint @b {common_args}"
    )
    assert_rows_equal(spark.table(workspace.prefix).select("record_id"), [(1,), (2,)])
    assert_rows_equal(
        spark.table(f"{workspace.prefix}_deletes").select("record_id"), [(1,)]
    )


def test_run_chain_is_idempotent(spark, tmp_path, run):
    command = "run-chain --history @csv --workspace @all --prefix TABLE --at 2025-03-04"
    for out in ("first", "second"):
        run(f"{command} --out @{out}")
        assert_rows_equal(bodies(spark, tmp_path / out), [(minute(0), 2)])


def test_check_fails_on_missing_table_folder(run):
    with pytest.raises(SystemExit, match="no table"):
        run("check --table TABLE --folder @typo --log @log --at 2025-03-06")


def test_query_command_prints_result(run, odd_dir, capsys):
    assert run(f"query --name symbol_filter_members --data {odd_dir}") == 0
    assert "RISING" in capsys.readouterr().out

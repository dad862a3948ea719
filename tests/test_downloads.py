"""Tests for loading whole CSV files with header-based column mapping. Corrupt files are synthetic."""

import csv
import io
import math
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.comparing import assert_rows_equal
from tests.odd_data import EDGE_CASE_LINES
from tests.tables import frame, minute, write_tables
from wickwork.jobs.loading import load_downloads
from wickwork.plans.ingestion import load_csv_downloads
from wickwork.schemas import HISTORY_FIELDS, OHLCV_COLUMNS
from wickwork.sources.history_files import read_history
from wickwork.sources.landing import LandingTable

HEADER = ",".join(HISTORY_FIELDS)
LINE = f"{minute(0)},1,2,3,4,5"
VALID_FILES = [
    f'\ufeff\r\ntime,"close", high ,low,open,volume\r\n\r\n{LINE}\r\n \r\n{LINE}',
    f'{HEADER},note,open\n{LINE},"a,""b""\r\n\nc",9\n{LINE},,"8"\r\n{LINE}\n',
    "\n".join(
        [
            HEADER,
            *(line for line in EDGE_CASE_LINES if line.count('"') % 2 == 0),
            *[LINE] * 9000,
        ]
    ),
    HEADER,
]
REJECTED_FILES = {
    None: "no_content",
    b"": "bad_header",
    f"{HEADER.title()}\n{LINE}".encode(): "bad_header",
    f"{HEADER}\n{LINE}\n".encode() + b"\xff": "bad_encoding",
    f'{HEADER}\n{LINE}\n"open'.encode(): "bad_quoting",
    f'{HEADER}\n{LINE}\na"b"'.encode(): "bad_quoting",
    b'{"error": "busy"}': "bad_quoting",
}


def reference_csv_rows(file_id, symbol, content):
    try:
        text = (content or b"").decode("utf-8-sig")
        header, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        )
    except (ValueError, csv.Error):
        return
    for row_no, record in enumerate(records, start=1):
        try:
            fields = {
                a.strip(" "): b.strip(" ") for a, b in zip(header, record, strict=True)
            }
            time = datetime.fromisoformat(fields["time"])
            numbers = [
                float(re.sub(r"[^\d.eE+-]", "?", fields[name]))
                for name in OHLCV_COLUMNS
            ]
        except (KeyError, ValueError):
            continue
        if (
            str(time) == fields["time"]
            and all(map(math.isfinite, numbers))
            and len(symbol) <= 40
        ):
            yield file_id, row_no, symbol, time, *numbers


def assert_matches_csv_reader(spark, data_dir, workspace):
    files = pq.read_table(f"{data_dir}/history_downloads.parquet").to_pylist()
    expected = [row for file in files for row in reference_csv_rows(**file)]
    assert_rows_equal(load_csv_downloads(spark, data_dir), expected)
    contents = {
        row["file_id"]: row["content"] for row in files if row["content"] is not None
    }
    archive = Path(workspace.path("downloads")).iterdir()
    assert {int(path.stem): path.read_bytes() for path in archive} == contents


def test_sample_files_match_csv_reader(spark, sample_dir, query_workspace):
    assert_matches_csv_reader(spark, sample_dir, query_workspace)


def test_edge_case_files_match_csv_reader(spark, tmp_path, query_workspace):
    contents = [*(text.encode() for text in VALID_FILES), *list(REJECTED_FILES)[:5]]
    files = [
        {"file_id": n, "symbol": " a", "content": content}
        for n, content in enumerate(contents)
    ]
    files.append({"file_id": -1, "symbol": "W" * 41, "content": contents[0]})
    data_dir = write_tables(tmp_path / "data", {"history_downloads": files})
    assert_matches_csv_reader(spark, data_dir, query_workspace)


def test_rejected_files_are_quarantined_whole(spark, workspace):
    files = [
        {"file_id": n, "symbol": "A", "content": content}
        for n, content in enumerate(REJECTED_FILES)
    ]
    landing = LandingTable(spark, workspace.path("landing"))
    quarantine = workspace.path("bad")
    downloads = frame(spark, "history_downloads", files)
    assert load_downloads(downloads, landing, quarantine, minute(9)).isEmpty()
    quarantined_df = spark.read.parquet(quarantine).select("file_id", "reason")
    assert_rows_equal(quarantined_df, enumerate(REJECTED_FILES.values()))


def test_different_files_with_same_load_time_are_not_treated_as_retry(
    spark, tmp_path, workspace
):
    landing = LandingTable(spark, workspace.path("landing"))
    quarantine = workspace.path("bad")
    for name in ("007", "A%2FB"):
        (tmp_path / "csv" / f"symbol={name}").mkdir(parents=True)
        (tmp_path / "csv" / f"symbol={name}" / "march.csv").write_text(
            f"{HEADER}\n{LINE}\n{name}"
        )
    for folder, symbol in [("csv", None), ("csv/symbol=007", "C"), ("csv", None)]:
        files = read_history(spark, str(tmp_path / folder), symbol)
        load_downloads(files, landing, quarantine, minute(9))
    assert_rows_equal(
        landing.read().select("record_id", "symbol"), [(1, "007"), (2, "A/B"), (3, "C")]
    )
    quarantined_df = spark.read.parquet(quarantine).select("symbol", "record")
    assert_rows_equal(quarantined_df, [("007", "007"), ("A/B", "A%2FB"), ("C", "007")])

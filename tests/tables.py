"""Builders for small synthetic test rows and tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.schemas import LINEAGE_COLUMNS, PRICE_COLUMNS

EPOCH = datetime(1970, 1, 1)
MARKET_OPEN = datetime(2025, 3, 3, 9, 30)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()


def _bar_fields(volume_type: pa.DataType) -> dict[str, pa.DataType]:
    prices = dict.fromkeys(PRICE_COLUMNS, pa.float64())
    return {"record_id": _LONG, "time": _TIME, **prices, "volume": volume_type} | {
        "symbol": _TEXT,
        "event_time": _TIME,
    }


_TOPIC_FIELDS = {"topic_offset": _LONG, "topic_partition": _LONG, "broker_time": _TIME}
_RULE_FIELDS = dict.fromkeys(
    ["rule_type", "column_name", "type_name"], _TEXT
) | dict.fromkeys(["min_value", "max_value"], _LONG)
SCHEMAS = {
    "history_lines": {
        "file_id": _LONG,
        "line_no": _LONG,
        "symbol": _TEXT,
        "line": _TEXT,
    },
    "history_downloads": {"file_id": _LONG, "symbol": _TEXT, "content": pa.binary()},
    "feed_records": {"feed_id": _LONG, "received_at": _TIME, "body": _TEXT},
    "landing_bars": _bar_fields(pa.float64()),
    "landing_bars_prior": _bar_fields(pa.float64()),
    "change_messages": _TOPIC_FIELDS | {"value": pa.binary()},
    "change_envelopes": _TOPIC_FIELDS | {"value": pa.binary()},
    "served_bars": _bar_fields(_LONG) | dict.fromkeys(LINEAGE_COLUMNS, _TEXT),
    "bar_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        "symbol": _TEXT,
        "bar_position": _LONG,
    },
    "message_samples": {"sample_name": _TEXT, "body": _TEXT},
    "quality_suites": {"suite_name": _TEXT, "rules": pa.list_(pa.struct(_RULE_FIELDS))},
}


def minute(n: float) -> datetime:
    """Return the timestamp ``n`` minutes after market open."""
    return MARKET_OPEN + timedelta(minutes=n)


def make_bar(record_id: int, **overrides: object) -> dict:
    """Build a valid bar for symbol A at market open, then apply any field overrides."""
    defaults = {
        "time": MARKET_OPEN,
        "open": 10.0,
        "high": 13.0,
        "low": 9.0,
        "close": 12.0,
        "volume": 100,
    }
    return {
        "record_id": record_id,
        **defaults,
        "symbol": "A",
        "event_time": minute(1),
        **overrides,
    }


def with_old_lineage(row: Mapping, commit_time: str = "20250101000000000") -> dict:
    symbol = row["symbol"] or ""
    return {
        **row,
        "commit_time": commit_time,
        "commit_seqno": f"{commit_time}_{symbol}_{row['record_id']}",
        "record_key": str(row["record_id"]),
        "partition_path": f"symbol={symbol}",
        "file_name": f"{symbol}-{row['record_id'] % 2}.parquet",
    }


def payload(row: Mapping) -> dict:
    """Convert a bar to a message payload, with timestamps as epoch milliseconds."""
    return {
        name: (
            (value - EPOCH) // timedelta(milliseconds=1)
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
    }


def message(offset: int, content: Mapping | bytes | None, **overrides: object) -> dict:
    """Build a topic row from raw bytes or from a bar serialized as a flat JSON message."""
    if isinstance(content, Mapping):
        content = json.dumps({"payload": payload(content)}).encode()
    defaults = {"topic_partition": 0, "broker_time": minute(2 + offset)}
    return {"topic_offset": offset, **defaults, "value": content, **overrides}


def make_history_rows(file_id: int, symbol: str, lines: Iterable[str]) -> list[dict]:
    """Build the ``history_lines`` rows for one CSV download, including the header."""
    numbered = enumerate(["time,open,high,low,close,volume", *lines])
    return [
        {"file_id": file_id, "line_no": n, "symbol": symbol, "line": x}
        for n, x in numbered
    ]


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing values are null."""
    schema = from_arrow_schema(pa.schema(SCHEMAS[table]), prefer_timestamp_ntz=True)
    return spark.createDataFrame(_to_arrow_table(table, rows), schema)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))

"""Helpers for comparing query results against SQL or Python reference implementations."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as the SQL query's output."""
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE {sql}")
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert_rows_equal(result, fetch_sql_rows(data_dir, sql))


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-10 tolerance."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]

"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from tests.comparing import fetch_sql_rows
from wickwork.operators import profiling
from wickwork.plans import quality
from wickwork.schemas import BAR_COLUMNS, LINEAGE_COLUMNS


def test_column_profile(spark, data_dir):
    profile = quality.profile_columns(spark, data_dir).collect()
    assert [row.column_name for row in profile] == [*BAR_COLUMNS, *LINEAGE_COLUMNS]
    for name, n_rows, n_nulls, estimate in profile:
        counts_sql = (
            f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM served_bars"
        )
        [(total, non_null, distinct)] = fetch_sql_rows(data_dir, counts_sql)
        assert (n_rows, n_nulls) == (total, total - non_null)
        assert estimate == pytest.approx(distinct, rel=0.05, abs=2)


def test_profiles_high_cardinality_empty_string_and_null_columns(spark):
    df = spark.range(500_000).selectExpr(
        "id / 7 AS many", "'' AS blank", "int(NULL) AS none"
    )
    many, blank, none = (
        row.approx_distinct for row in profiling.profile_columns(df).collect()
    )
    assert (many, blank, none) == (pytest.approx(500_000, rel=0.05), 1, 0)


def test_approx_latency_percentiles(spark, data_dir):
    latencies_sql = """
        SELECT symbol, list(seconds ORDER BY seconds)
        FROM (SELECT *, floor((epoch_us(event_time) - epoch_us(time)) / 1e6) AS seconds
              FROM served_bars)
        WHERE seconds IS NOT NULL GROUP BY symbol"""
    exact = dict(fetch_sql_rows(data_dir, latencies_sql))
    estimated = quality.approx_latency_percentiles(spark, data_dir).collect()
    assert {row.symbol for row in estimated} == exact.keys()
    for symbol, n_rows, *estimates, max_latency in estimated:
        sorted_latencies = exact[symbol]
        assert (n_rows, max_latency) == (len(sorted_latencies), sorted_latencies[-1])
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.002) * n_rows))
            assert (
                estimate
                in sorted_latencies[
                    min_rank - 1 : math.ceil((quantile + 0.002) * n_rows)
                ]
            )


def test_approx_distinct_bars(spark, data_dir):
    periods_sql = """
        SELECT grain, coalesce(period, min(event_time))::DATE,
            count(*), count(DISTINCT (symbol, time))
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([event_time::DATE, date_trunc('week', event_time), NULL]) AS period
            FROM served_bars
            WHERE symbol IS NOT NULL AND time IS NOT NULL AND event_time IS NOT NULL)
        GROUP BY grain, period ORDER BY ALL"""
    estimated = sorted(quality.approx_distinct_bars(spark, data_dir).collect())
    assert estimated == [
        (*exact, pytest.approx(n_bars, rel=0.03, abs=2))
        for *exact, n_bars in fetch_sql_rows(data_dir, periods_sql)
    ]

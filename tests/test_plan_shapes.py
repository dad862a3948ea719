"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.odd_data import generate_edge_case_tables
from tests.sessions import session_settings
from tests.tables import (
    make_bar,
    frame,
    minute,
    with_old_lineage,
    write_rows,
    write_tables,
)
from wickwork.operators.members import exclude_symbols, include_symbols
from wickwork.operators.rows import repartition_if_small
from wickwork.plans import analytics, changes, dashboard, ingestion, learning, quality
from wickwork.session import prepare_join_side
from wickwork.sources.served import ServedTable

SERIES_QUERIES = [
    analytics.daily_price_changes,
    analytics.exponential_averages,
    analytics.intraday_volume_profile,
    analytics.market_breadth,
    analytics.max_drawdown,
    analytics.moving_average_bands,
    analytics.relative_strength_index,
    analytics.resample_bars,
    analytics.smoothed_candles,
    learning.fit_market_beta,
    quality.frozen_price_runs,
]


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("query", [*SERIES_QUERIES, quality.run_declared_suites])
def test_query_scans_served_table_once_and_stays_in_jvm(spark, odd_dir, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize("query", SERIES_QUERIES)
def test_only_aggregates_are_shuffled_by_symbol_alone(spark, odd_dir, query):
    plan_nodes = [
        line
        for line in executed_plan(query(spark, odd_dir)).splitlines()
        if "+- " in line
    ]
    plan_nodes = [
        line for line in plan_nodes if not re.search(r"\) (Project|Filter) ", line)
    ]
    for node, child in zip(plan_nodes, plan_nodes[1:], strict=False):
        if re.search(
            r"- Exchange (SinglePartition|hashpartitioning\(symbol#\d+, \d+\))", node
        ):
            assert "Aggregate" in child


def test_each_message_is_parsed_once(spark, odd_dir):
    plan = executed_plan(changes.messages_to_candles(spark, odd_dir))
    # The second from_json call runs only on invalid messages, to check their syntax.
    assert re.findall(r"from_json\(StructField\((\w+)", plan) == ["values", "faulty"]


def test_sheet_pushes_down_symbol_filter_and_prunes_columns(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            dashboard.candles_one_symbol(spark, odd_dir, symbols=["007"])
        )
    assert "EqualTo(symbol,007)" in plan
    assert "commit_time" not in plan and "volume" not in plan


@pytest.mark.parametrize("choose", [include_symbols, exclude_symbols])
def test_symbol_filters_prune_served_table_partitions(spark, workspace, choose):
    table = ServedTable(spark, workspace.address("served"))
    table.load(
        frame(
            spark,
            "served_bars",
            [with_old_lineage(make_bar(1, symbol=s)) for s in "AB"],
        )
    )
    plan = executed_plan(choose(spark.table(table.name), ["A"]))
    assert re.search(r"PartitionFilters: \[[^\]]*symbol#\d+ = A", plan)


@pytest.mark.parametrize(
    ("bound", "strategy"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_row_limit(
    spark, monkeypatch, bound, strategy
):
    monkeypatch.setattr("wickwork.session.MAX_BROADCAST_ROWS", bound)
    assert strategy in executed_plan(
        spark.range(100).join(prepare_join_side(spark.range(10)), "id")
    )


@pytest.mark.parametrize(
    "query", [analytics.price_as_of_request, ingestion.lookup_bars_by_position]
)
def test_hot_key_requests_use_skew_join_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch, query
):
    tables = generate_edge_case_tables()
    hot_key = {"requested_at": minute(0), "symbol": "007", "bar_position": 0}
    write_tables(tmp_path, tables)
    (tmp_path / "bar_requests.parquet").unlink()
    for part in range(8):
        requests = [{"request_id": n, **hot_key} for n in range(part, 40_000, 8)]
        write_rows(
            tmp_path / "bar_requests.parquet" / f"{part}.parquet",
            "bar_requests",
            requests,
        )
    monkeypatch.setattr("wickwork.session.MAX_BROADCAST_ROWS", 0)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, skew_join_conf):
        assert "SortMergeJoin(skew=true)" in executed_plan(query(spark, str(tmp_path)))


def test_only_small_inputs_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )

"""Tests that each query with a reference SQL statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql, fetch_sql_rows
from wickwork.plans.index import discover_queries

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def compare(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected cases to a thread pool up front, as a small query leaves cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, spark, request.getfixturevalue(case["folder"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_reference_sql_returns_rows_for_edge_case_data(odd_dir):
    assert [
        name for name, sql in STATEMENTS.items() if not fetch_sql_rows(odd_dir, sql)
    ] == []

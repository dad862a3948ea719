"""Tests that each quality check can pass and fail, and that each run is logged exactly once."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.tables import make_bar, frame
from wickwork.jobs.validation import ValidationLog, run_checkpoint
from wickwork.operators import quality
from wickwork.operators.quality import DEFAULT_SUITE, Suite, run_suite

STRICT_SUITE = Suite(
    "strict",
    (
        *DEFAULT_SUITE.rules,
        quality.check_not_empty(),
        quality.check_unique("record_id"),
    ),
)


@pytest.fixture
def served(spark):
    return frame(spark, "served_bars", [make_bar(1), make_bar(2)])


@pytest.mark.parametrize(
    ("spoil", "failing_rules"),
    [
        (lambda df: df, []),
        (lambda df: df.withColumn("time", F.col("time").cast("timestamp")), []),
        (lambda df: df.withColumn("record_id", F.nullif("record_id", F.lit(1))), [2]),
        (lambda df: df.withColumnRenamed("volume", "Volume"), [3]),
        (lambda df: df.withColumn("time", F.nullif("time", "time")), [4]),
        (lambda df: df.withColumn("time", F.lit(1)), [5]),
        (lambda df: df.limit(0), [6]),
        (lambda df: df.withColumn("record_id", F.lit(1)), [7]),
        (lambda df: df.select(), [1, 2, 3, 4, 5, 7]),
    ],
)
def test_invalid_data_fails_only_expected_rules(served, spoil, failing_rules):
    results = run_suite(spoil(served), STRICT_SUITE).orderBy("rule_no").collect()
    assert [row.rule_no for row in results if not row.success] == failing_rules
    assert {row.suite_success for row in results} == {not failing_rules}


def test_column_names_are_treated_literally(spark):
    df = spark.createDataFrame([(None,), (1,)], "x INT").toDF("a.`b`")
    results_df = run_suite(df, Suite("s", (quality.check_not_null("a.`b`"),)))
    assert_rows_equal(results_df.select("observed", "success"), [(1, False)])


def test_uniqueness_check_supports_composite_keys(spark):
    rows = [
        ("A", 1),
        ("a", 1),
        ("A", None),
        ("A", None),
        ("A", None),
        (None, None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "symbol STRING, record_id INT")
    rule_config = {"rule_type": "unique", "column_names": ["symbol", "record_id"]}
    results_df = run_suite(
        df, Suite.from_dict({"suite_name": "s", "rules": [rule_config]})
    )
    assert_rows_equal(
        results_df.select("column_name", "observed"), [("symbol,record_id", 2)]
    )
    summary_df, duplicates_df = quality.check_keys(
        df, [["symbol", "record_id"], ["record_id"]]
    )
    expected_summary = [
        ("symbol,record_id", 5, 2, 1, 3, False),
        ("record_id", 2, 1, 1, 2, False),
    ]
    assert_rows_equal(summary_df, expected_summary)
    assert_rows_equal(
        duplicates_df, [("symbol,record_id", "A", None, 3), ("record_id", None, 1, 2)]
    )


def test_cumulative_run_rejects_uniqueness_rules(served):
    with pytest.raises(ValueError, match="Uniqueness"):
        quality.run_suite_cumulatively(served, STRICT_SUITE, F.col("commit_time"))


def test_passed_and_failed_runs_are_logged_exactly_once(spark, served, workspace):
    log = ValidationLog(spark, workspace.address("validation"))
    invalid_df = served.withColumn("time", F.nullif("time", "time"))
    for day, df in [(1, served), (2, invalid_df), (2, invalid_df), (3, invalid_df)]:
        df.createOrReplaceTempView(workspace.prefix)
        run_checkpoint(
            spark, workspace.prefix, DEFAULT_SUITE, datetime(2025, 3, day), log
        )
    assert log.results.read().count() == 3 * len(DEFAULT_SUITE.rules)
    assert_rows_equal(
        log.runs.read().select("n_failed", "n_unexpected"), [(0, 0), (1, 2), (1, 2)]
    )
    assert_rows_equal(
        log.history().select("run_name", "success", "newly_failing"),
        [
            ("20250301-000000-bars", True, False),
            ("20250302-000000-bars", False, True),
            ("20250303-000000-bars", False, False),
        ],
    )

"""Data quality validation, anomaly detection and profiling queries for the served table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.validation import (
    ValidationLog,
    backfill_daily_validation_runs,
    run_checkpoint,
)
from wickwork.operators import anomalies, profiling
from wickwork.operators.lineage import format_commit_time
from wickwork.operators.quality import (
    RESULT_COLUMNS,
    DEFAULT_SUITE,
    Suite,
    check_keys,
    draft_suite,
    run_suites_from_rows,
    run_suite,
)
from wickwork.operators.series import clean_bars
from wickwork.plans.settings import CANDIDATE_KEYS, RUN_TIME
from wickwork.schemas import BAR_COLUMNS, RECORD_KEY
from wickwork.sources.dataset import Workspace, register_input_table, read_table
from wickwork.sources.files import append_idempotent, read_folder, write_partitioned


def run_quality_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    suite: Suite = DEFAULT_SUITE,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Validate the served table against ``suite`` and return the persisted results."""
    log = ValidationLog(spark, Workspace.new(spark).address("validation"))
    results = run_checkpoint(
        spark, register_input_table(spark, data_dir, "served_bars"), suite, at, log
    )
    return results.select("run_name", *RESULT_COLUMNS).withColumnRenamed(
        "rule_no", "check_no"
    )


def run_declared_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared suites in one scan of the served table and return each rule's result."""
    results = run_suites_from_rows(
        _read_served_bars(spark, data_dir),
        read_table(spark, data_dir, "quality_suites"),
    )
    return results.select("suite_name", *RESULT_COLUMNS)


def check_composite_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[Sequence[str]] = CANDIDATE_KEYS,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Check each composite key for uniqueness and persist the duplicate key values."""
    summary, duplicates = check_keys(_read_served_bars(spark, data_dir), keys)
    append_idempotent(
        duplicates, Workspace.new(spark).path("repeated"), format_commit_time(at)
    )
    return summary


def validation_run_history(
    spark: SparkSession, data_dir: str, *, suite: Suite = DEFAULT_SUITE
) -> DataFrame:
    """Backfill and summarize one validation run per commit day to show when failures began."""
    log = ValidationLog(spark, Workspace.new(spark).address("validation"))
    backfill_daily_validation_runs(_read_served_bars(spark, data_dir), suite, log)
    return log.history().drop("suite_name")


def sample_for_suite_drafting(
    spark: SparkSession, data_dir: str, *, n: int = 1_000
) -> DataFrame:
    """Return a deterministic sample of served rows for drafting a new suite."""
    return profiling.sample_batch(
        _read_served_bars(spark, data_dir).select(*BAR_COLUMNS), RECORD_KEY, n
    )


def draft_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a suite from a sample and evaluate its rules against the full table."""
    draft = draft_suite(sample_for_suite_drafting(spark, data_dir), "draft")
    results = run_suite(_read_served_bars(spark, data_dir), draft)
    return results.select("column_name", "rule_type", "observed", "success")


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served bars with invalid values, with one row per violated rule."""
    return anomalies.find_bar_violations(_read_served_bars(spark, data_dir))


def missing_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday gaps in each symbol's bars."""
    return anomalies.find_minute_gaps(_read_served_bars(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more bars with unchanged prices, which suggest a stale feed."""
    return anomalies.find_stale_price_runs(
        clean_bars(_read_served_bars(spark, data_dir))
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close prices that deviate by more than 10% from the centered rolling median."""
    return anomalies.find_price_spikes(
        clean_bars(_read_served_bars(spark, data_dir), ["record_id", "close"])
    )


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's lag behind the table's latest bar and its out-of-order row count."""
    return anomalies.compute_freshness(_read_served_bars(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each served column."""
    return profiling.profile_columns(_read_served_bars(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-symbol percentiles of the latency from market time to insertion."""
    return profiling.compute_latency_percentiles(_read_served_bars(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct bars inserted per period."""
    sketch_dir = Workspace.new(spark).path("sketches")
    sketches = profiling.build_daily_bar_sketches(_read_served_bars(spark, data_dir))
    write_partitioned(sketches, sketch_dir, ["day"])
    return profiling.estimate_distinct_bars_by_period(
        read_folder(spark, sketch_dir, sketches.schema.toDDL())
    )


def _read_served_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_bars")

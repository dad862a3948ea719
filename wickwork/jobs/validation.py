"""Jobs that run data quality suites and log every run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.quality import (
    Suite,
    mark_new_failures,
    run_name,
    run_suite,
    run_suite_cumulatively,
    summarize_runs,
)
from wickwork.session import cached, run_concurrently
from wickwork.sources.catalog import Address, read_snapshot
from wickwork.sources.tables import PartitionedTable

_RESULT_SCHEMA = (
    "suite_name STRING, rule_no INT, rule_type STRING, column_name STRING, observed BIGINT, "
    "success BOOLEAN, suite_success BOOLEAN, n_rows BIGINT, run_name STRING"
)
_RUN_SCHEMA = (
    "suite_name STRING, n_rows BIGINT, n_failed BIGINT, n_unexpected BIGINT, success BOOLEAN, "
    "run_name STRING"
)


class ValidationLog:
    """Per-check (``<name>_results``) and per-run (``<name>_runs``) tables, partitioned by run."""

    def __init__(self, spark: SparkSession, address: Address) -> None:
        self.results = PartitionedTable(
            spark, address.part("results"), _RESULT_SCHEMA, ["run_name"]
        )
        self.runs = PartitionedTable(
            spark, address.part("runs"), _RUN_SCHEMA, ["run_name"]
        )

    def record_validation(self, results_df: DataFrame) -> None:
        """Write results and run summaries, overwriting the matching ``run_name`` partitions."""
        with cached(results_df):
            run_concurrently(
                results_df.sparkSession,
                lambda: self.results.load(results_df),
                lambda: self.runs.load(summarize_runs(results_df)),
            )

    def history(self) -> DataFrame:
        """Summarize every logged run, flagging those in which a suite started failing."""
        return mark_new_failures(summarize_runs(self.results.read()))


def run_checkpoint(
    spark: SparkSession,
    table_name: str,
    suite: Suite,
    run_time: datetime,
    log: ValidationLog,
) -> DataFrame:
    """Run a suite on a catalog table, then log and return the results, even if checks fail."""
    name = run_name(run_time, suite)
    results_df = run_suite(read_snapshot(spark, table_name), suite)
    log.record_validation(results_df.withColumn("run_name", F.lit(name)))
    return log.results.read().filter(F.col("run_name") == name)


def backfill_daily_validation_runs(
    served_df: DataFrame, suite: Suite, log: ValidationLog
) -> None:
    """Backfill one run per commit day, covering the rows last written on or before that day."""
    commit_day = F.substring("commit_time", 1, len("yyyyMMdd"))
    results_df = run_suite_cumulatively(served_df, suite, commit_day)
    run_name_col = F.concat_ws("-", "period", F.lit("235959"), "suite_name")
    log.record_validation(results_df.withColumn("run_name", run_name_col))

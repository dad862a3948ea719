"""Lineage columns, commit audits and reconciliation for the served table."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.keyed import full_outer_join_by_key
from wickwork.operators.ordering import SliceSpec, running_total, with_window_measures
from wickwork.schemas import BAR_COLUMNS, RECORD_KEY
from wickwork.session import prepare_join_side

RECONCILIATION_STATUSES = ("equal", "different", "only_landing", "only_served")

_COMMIT_HOUR_SLICING = SliceSpec(by=(), slice="commit_hour", order="commit_time")


def format_commit_time(committed_at: datetime) -> str:
    """Format a commit time as ``yyyyMMddHHmmssSSS``, which sorts lexicographically."""
    return f"{committed_at:%Y%m%d%H%M%S}{committed_at.microsecond // 1000:03d}"


def make_run_id(job_name: str, run_at: datetime, *inputs: DataFrame) -> str:
    """Build a job run ID that is shared only by retries with the same time and input rows."""
    return f"{job_name}-{format_commit_time(run_at)}-{fingerprint(*inputs)}"


def fingerprint(*inputs: DataFrame) -> str:
    """Return a short hash of the input rows, independent of their order and partitioning."""
    hashes_df = reduce(
        DataFrame.union, (df.select(F.xxhash64("*").alias("row")) for df in inputs)
    )
    checksums_df = hashes_df.selectExpr(
        "sum(row >> 40)", "sum(row & 16777215)", "bit_xor(row)"
    )
    return checksums_df.select(F.hex(F.xxhash64("*"))).first()[0]


def with_lineage(bars: DataFrame, committed_at: datetime) -> DataFrame:
    """Add the five lineage columns to rows committed at the given time.

    ``commit_seqno`` derives from the row's key, so a retried task produces the same values. Spark
    names a data file only while writing it, so ``file_name`` is left null for the table to fill in.
    """
    commit_time = F.lit(format_commit_time(committed_at))
    record_key = F.col("record_id").cast("string")
    return bars.withColumns(
        {
            "commit_time": commit_time,
            "commit_seqno": F.concat_ws(
                "_", commit_time, F.hex(F.xxhash64("symbol")), record_key
            ),
            "record_key": record_key,
            "partition_path": F.concat_ws("", F.lit("symbol="), "symbol"),
            "file_name": F.lit(None).cast("string"),
        }
    )


def summarize_commits(served_df: DataFrame) -> DataFrame:
    """Summarize each commit's live rows: row, partition and file counts, and bar time range."""
    file_stats_df = served_df.groupBy("commit_time", "partition_path", "file_name").agg(
        F.count("*").alias("n_rows"),
        F.min("time").alias("oldest_bar"),
        F.max("time").alias("newest_bar"),
    )
    commits_df = file_stats_df.groupBy("commit_time").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("partition_path").alias("n_partitions"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("oldest_bar").alias("oldest_bar"),
        F.max("newest_bar").alias("newest_bar"),
    )
    commit_hour_df = commits_df.withColumn(
        "commit_hour", F.substring("commit_time", 1, len("yyyyMMddHH"))
    )
    cumulative_df = with_window_measures(
        commit_hour_df, _COMMIT_HOUR_SLICING, rows_so_far=running_total(F.col("n_rows"))
    )
    return cumulative_df.select(*commits_df.columns, "rows_so_far")


def find_duplicate_ids(served_df: DataFrame) -> DataFrame:
    """Return the rows with a duplicate ``record_id``; ``is_latest`` flags the last one written.

    An ID occurs at most once per symbol, so the number of symbols bounds its window partition.
    """
    duplicate_ids_df = (
        served_df.groupBy("record_id")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    recency = F.struct("commit_time", "event_time", "symbol")
    is_latest = (
        F.row_number().over(Window.partitionBy("record_id").orderBy(recency.desc()))
        == 1
    )
    return served_df.join(prepare_join_side(duplicate_ids_df), "record_id").select(
        "record_id",
        "symbol",
        "time",
        "event_time",
        "n_rows",
        is_latest.alias("is_latest"),
    )


def reconcile_with_source(source_df: DataFrame, served_df: DataFrame) -> DataFrame:
    """Compare normalized bar columns, returning an ``agreement`` status per key in either table."""
    status = (
        F.when(F.isnull("old"), "only_landing")
        .when(F.isnull("new"), "only_served")
        .when(F.equal_null("old", "new"), "equal")
        .otherwise("different")
    )
    return (
        full_outer_join_by_key(served_df.select(*BAR_COLUMNS), source_df, RECORD_KEY)
        .select(F.coalesce("new", "old").alias("row"), status.alias("agreement"))
        .select("row.symbol", "row.record_id", "agreement")
    )

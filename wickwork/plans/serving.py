"""Queries that bootstrap, upsert into, copy and audit the served table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.jobs import serving
from wickwork.operators import lineage
from wickwork.operators.keyed import Policy
from wickwork.operators.series import deduplicate_bars
from wickwork.plans.settings import RUN_TIME
from wickwork.schemas import BAR_COLUMNS
from wickwork.sources.dataset import Workspace, read_raw_table, read_table
from wickwork.sources.served import ServedTable


def copy_served_table(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> ServedTable:
    """Create a served table in the workspace, seeded with the served bars in ``data_dir``."""
    table = ServedTable(spark, workspace.address("served"))
    table.load(read_table(spark, data_dir, "served_bars"))
    return table


def bootstrap_served_table(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Create a served table from the landing snapshot and read it back with SQL."""
    table = ServedTable(spark, Workspace.new(spark).address("served"))
    serving.bootstrap(read_table(spark, data_dir, "landing_bars"), table, at)
    return spark.sql(f"SELECT * FROM {table.name}")


def upsert_incoming_wins(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the topic in one batch into a copy of the served table; incoming rows always win."""
    workspace = Workspace.new(spark)
    return serving.merge_messages(
        read_raw_table(spark, data_dir, "change_messages"),
        copy_served_table(spark, data_dir, workspace),
        Policy.INCOMING,
        workspace.path("quarantine"),
        workspace.path("outcomes"),
        at,
    )


def upsert_newest_wins(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Resync a copy of the served table from the landing snapshot, keeping newer versions."""
    workspace = Workspace.new(spark)
    landing = read_table(spark, data_dir, "landing_bars")
    table = copy_served_table(spark, data_dir, workspace)
    return serving.resync(landing, table, workspace.path("outcomes"), at)


def upsert_from_envelopes(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Build a served table from CDC envelopes, flagging rows deleted at the source."""
    workspace = Workspace.new(spark)
    return serving.merge_envelopes(
        read_raw_table(spark, data_dir, "change_envelopes"),
        ServedTable(spark, workspace.address("served")),
        workspace.path("quarantine"),
        workspace.path("deletes"),
        at,
    )


def compact_served_table(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Resync a copy of the served table, compact it to drop superseded rows, and read it back."""
    workspace = Workspace.new(spark)
    table = copy_served_table(spark, data_dir, workspace)
    landing = read_table(spark, data_dir, "landing_bars")
    serving.resync(landing, table, workspace.path("outcomes"), at)
    table.compact()
    return table.read().select(*BAR_COLUMNS, "commit_time")


def repartition_by_symbol_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the served table by symbol and month, and summarize each written partition."""
    served = read_table(spark, data_dir, "served_bars")
    return (
        serving.repartition_by_month(served, Workspace.new(spark).address("by_month"))
        .groupBy("symbol", "bar_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("record_id").alias("min_record_id"),
            F.max("record_id").alias("max_record_id"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def refresh_extract(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Fully refresh the dashboard extract from the served table and read it back by name."""
    workspace = Workspace.new(spark)
    served = read_table(spark, data_dir, "served_bars")
    table_name = workspace.managed_name(spark, "extract")
    return serving.refresh_extract(served, table_name, workspace.path("refreshes"), at)


def reconcile_landing_and_served(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Count matching, mismatched, landing-only and served-only rows per symbol."""
    landing = read_table(spark, data_dir, "landing_bars")
    served = read_table(spark, data_dir, "served_bars")
    return serving.reconcile(landing, served, Workspace.new(spark).path("repairs"), at)


def one_row_per_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the served table, keeping the latest version of each bar."""
    served = read_table(spark, data_dir, "served_bars")
    return deduplicate_bars(served.select(*BAR_COLUMNS), count_as="n_copies")


def summarize_commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commit's live rows and the partitions, files and time range they span."""
    return lineage.summarize_commits(read_table(spark, data_dir, "served_bars"))


def find_duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served rows that share a ``record_id``, as happens when a record's symbol changes."""
    return lineage.find_duplicate_ids(read_table(spark, data_dir, "served_bars"))

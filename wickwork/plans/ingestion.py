"""Landing table ingestion queries for vendor files, feed replies and snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs import chain, loading
from wickwork.operators import feed, history
from wickwork.operators.lineage import format_commit_time
from wickwork.plans.settings import RUN_TIME
from wickwork.schemas import BAR_COLUMNS, HISTORY_FIELDS
from wickwork.sources.dataset import Workspace, read_raw_table, read_table
from wickwork.sources.files import append_idempotent, materialize_batch
from wickwork.sources.history_files import archive_downloads
from wickwork.sources.landing import LandingTable
from wickwork.sources.topics import FolderTopic


def load_history_files(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Load all CSV history into a new landing table and return its rows with their source lines."""
    workspace = Workspace.new(spark)
    lines = read_raw_table(spark, data_dir, "history_lines")
    landing = LandingTable(spark, workspace.path("landing"))
    return loading.load_history(lines, landing, workspace.path("quarantine"), at)


def load_csv_downloads(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Archive vendor downloads as files, load their columns by header name, and return the bars."""
    workspace = Workspace.new(spark)
    downloads = read_raw_table(spark, data_dir, "history_downloads")
    files = archive_downloads(downloads, workspace.path("downloads"))
    landing = LandingTable(spark, workspace.path("landing"))
    loaded = loading.load_downloads(files, landing, workspace.path("quarantine"), at)
    return loaded.select("file_id", "row_no", "symbol", *HISTORY_FIELDS)


def ingest_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid feed replies to a copy of the landing table and return the new rows."""
    workspace = Workspace.new(spark)
    landing = LandingTable(spark, workspace.path("landing"))
    landing.adopt(read_table(spark, data_dir, "landing_bars"), "snapshot")
    replies = read_raw_table(spark, data_dir, "feed_records")
    appended = loading.ingest_feed(
        replies, landing, workspace.path("quarantine"), "feed"
    )
    return appended.select(*BAR_COLUMNS, "feed_id")


def capture_landing_changes(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Diff the two landing snapshots, publish inserts and updates, and return all changes."""
    workspace = Workspace.new(spark)
    prior_snapshot = read_table(spark, data_dir, "landing_bars_prior")
    current_snapshot = read_table(spark, data_dir, "landing_bars")
    topic = FolderTopic(workspace.path("topic"))
    return loading.publish_changes(
        prior_snapshot, current_snapshot, topic, workspace.path("changes"), at
    )


def history_to_candles(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Run the CSV history through the full pipeline, from empty tables to validated candles."""
    lines = read_raw_table(spark, data_dir, "history_lines")
    return chain.run_chain(lines, Workspace.new(spark), at)


def quarantine_history_lines(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine invalid history lines and return them with their rejection reasons."""
    validated = history.validate_lines(read_raw_table(spark, data_dir, "history_lines"))
    quarantine_path = Workspace.new(spark).path("quarantine")
    return materialize_batch(
        history.get_rejected_lines(validated), quarantine_path, format_commit_time(at)
    )


def quarantine_feed_records(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine invalid feed replies and return them with their rejection reasons."""
    validated = feed.validate_replies(read_raw_table(spark, data_dir, "feed_records"))
    quarantine_path = Workspace.new(spark).path("quarantine")
    return materialize_batch(
        feed.get_rejected_replies(validated), quarantine_path, format_commit_time(at)
    )


def number_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's valid history bars in replay order, oldest first."""
    return history.with_bar_position(_read_history_bars(spark, data_dir)).select(
        "symbol", "bar_position", *history.SOURCE_COLUMNS, *HISTORY_FIELDS
    )


def lookup_bars_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested bar by symbol and position, flagging those that are not found."""
    requests = read_table(spark, data_dir, "bar_requests")
    return history.lookup_bars(number_history_bars(spark, data_dir), requests)


def next_bars_from_cursor(
    spark: SparkSession, data_dir: str, *, n_bars: int = 10
) -> DataFrame:
    """Return a page of the symbol's history for each request, starting at the requested position."""
    cursors = read_table(spark, data_dir, "bar_requests")
    return history.get_next_bars(number_history_bars(spark, data_dir), cursors, n_bars)


def encode_feed_records(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Encode history lines as feed records and write them as JSON Lines."""
    records = history.to_feed_records(read_raw_table(spark, data_dir, "history_lines"))
    output_path = Workspace.new(spark).path("feed")
    append_idempotent(
        records.select("body"), output_path, format_commit_time(at), file_format="text"
    )
    return records


def backfill_missing_bars(
    spark: SparkSession, data_dir: str, *, at: datetime = RUN_TIME
) -> DataFrame:
    """Find vendor bars missing from the served table, stage them for backfill and return them."""
    served = read_table(spark, data_dir, "served_bars")
    missing = history.find_missing_bars(_read_history_bars(spark, data_dir), served)
    return materialize_batch(
        missing, Workspace.new(spark).path("backfill"), format_commit_time(at)
    )


def conflicting_history_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with conflicting values in the vendor files and report the value ranges."""
    return history.find_conflicting_downloads(_read_history_bars(spark, data_dir))


def _read_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_valid_lines(
        history.validate_lines(read_raw_table(spark, data_dir, "history_lines"))
    )

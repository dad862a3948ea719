"""Jobs that ingest bars into the landing table and publish its changes to the change topic."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import floor_time, timestamp_ntz_literal
from wickwork.operators.downloads import (
    get_rejected_records,
    get_valid_records,
    validate_downloads,
)
from wickwork.operators.feed import get_rejected_replies, validate_replies
from wickwork.operators.history import (
    get_rejected_lines,
    get_valid_lines,
    validate_lines,
    replay_order,
)
from wickwork.operators.keyed import diff_snapshots
from wickwork.operators.landing import fill_missing_event_time
from wickwork.operators.lineage import fingerprint, make_run_id
from wickwork.operators.rows import filter_valid
from wickwork.schemas import BAR_COLUMNS, FEED_FIELDS
from wickwork.session import cached
from wickwork.sources.files import append_idempotent, materialize_batch
from wickwork.sources.landing import LandingTable
from wickwork.sources.topics import Topic


def load_history(
    lines: DataFrame, landing: LandingTable, quarantine: str, load_time: datetime
) -> DataFrame:
    """Append valid history lines to the landing table, oldest first, and return the loaded rows.

    Invalid lines are written to ``quarantine`` with a rejection reason. ``load_time`` is the rows'
    insertion time. The load is idempotent for the same time and lines.
    """
    with cached(validate_lines(lines)) as validated_df:
        bars_df = fill_missing_event_time(
            get_valid_lines(validated_df), timestamp_ntz_literal(load_time)
        )
        load_id = make_run_id("history", load_time, validated_df)
        return _append_to_landing(
            bars_df,
            replay_order(),
            get_rejected_lines(validated_df),
            landing,
            quarantine,
            load_id,
        )


def load_downloads(
    downloads: DataFrame, landing: LandingTable, quarantine: str, load_time: datetime
) -> DataFrame:
    """Load whole CSV files like ``load_history``, mapping columns by header name."""
    oldest_first = [F.asc("time"), F.asc("file_id"), F.desc("row_no")]
    with cached(validate_downloads(downloads)) as validated_df:
        bars_df = fill_missing_event_time(
            get_valid_records(validated_df), timestamp_ntz_literal(load_time)
        )
        load_id = make_run_id("downloads", load_time, validated_df)
        return _append_to_landing(
            bars_df,
            oldest_first,
            get_rejected_records(validated_df),
            landing,
            quarantine,
            load_id,
        )


def ingest_feed(
    replies_df: DataFrame, landing: LandingTable, quarantine: str, load_id: str
) -> DataFrame:
    """Append valid feed replies to the landing table in arrival order and return the loaded rows.

    Invalid replies are written to ``quarantine`` with a rejection reason. A row's insertion time is
    ``received_at`` truncated to the second. The load is idempotent for the same ``load_id`` and
    replies; different replies are treated as a new load, even with the same ``load_id``.
    """
    received_second = floor_time(F.col("received_at"), timedelta(seconds=1))
    with cached(validate_replies(replies_df)) as validated_df:
        bars_df = filter_valid(validated_df).select(
            *FEED_FIELDS, "feed_id", "received_at"
        )
        timestamped_df = fill_missing_event_time(bars_df, received_second)
        arrival_order = ["received_at", "feed_id"]
        unique_load_id = f"{load_id}-{fingerprint(validated_df)}"
        return _append_to_landing(
            timestamped_df,
            arrival_order,
            get_rejected_replies(validated_df),
            landing,
            quarantine,
            unique_load_id,
        )


def _append_to_landing(
    bars_df: DataFrame,
    order_by: Sequence[Column | str],
    rejected_df: DataFrame,
    landing: LandingTable,
    quarantine: str,
    load_id: str,
) -> DataFrame:
    if not landing.has_finished(load_id):
        append_idempotent(rejected_df, quarantine, load_id)
    return landing.append(bars_df, order_by, load_id)


def publish_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    topic: Topic,
    report_path: str,
    run_time: datetime,
) -> DataFrame:
    """Publish the inserts and updates between two landing snapshots, and return all changes.

    Deletes are only written to ``report_path``, because the served table retains every bar.
    """
    batch_id = make_run_id(
        "changes", run_time, old_df, new_df.withColumn("is_new", F.lit(True))
    )
    diff_df = diff_snapshots(old_df.select(*BAR_COLUMNS), new_df, ["record_id"])
    changes_df = materialize_batch(diff_df, report_path, batch_id)
    topic.publish(changes_df.filter(F.col("op") != "delete"), run_time, batch_id)
    return changes_df

"""Jobs that bootstrap, upsert into, repartition, copy and reconcile the served table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_ntz_literal, year_month
from wickwork.operators.keyed import Policy, null_safe_join_condition
from wickwork.operators.lineage import (
    RECONCILIATION_STATUSES,
    format_commit_time,
    reconcile_with_source,
    make_run_id,
    with_lineage,
)
from wickwork.operators.messages import (
    ENVELOPE_PATH,
    get_rejected_envelopes,
    validate_envelopes,
    validate_messages,
    normalize_bars,
    extract_deletes,
    get_rejected_messages,
    get_valid_changes,
    clear_valid_raw_values,
)
from wickwork.schemas import BAR_COLUMNS, RECORD_KEY
from wickwork.session import cached, truncate_lineage, prepare_join_side
from wickwork.sources.catalog import Address, read_snapshot
from wickwork.sources.files import (
    Files,
    append_idempotent,
    read_batch,
    materialize_batch,
)
from wickwork.sources.served import ServedTable
from wickwork.sources.tables import PartitionedTable

_OUTCOME_SCHEMA = "record_id BIGINT, symbol STRING, outcome STRING"


def bootstrap(landing_df: DataFrame, table: ServedTable, run_time: datetime) -> None:
    """Populate a new served table from a landing snapshot. Reruns create no duplicates.

    Raises:
        ValueError: If changes have been merged into the table, since they would be lost.
    """
    if table.has_commits():
        raise ValueError(f"{table.name} has taken in changes; re-sync it instead.")
    table.load(with_lineage(normalize_bars(landing_df), run_time))


def merge_messages(
    messages_df: DataFrame,
    table: ServedTable,
    policy: Policy,
    quarantine: str,
    report_path: str,
    run_time: datetime,
) -> DataFrame:
    """Upsert flat change messages as one batch, and quarantine the invalid ones.

    Returns the merged table's bar columns and ``outcome``. Upsert outcomes go to ``report_path``.
    """
    commit_id = make_run_id("messages", run_time, messages_df)
    with cached(clear_valid_raw_values(validate_messages(messages_df))) as validated_df:
        append_idempotent(get_rejected_messages(validated_df), quarantine, commit_id)
        table.upsert(
            get_valid_changes(validated_df),
            policy,
            run_time,
            commit_id,
            partial(_write_outcome_report, report_path),
        )
    return _with_outcomes(table, report_path, commit_id)


def resync(
    landing_df: DataFrame, table: ServedTable, report_path: str, run_time: datetime
) -> DataFrame:
    """Upsert a landing snapshot without overwriting newer versions.

    Returns the merged table's bar columns and ``outcome``. Upsert outcomes go to ``report_path``.
    """
    commit_id = make_run_id("resync", run_time, landing_df)
    table.upsert(
        normalize_bars(landing_df),
        Policy.NEWEST,
        run_time,
        commit_id,
        partial(_write_outcome_report, report_path),
    )
    return _with_outcomes(table, report_path, commit_id)


def _write_outcome_report(folder: str, effects: DataFrame, commit_id: str) -> None:
    append_idempotent(effects.select(*RECORD_KEY, "outcome"), folder, commit_id)


def _with_outcomes(table: ServedTable, report_path: str, commit_id: str) -> DataFrame:
    merged_df = table.read().select(*BAR_COLUMNS).alias("merged")
    Files(merged_df.sparkSession).make_folder(report_path)
    outcomes_df = read_batch(
        merged_df.sparkSession, report_path, _OUTCOME_SCHEMA, commit_id
    ).alias("outcomes")
    return merged_df.join(
        outcomes_df, null_safe_join_condition("merged", "outcomes", RECORD_KEY), "left"
    ).select("merged.*", F.coalesce("outcome", F.lit("kept")).alias("outcome"))


def merge_envelopes(
    envelopes_df: DataFrame,
    table: ServedTable,
    quarantine: str,
    report_path: str,
    run_time: datetime,
    payload_path: str = ENVELOPE_PATH,
) -> DataFrame:
    """Upsert rows from CDC envelopes. Deletes are written to ``report_path`` but not applied.

    Returns the merged table's bar columns, with ``deleted_at_source`` set for the reported IDs.
    """
    commit_id = make_run_id("envelopes", run_time, envelopes_df)
    with cached(
        clear_valid_raw_values(validate_envelopes(envelopes_df, payload_path))
    ) as validated_df:
        append_idempotent(get_rejected_envelopes(validated_df), quarantine, commit_id)
        deletes_df = materialize_batch(
            extract_deletes(validated_df), report_path, commit_id
        )
        table.upsert(
            get_valid_changes(validated_df), Policy.NEWEST, run_time, commit_id
        )
    deleted_ids_df = prepare_join_side(
        deletes_df.groupBy("record_id").agg(F.lit(True).alias("deleted_at_source"))
    )
    merged_df = table.read().select(*BAR_COLUMNS)
    return merged_df.join(deleted_ids_df, "record_id", "left").fillna(
        {"deleted_at_source": False}
    )


def repartition_by_month(served_df: DataFrame, target: Address) -> DataFrame:
    """Rewrite a table partitioned by ``symbol`` and ``bar_month``, and return the new table."""
    with_month_df = served_df.withColumn("bar_month", year_month(F.col("time")))
    schema = with_month_df.schema.toNullable().toDDL()
    table = PartitionedTable(
        with_month_df.sparkSession, target, schema, ["symbol", "bar_month"]
    )
    table.load(with_month_df)
    return table.read()


def refresh_extract(
    served_df: DataFrame, table_name: str, log_path: str, run_time: datetime
) -> DataFrame:
    """Replace the managed table ``table_name`` with a full copy, and return the new table.

    The refresh time and row count are appended to ``log_path``. The copy is written to a
    staging table and then renamed, so a failed write leaves the previous extract in place.
    """
    spark = served_df.sparkSession
    staging_table = f"{table_name}_draft"
    served_df.write.saveAsTable(staging_table, format="parquet", mode="overwrite")
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table_name}")
    extract_df = read_snapshot(spark, table_name)
    log_entry_df = extract_df.agg(
        F.lit(table_name).alias("extract_name"),
        timestamp_ntz_literal(run_time).alias("refreshed_at"),
        F.count("*").alias("n_rows"),
    )
    append_idempotent(log_entry_df, log_path, format_commit_time(run_time))
    return extract_df


def reconcile(
    landing_df: DataFrame, served_df: DataFrame, report_path: str, run_time: datetime
) -> DataFrame:
    """Reconcile the served table against a landing snapshot and return status counts per symbol.

    Keys whose rows differ or are missing from the served table are written to ``report_path``.
    """
    needs_repair = F.col("agreement").isin("different", "only_landing")
    # Aggregate keys that need no repair to counts, so the result shared by both outputs is small.
    status_counts_df = truncate_lineage(
        reconcile_with_source(normalize_bars(landing_df), served_df)
        .groupBy(
            "symbol",
            "agreement",
            F.when(needs_repair, F.col("record_id")).alias("record_id"),
        )
        .agg(F.count("*").alias("n_keys"))
    )
    append_idempotent(
        status_counts_df.filter(needs_repair).drop("n_keys"),
        report_path,
        format_commit_time(run_time),
    )
    return status_counts_df.groupBy("symbol").agg(
        *(
            F.expr(f"sum(IF(agreement = '{status}', n_keys, 0)) AS n_{status}")
            for status in RECONCILIATION_STATUSES
        )
    )

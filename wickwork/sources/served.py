"""The served table: one row per symbol and record id, partitioned by symbol."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wickwork.operators.keyed import Policy, upsert, is_from_batch
from wickwork.operators.lineage import with_lineage
from wickwork.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    LINEAGE_COLUMNS,
    LINEAGE_SCHEMA,
    TOPIC_METADATA_SCHEMA,
    RECORD_KEY,
    TOPIC_TIEBREAK,
)
from wickwork.sources.catalog import Address
from wickwork.sources.files import Files
from wickwork.sources.keyed_tables import Commit, CommitCallback, KeyedTable

# Spark reuses file names across partitions, so include the partition directory.
_FILE_NAME_EXPR = "coalesce(file_name, substring_index(_metadata.file_path, '/', -2))"


class ServedTable(KeyedTable):
    """The serving-layer table that dashboards and data quality checks read.

    Readers query ``address.name``, a view of the nine bar columns, the five lineage columns and any
    added columns. ``file_name`` is the file that a row's latest change was written to. The view is
    backed by the partitioned table ``<name>_store``, which also stores each row's source message
    metadata so that tie-breaking doesn't depend on how messages are batched.

    Files are sorted by ``record_id``. Ids increase monotonically, so lookups of new bars skip all
    old files using min/max statistics, and a correction scans little more than the nearby rows.
    """

    def __init__(self, spark: SparkSession, address: Address) -> None:
        self.name = address.name
        self._additions = f"{address.folder}/_settings/added_columns"
        fs = Files(spark)
        added_ddls = [
            fs.read_text(f"{self._additions}/{name}")
            for name in fs.names_in(self._additions)
        ]
        self._added = [field for ddl in added_ddls for field in StructType.fromDDL(ddl)]
        schema = ", ".join(
            [BAR_SCHEMA, LINEAGE_SCHEMA, TOPIC_METADATA_SCHEMA, *added_ddls]
        )
        super().__init__(spark, address.store, schema, RECORD_KEY, partition="symbol")
        self._update_catalog()

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Evolve the schema by adding any missing fields. They are null for existing rows.

        Raises:
            ValueError: If a field was already added with a different type.
        """
        existing_types = {field.name: field.dataType for field in self._added}
        for field in fields:
            if field.name not in existing_types:
                ddl_path = f"{self._additions}/{len(self._added):06d}"
                self._files.write_text(ddl_path, StructType([field]).toDDL())
                self._added.append(field)
                self._columns.append(field.name)
            elif existing_types[field.name] != field.dataType:
                raise ValueError(
                    f"{self.name} already has {field.name} with another type."
                )
        if len(self._added) > len(existing_types):
            self._update_catalog()

    def load(self, rows: DataFrame) -> None:
        """Bulk-load rows that already have lineage columns. Reloading creates no duplicates."""
        super().load(self._as_stored(rows))

    def upsert(
        self,
        changes_df: DataFrame,
        policy: Policy,
        commit_time: datetime,
        commit_id: str,
        then: CommitCallback | None = None,
    ) -> None:
        """Upsert normalised bars, stamping the written rows with ``commit_time``.

        Changes without topic position metadata win ties. The ``then`` callback receives each key in
        the batch with its ``outcome``, its ``time`` and any replaced row's time as ``former_time``.
        """
        if not self._awaits(commit_id, then):
            return
        tiebreak_cols = [name for name in TOPIC_TIEBREAK if name in changes_df.columns]
        incoming_df = self._as_stored(with_lineage(changes_df, commit_time))
        ordering_cols = (
            ["event_time", *TOPIC_TIEBREAK] if Policy(policy) is Policy.NEWEST else []
        )
        callback_cols = [] if then is None else ["time"]
        versions_df = self.matching(
            changes_df.select(*RECORD_KEY), along="record_id"
        ).select(*RECORD_KEY, *callback_cols, *ordering_cols, "commit_id")
        stored_df = incoming_df.limit(0).unionByName(
            versions_df, allowMissingColumns=True
        )
        merged_df = self._pinned(
            upsert(
                stored_df, incoming_df, RECORD_KEY, "event_time", tiebreak_cols, policy
            )
        )
        former_time = F.col("superseded.time").alias("former_time")
        effects_df = merged_df.select(*RECORD_KEY, "outcome", "time", former_time)
        retired_df = merged_df.filter(F.isnotnull("superseded")).select("superseded.*")
        self._commit(
            Commit(merged_df.filter(is_from_batch()), retired_df, effects_df),
            commit_id,
            then,
        )

    def _read_as(self) -> dict[str, str]:
        return super()._read_as() | {"file_name": _FILE_NAME_EXPR}

    def _update_catalog(self) -> None:
        existing_cols = self._spark.table(self.address.name).columns
        if missing_fields := [
            field for field in self._added if field.name not in existing_cols
        ]:
            columns_ddl = StructType(missing_fields).toDDL()
            self._spark.sql(
                f"ALTER TABLE {self.address.name} ADD COLUMNS ({columns_ddl})"
            )
        added_cols = (f"`{field.name}`" for field in self._added)
        self.create_view(self.name, [*BAR_COLUMNS, *LINEAGE_COLUMNS, *added_cols])

    def _as_stored(self, df: DataFrame) -> DataFrame:
        optional_fields = [
            *StructType.fromDDL(f"{TOPIC_METADATA_SCHEMA}, commit_id STRING"),
            *self._added,
        ]
        missing_fields = [
            field for field in optional_fields if field.name not in df.columns
        ]
        null_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(null_cols).select(*self._columns)

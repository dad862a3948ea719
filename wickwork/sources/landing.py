"""The landing table, where validated bars are appended with newly assigned record ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork.operators.landing import assign_record_ids
from wickwork.schemas import BAR_COLUMNS, LANDING_SCHEMA
from wickwork.sources.files import (
    Files,
    append_with_sequence,
    is_batch_committed,
    read_batch,
    read_folder,
)


class LandingTable:
    """An append-only table with one partition per load. Concurrent writers are not supported.

    Each load stores the nine bar columns plus any lineage columns that identify its rows' source.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._spark = spark
        Files(spark).make_folder(folder)

    def read(self) -> DataFrame:
        """Read the nine bar columns from all loads."""
        return read_folder(self._spark, self.folder, LANDING_SCHEMA)

    def has_finished(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        return is_batch_committed(self._spark, self.folder, load_id)

    def adopt(self, df: DataFrame, load_id: str) -> None:
        """Import rows that already have record ids, such as a source database snapshot."""
        bars_df = df.select(*BAR_COLUMNS)
        append_with_sequence(
            self._spark, self.folder, load_id, "record_id", lambda _: bars_df
        )

    def append(
        self, df: DataFrame, order_by: Sequence[Column | str], load_id: str
    ) -> DataFrame:
        """Append typed rows with the next available ids, in ``order_by`` order, and return them.

        A retry with the same ``load_id`` returns the same ids, even if other loads have run since.
        """
        lineage_fields = [field for field in df.schema if field.name not in BAR_COLUMNS]
        schema = StructType([*StructType.fromDDL(LANDING_SCHEMA), *lineage_fields])

        def build_batch(last_ids: dict[int, int]) -> DataFrame:
            return assign_record_ids(df, order_by, after=last_ids.get(0, 0)).select(
                *schema.names
            )

        append_with_sequence(
            self._spark, self.folder, load_id, "record_id", build_batch
        )
        return read_batch(self._spark, self.folder, schema.toDDL(), load_id)


def append_to_database(
    df: DataFrame,
    url: str,
    table_name: str,
    max_connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert landing rows over JDBC, for deployments that use a database table.

    Relies on the table's primary key on ``record_id`` to prevent duplicate inserts on retry.
    """
    options = {**(properties or {}), "numPartitions": str(max_connections)}
    df.select(*BAR_COLUMNS).write.jdbc(
        url, table_name, mode="append", properties=options
    )

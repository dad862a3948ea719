"""Helpers for registering Parquet directories as Spark catalog tables and reading them."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.files import Files


@dataclass(frozen=True)
class Address:
    """A table's catalog name and storage directory."""

    name: str
    folder: str

    @property
    def store(self) -> "Address":
        """The address of the backing table, for when ``name`` refers to a view."""
        return Address(f"{self.name}_store", self.folder)

    def part(self, suffix: str) -> "Address":
        """Return the address of a child table nested under this name and directory."""
        return Address(f"{self.name}_{suffix}", f"{self.folder}/{suffix}")


def register_table(
    spark: SparkSession,
    address: Address,
    schema: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory and its partitions in the catalog, if not already registered.

    If ``schema`` is omitted, it is inferred from the files. The table uses dynamic partition
    overwrite, so an overwrite replaces only the partitions being written.

    Raises:
        ValueError: If the table already exists at a different location, or without dynamic
            partition overwrite when ``partition_by`` is given.
    """
    location = Files(spark).qualified(address.folder)
    if spark.catalog.tableExists(address.name):
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {address.name} AS JSON").first()[0]
        )
        if metadata.get("location") != location:
            raise ValueError(
                f"The table {address.name} is kept in another folder than {location}."
            )
        if (
            partition_by
            and "dynamic" not in metadata.get("storage_properties", {}).values()
        ):
            raise ValueError(
                f"Overwriting {address.name} would replace all of its partitions."
            )
        return
    columns_clause = f"({schema})" if schema else ""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"""CREATE TABLE {address.name} {columns_clause} USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :folder""",
        {"folder": location},
    )
    if partition_by:
        spark.catalog.recoverPartitions(address.name)


def read_snapshot(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table, picking up recent writes from other sessions or streams."""
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)

"""Partitioned Parquet tables that are updated by overwriting whole partitions, once per batch.

This suits small tables and those that are mostly bulk loaded. Large tables with frequent
incremental writes use ``keyed_tables``. Spark overwrites partitions one at a time, so a failure
partway through would lose rows. Each rewrite therefore has three steps:

1. The new partition data is written to ``_staging/``.
2. The staged data is published with a dynamic partition overwrite.
3. An empty marker file in ``_commits/`` records that the commit is complete.

The next write first publishes any staged but uncommitted data, and skips a completed commit.
A table supports one writer at a time, and readers may see a partially published commit.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.functions.folder_names import (
    FALLBACK_PARTITION_VALUE,
    is_valid_partition_value,
)
from wickwork.operators.keyed import null_safe_semi_join
from wickwork.session import prepare_join_side
from wickwork.sources.catalog import Address, register_table
from wickwork.sources.files import (
    Files,
    range_partition_for_write,
    tune_for_many_partitions,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes existing rows and a batch of changes, and returns the replacement rows."""

# Moves are I/O-bound.
_MAX_CONCURRENT_MOVES = 4


class PartitionedTable:
    """A partitioned catalog table that is created on first use.

    Symbols that aren't valid partition values share the partition ``symbol=__OTHER__``, with the
    original value stored in ``exact_symbol``. ``read`` and the table's views restore it.

    Args:
        spark: The session whose catalog holds the table.
        address: The table's name and location.
        schema: The full schema, as DDL. Files are sorted by the first non-partition column.
        partition_by: The partition columns. They must derive from a row's key, so that an update
            never moves a row to another partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        address: Address,
        schema: str,
        partition_by: Sequence[str],
    ) -> None:
        self.address = address
        self._spark = spark
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = list(partition_by)
        self._by_symbol = "symbol" in partition_by
        self._files = Files(spark)
        self._staging = f"{address.folder}/_staging"
        self._commits = f"{address.folder}/_commits"
        self._files.make_folder(address.folder)
        storage_schema = f"{schema}, exact_symbol STRING" if self._by_symbol else schema
        register_table(spark, address, storage_schema, partition_by)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self._spark.catalog.refreshTable(self.address.name)
        return self._spark.sql(self._query())

    def create_view(
        self, name: str, columns: Sequence[str], where: str = "true"
    ) -> None:
        """Create or replace a view that hides the table's internal rows and columns."""
        query = f"SELECT {', '.join(columns)} FROM ({self._query()}) WHERE {where}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def fixed_setting(self, name: str, initial_value: int) -> int:
        """Return a write-once partitioning setting, persisting ``initial_value`` on first use.

        If the value could change, a writer would look for existing rows in the wrong partition.
        """
        if initial_value < 1:
            raise ValueError(f"{name} must be positive.")
        setting_dir = f"{self.address.folder}/_settings/{name}"
        if not self._files.names_in(setting_dir):
            self._files.touch(f"{setting_dir}/{initial_value}")
        return int(self._files.names_in(setting_dir)[0])

    def load(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not read from this table."""
        self._overwrite(df)

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, commit_id: str
    ) -> None:
        """Rewrite the partitions affected by ``changes``, unless the commit is already complete.

        ``merge_fn`` must return at least one row per affected partition. ``changes`` is read twice,
        so cache it if it is expensive to compute.
        """
        self.finish_interrupted()
        if self.is_done(commit_id):
            return
        partitions = prepare_join_side(changes.select(*self._partition_by).distinct())
        if not partitions.isEmpty():
            existing = null_safe_semi_join(
                self.read().filter(build_bounds_filter(partitions)), partitions
            )
            self._rewrite(merge_fn(existing, changes), commit_id)

    def adopt_files(self, source_dir: str) -> None:
        """Move partitions into the table from a directory with the same partition layout."""
        partitions = [name for name in self._files.names_in(source_dir) if "=" in name]
        all_exist = all(
            self._files.exists(f"{self.address.folder}/{name}") for name in partitions
        )

        def move_partition(name: str) -> None:
            self._files.move_contents(
                f"{source_dir}/{name}", f"{self.address.folder}/{name}"
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_partition, partitions))
        if not all_exist:
            self._spark.catalog.recoverPartitions(self.address.name)
        self._spark.catalog.refreshTable(self.address.name)

    def finish_interrupted(self) -> None:
        """Publish any staged but uncommitted rewrite, leaving its staging directory in place."""
        for staging_dir, commit_id in self._interrupted(self._staging):
            self._overwrite(self._spark.read.parquet(staging_dir))
            self.mark_done(commit_id)

    def has_commits(self) -> bool:
        """Return whether anything has been merged into the table."""
        return self._files.exists(self._commits)

    def is_done(self, commit_id: str) -> bool:
        """Return whether the commit has been applied to the table."""
        return self._files.exists(f"{self._commits}/{commit_id}")

    def mark_done(self, commit_id: str) -> None:
        """Write the marker file that records the commit as applied."""
        self._files.touch(f"{self._commits}/{commit_id}")

    def _read_as(self) -> dict[str, str]:
        """Map each column to the SQL expression that reads it from storage."""
        return {name: f"`{name}`" for name in self._columns}

    def _query(self) -> str:
        def build_select(**overrides: str) -> str:
            columns = (
                f"{sql} AS `{name}`"
                for name, sql in (self._read_as() | overrides).items()
            )
            return f"SELECT {', '.join(columns)} FROM {self.address.name}"

        if not self._by_symbol:
            return build_select()
        # Use a union instead of a conditional so that filters on symbol still prune partitions.
        return f"""{build_select()} WHERE symbol IS NULL OR symbol != '{FALLBACK_PARTITION_VALUE}'
            UNION ALL {build_select(symbol="exact_symbol")} WHERE symbol = '{FALLBACK_PARTITION_VALUE}'"""

    def _read_partitions(self, partition_filter: Column) -> DataFrame:
        """Read at least the matching partitions, in a single scan so that a join runs only once."""
        self._spark.catalog.refreshTable(self.address.name)
        column_exprs = self._read_as()
        if self._by_symbol:
            partition_filter |= F.col("symbol") == FALLBACK_PARTITION_VALUE
            column_exprs["symbol"] = (
                f"IF(symbol = '{FALLBACK_PARTITION_VALUE}', exact_symbol, symbol)"
            )
        df = self._spark.table(self.address.name).filter(partition_filter)
        return df.selectExpr(
            *(f"{sql} AS `{name}`" for name, sql in column_exprs.items())
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Convert rows to the storage schema, then range-partition and sort them for writing."""
        df = df.select(*self._columns)
        if self._by_symbol:
            is_invalid = ~is_valid_partition_value("symbol")
            df = df.withColumns(
                {
                    "symbol": self._folder_value("symbol"),
                    "exact_symbol": F.when(is_invalid, df.symbol),
                }
            )
        return range_partition_for_write(df, self._partition_by)

    @staticmethod
    def _folder_value(name: str) -> Column:
        if name != "symbol":
            return F.col(name)
        return F.when(is_valid_partition_value(name), F.col(name)).otherwise(
            FALLBACK_PARTITION_VALUE
        )

    def _overwrite(self, df: DataFrame) -> None:
        output_df = self._laid_out(df).select(
            *self._spark.table(self.address.name).columns
        )
        with tune_for_many_partitions(df.sparkSession):
            output_df.write.insertInto(self.address.name, overwrite=True)

    def _rewrite(self, df: DataFrame, commit_id: str) -> None:
        with self._files.scratch_folder(self._staging, commit_id) as staging_dir:
            # Staged files are short-lived, so dictionary encoding isn't worth the cost.
            df.write.option("parquet.enable.dictionary", False).parquet(
                staging_dir, mode="append"
            )
            self._files.mark_complete(staging_dir)
            self._overwrite(self._spark.read.schema(df.schema).parquet(staging_dir))
            self.mark_done(commit_id)

    def _interrupted(self, parent_dir: str) -> Iterator[tuple[str, str]]:
        """Yield the staging directory and ID of each fully staged but unfinished commit."""
        for name in self._files.names_in(parent_dir):
            staging_dir = f"{parent_dir}/{name}"
            commit_id = name.rpartition("_")[0]
            if self._files.is_complete(staging_dir) and not self.is_done(commit_id):
                yield staging_dir, commit_id


def symbol_shard(n_shards: int) -> Column:
    """Hash ``symbol`` to a zero-based shard number."""
    return F.pmod(F.xxhash64("symbol"), F.lit(n_shards)).cast("int")


def build_bounds_filter(keys: DataFrame) -> Column:
    """Build a partition and file pruning filter: each key column is null or within its min/max."""
    bounds_exprs = (
        F.array(F.min(name), F.max(name)).cast("ARRAY<STRING>") for name in keys.columns
    )
    predicates = (
        F.isnull(field.name)
        | F.col(field.name).between(
            *(F.lit(bound).cast(field.dataType) for bound in bounds)
        )
        for field, bounds in zip(
            keys.schema, keys.agg(*bounds_exprs).first(), strict=True
        )
    )
    return reduce(operator.and_, predicates)

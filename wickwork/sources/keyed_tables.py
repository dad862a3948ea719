"""Merge-on-read Parquet tables whose update cost scales with the batch size, not the table size.

Commits never rewrite data files. A commit appends its rows and records tombstones for the rows
they replace in a small side table, ``_retired/``, which readers anti-join. Both are staged once in
``_pending/`` in their final layout and then moved into place; a restart completes the move.
Run ``compact`` periodically to purge the retired rows.
"""

from collections.abc import Callable, Sequence
from functools import partial
from heapq import nlargest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.functions.clock import epoch_micros, micros_literal
from wickwork.operators.keyed import (
    null_safe_semi_join,
    split_by_bloom_filter,
    null_safe_anti_join,
)
from wickwork.session import (
    MAX_BROADCAST_ROWS,
    truncate_lineage,
    prepare_join_side,
    run_concurrently,
    generate_unique_name,
)
from wickwork.sources.catalog import Address
from wickwork.sources.files import tune_for_many_partitions
from wickwork.sources.tables import MergeFunction, PartitionedTable, build_bounds_filter

CommitCallback = Callable[[DataFrame, str], None]
"""Callback that receives a published commit's effects and id. A retry may call it again."""

# A lookup filters on explicit partitions and ranges if its keys fall into at most this many
# buckets. Above that it falls back to min/max bounds, which scans more data for the same result.
MAX_STRETCHES = 20_000
_MAX_RANGES, _MIN_GAP_SHARE = 32, 0.02
# A bucket spans 65,536 ids, or about 19 hours.
_ID_STRETCH_BITS, _TIME_STRETCH_BITS = 16, 36
# Above this many keys per broadcast word, the Bloom filter saturates and passes most rows.
_MAX_KEYS_PER_WORD = 32


class Commit(NamedTuple):
    """The rows to add, the existing rows they replace, and the input to the commit callback."""

    added: DataFrame
    retired: DataFrame
    effects: DataFrame


class KeyedTable(PartitionedTable):
    """A merge-on-read table in which rows that share a ``key`` are replaced together.

    The key must determine the single ``partition`` column and include the schema's first column,
    an id or timestamp that files are sorted by. Each row stores the ``commit_id`` that wrote it.
    Readers must use a view, because the underlying table also contains retired rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        address: Address,
        schema: str,
        key: Sequence[str],
        partition: str,
    ) -> None:
        schema = f"{schema}, commit_id STRING"
        super().__init__(spark, address, schema, [partition])
        self._key, self._partition = list(key), partition
        # Joins sort fastest when the first join key has high cardinality.
        self._version = list(dict.fromkeys([self._columns[0], *key, "commit_id"]))
        self._pending = f"{address.folder}/_pending"
        fields = StructType.fromDDL(schema)
        # A single constant partition makes rewrites safe and keeps empty commits from adding files.
        self._retired = PartitionedTable(
            spark,
            Address(f"{address.name}_retired", f"{address.folder}/_retired/keys"),
            StructType([fields[name] for name in self._version])
            .add("part", "integer")
            .toDDL(),
            ["part"],
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, excluding retired rows.

        Only rows that may match a tombstone are shuffled.
        """
        self._spark.catalog.refreshTable(self.address.name)
        stored_df = self._spark.sql(super()._query())
        tombstones_df = self._retired.read().select(*self._version)
        n_tombstones = tombstones_df.count()
        # A tombstone includes the commit id, so it is several times wider than a plain key.
        if n_tombstones <= MAX_BROADCAST_ROWS // 4:
            return null_safe_anti_join(stored_df, F.broadcast(tombstones_df))
        candidates_df, unmatched_df = _split_join_candidates(
            stored_df, tombstones_df, n_tombstones
        )
        return unmatched_df.union(null_safe_anti_join(candidates_df, tombstones_df))

    def load(self, rows: DataFrame) -> None:
        """Bulk-load the table. Reloading the same rows creates no duplicates."""
        self._overwrite(
            rows.withColumn("commit_id", F.lit(generate_unique_name("load")))
        )

    def matching(self, keys: DataFrame, along: str) -> DataFrame:
        """Return the current rows that match ``keys``, using a null-safe join on all its columns.

        ``keys`` must include the partition column and ``along``, an id or timestamp column that
        files are roughly sorted by. Filters on both are pushed down to skip most files. Keys spread
        over the full range force a full scan, but other rows are still dropped before any shuffle.
        """
        keys = keys.select(*dict.fromkeys([along, *keys.columns]))
        is_timestamp = dict(keys.dtypes)[along] == "timestamp_ntz"
        sort_value = epoch_micros(F.col(along)) if is_timestamp else F.col(along)
        bucket = F.shiftright(
            sort_value, _TIME_STRETCH_BITS if is_timestamp else _ID_STRETCH_BITS
        )
        bucket_stats = (
            keys.groupBy(
                F.hex(F.col(self._partition).cast("string")).alias("folder"), bucket
            )
            .agg(
                F.min(sort_value).alias("low"),
                F.max(sort_value).alias("high"),
                F.count("*").alias("n"),
            )
            .take(MAX_STRETCHES + 1)
        )
        if len(bucket_stats) > MAX_STRETCHES:
            partition_filter, range_filter = (
                build_bounds_filter(keys.select(name))
                for name in (self._partition, along)
            )
            n_keys = keys.count()
        else:
            spans = [(row.low, row.high) for row in bucket_stats]
            partition_filter = _build_in_filter(
                keys, self._partition, {row.folder for row in bucket_stats}
            )
            range_filter = _build_range_filter(
                along, spans, micros_literal if is_timestamp else "{}L".format
            )
            n_keys = sum(row.n for row in bucket_stats)
        stored_df = self._read_partitions(partition_filter).filter(range_filter)
        if n_keys <= MAX_BROADCAST_ROWS:
            matched_df = null_safe_semi_join(stored_df, F.broadcast(keys))
        else:
            candidates_df, _ = _split_join_candidates(stored_df, keys, n_keys)
            matched_df = null_safe_semi_join(
                candidates_df, keys.distinct().hint("merge")
            )
        return null_safe_anti_join(
            matched_df, self._retired.read().select(*self._version)
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        commit_id: str,
        then: CommitCallback | None = None,
    ) -> None:
        """Replace the rows for the keys in ``changes_df``, unless the commit is already applied.

        ``merge_fn`` receives only the stored rows for those keys. Rows it returns with their
        ``commit_id`` are left unchanged, and keys it omits are deleted. The ``then`` callback
        receives the written keys. ``changes_df`` is read several times, so cache it if expensive.
        """
        if not self._awaits(commit_id, then):
            return
        stored_df = self._pinned(self._rows_of(changes_df))
        merged_df = merge_fn(stored_df, changes_df).unionByName(
            stored_df.limit(0), allowMissingColumns=True
        )
        merged_df = truncate_lineage(merged_df)
        added_df = merged_df.filter(F.isnull("commit_id"))
        retired_df = null_safe_anti_join(
            stored_df, merged_df.select(*self._version).distinct()
        )
        self._commit(
            Commit(added_df, retired_df, added_df.select(*self._key)), commit_id, then
        )

    def replace(self, keys: DataFrame, rows: DataFrame, commit_id: str) -> None:
        """Replace all rows for ``keys`` with ``rows``, unless the commit is already applied."""
        if self._awaits(commit_id, then=None):
            self._commit(Commit(rows, self._rows_of(keys), keys), commit_id, then=None)

    def finish_interrupted(self, then: CommitCallback | None = None) -> None:
        """Publish any staged but unfinished commits. Their staging directories are kept."""
        super().finish_interrupted()
        self._retired.finish_interrupted()
        for folder, commit_id in self._interrupted(self._pending):
            for table in (self, self._retired):
                self._spark.catalog.recoverPartitions(table.address.name)
            self._publish(folder, commit_id, then)

    def compact(self) -> None:
        """Rewrite partitions that contain multiple commits into sorted, evenly sized files.

        Raises:
            RuntimeError: If a commit was interrupted, since only its writer knows its callback.
        """
        if any(self._interrupted(self._pending)):
            raise RuntimeError(
                f"Repeat the interrupted write to {self.address.name} first."
            )
        self.finish_interrupted()
        current_df = self.read().withColumn(
            "_folder", self._folder_value(self._partition)
        )
        all_versions_df = self._spark.table(self.address.name)
        partition_stats_df = all_versions_df.groupBy(
            F.col(self._partition).alias("_folder")
        ).agg(F.expr("min(commit_id) != max(commit_id) AS is_mixed"))
        target_partitions_df = prepare_join_side(
            partition_stats_df.filter("is_mixed").select("_folder")
        )
        self._rewrite(
            null_safe_semi_join(current_df, target_partitions_df),
            generate_unique_name("compaction"),
        )

        # A partition that only had deletes isn't rewritten, so its tombstones must be kept.
        def prune_tombstones(
            tombstones_df: DataFrame, placeholder_df: DataFrame
        ) -> DataFrame:
            self._spark.catalog.refreshTable(self.address.name)
            stored_df = self._spark.sql(PartitionedTable._query(self)).select(
                *self._version
            )
            retained_df = null_safe_semi_join(
                stored_df, tombstones_df.drop("part")
            ).withColumn("part", F.lit(0))
            return retained_df.unionByName(placeholder_df, allowMissingColumns=True)

        placeholder_df = self._spark.range(1).select(F.lit(0).alias("part"))
        self._retired.merge(
            placeholder_df, prune_tombstones, generate_unique_name("compaction")
        )

    def _query(self) -> str:
        join_condition = " AND ".join(
            f"stored.{name} <=> retired.{name}" for name in self._version
        )
        return f"""SELECT * FROM ({super()._query()}) AS stored
            LEFT ANTI JOIN {self._retired.address.name} AS retired ON {join_condition}"""

    def _pinned(self, rows: DataFrame) -> DataFrame:
        with tune_for_many_partitions(self._spark):
            return truncate_lineage(rows)

    def _rows_of(self, keys: DataFrame) -> DataFrame:
        lookup_cols = dict.fromkeys([*self._key, self._partition])
        return self.matching(keys.select(*lookup_cols), along=self._columns[0])

    def _awaits(self, commit_id: str, then: CommitCallback | None) -> bool:
        self.finish_interrupted(then)
        return not self.is_done(commit_id)

    def _commit(
        self, commit: Commit, commit_id: str, then: CommitCallback | None
    ) -> None:
        added_df = self._laid_out(
            commit.added.withColumn("commit_id", F.lit(commit_id))
        )
        tombstones_df = (
            commit.retired.select(*self._version)
            .distinct()
            .withColumn("part", F.lit(0))
        )
        with self._files.scratch_folder(self._pending, commit_id) as folder:
            writes = [
                partial(
                    added_df.write.parquet,
                    f"{folder}/added",
                    partitionBy=self._partition,
                ),
                partial(
                    tombstones_df.write.parquet, f"{folder}/retired", partitionBy="part"
                ),
            ]
            if then is not None:
                writes.append(
                    partial(commit.effects.write.parquet, f"{folder}/effects")
                )
            with tune_for_many_partitions(added_df.sparkSession):
                run_concurrently(self._spark, *writes)
            self._files.mark_complete(folder)
            self._publish(folder, commit_id, then)

    def _publish(
        self, folder: str, commit_id: str, then: CommitCallback | None
    ) -> None:
        """Publish rows before tombstones: readers may briefly see duplicates but never miss a key."""
        self.adopt_files(f"{folder}/added")
        self._retired.adopt_files(f"{folder}/retired")
        if then is not None and self._files.exists(f"{folder}/effects"):
            then(self._spark.read.parquet(f"{folder}/effects"), commit_id)
        self.mark_done(commit_id)


def _split_join_candidates(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates for an exact join with ``keys`` and definite non-matches."""
    if n_keys > _MAX_KEYS_PER_WORD * MAX_BROADCAST_ROWS:
        return rows, rows.limit(0)
    return split_by_bloom_filter(rows, keys, MAX_BROADCAST_ROWS)


def _build_in_filter(
    keys: DataFrame, column: str, hex_values: set[str | None]
) -> Column:
    data_type = dict(keys.dtypes)[column]
    literals = [
        f"CAST(string(X'{value}') AS {data_type})" for value in hex_values - {None}
    ]
    in_filter = F.expr(f"{column} IN ({', '.join(literals)})" if literals else "false")
    return in_filter | F.isnull(column) if None in hex_values else in_filter


def _build_range_filter(
    column: str, spans: list[tuple], to_literal: Callable[[int], str]
) -> Column:
    """Build a filter that covers all ``spans`` with a few ranges, excluding the widest gaps.

    Every scanned row is checked against the ranges, so gaps that would prune few rows are merged.
    """
    sorted_spans = sorted(span for span in spans if span[0] is not None)
    predicates = ["false" if len(sorted_spans) == len(spans) else f"{column} IS NULL"]
    if sorted_spans:
        gaps, max_high = [], sorted_spans[0][0]
        for low, high in sorted_spans:
            if low > max_high + 1:
                gaps.append((max_high, low))
            max_high = max(max_high, high)
        widest_gaps = nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        covered_width = (
            max_high
            - sorted_spans[0][0]
            - sum(end - start for start, end in widest_gaps)
        )
        excluded_gaps = sorted(
            gap
            for gap in widest_gaps
            if gap[1] - gap[0] >= covered_width * _MIN_GAP_SHARE
        )
        bounds = map(
            to_literal,
            [
                sorted_spans[0][0],
                *(bound for gap in excluded_gaps for bound in gap),
                max_high,
            ],
        )
        predicates += [
            f"{column} >= {low} AND {column} <= {next(bounds)}" for low in bounds
        ]
    return F.expr(" OR ".join(predicates))

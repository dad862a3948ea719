"""Read and write Parquet directories on any file system that Spark supports."""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.session import fallback_settings, generate_unique_name

_SUCCESS_MARKER = "_SUCCESS"


class Files:
    """Wrapper around the Hadoop FileSystem API for file operations the DataFrame API lacks."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path that includes the file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` as an absolute, percent-encoded URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_complete(self, directory: str) -> bool:
        """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed write."""
        return self.exists(f"{directory}/{_SUCCESS_MARKER}")

    def mark_complete(self, directory: str) -> None:
        """Create the ``_SUCCESS`` marker, since some output committers don't write one."""
        self.touch(f"{directory}/{_SUCCESS_MARKER}")

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            path.getName() for path in self._paths_of(fs.listStatus(hadoop_path))
        )

    def values_in(self, directory: str, column: str) -> list[str]:
        """Return the values of the ``column=value`` partitions in ``directory``."""
        entries = (name.partition("=") for name in self.names_in(directory))
        return [unquote(value) for name, _, value in entries if name == column]

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they don't exist."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty file if it doesn't exist."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        parent_dir = path.rpartition("/")[0]
        temp_path = generate_unique_name(f"{parent_dir}_drafts/draft")
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path)
        stream.write(text.encode())
        stream.close()
        self.make_folder(parent_dir)
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_contents(self, source: str, destination: str) -> None:
        """Move the contents of ``source`` into ``destination``, which need not exist yet."""
        fs, dest_path = self._resolve(destination)
        if not fs.exists(dest_path):
            self.move(source, destination)
            return
        for path in self._paths_of(fs.listStatus(self._new_path(source))):
            if not fs.rename(path, self._new_path(dest_path, path.getName())):
                raise OSError(f"Could not move {path} to {destination}.")

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory into an existing directory on the same file system."""
        fs, dest_path = self._resolve(destination)
        if not fs.rename(self._new_path(source), dest_path):
            raise OSError(f"Could not move {source} to {destination}.")

    @contextmanager
    def scratch_folder(self, parent_dir: str, prefix: str) -> Iterator[str]:
        """Yield a new temporary directory named with ``prefix``, and delete it on success.

        On failure the directory is kept so that a retry can recover from it.
        """
        fs, hadoop_path = self._resolve(f"{parent_dir}/{generate_unique_name(prefix)}")
        fs.mkdirs(hadoop_path)
        yield hadoop_path.toString()
        fs.delete(hadoop_path, True)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def tune_for_many_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for jobs where partition count matters as much as data volume.

    Small writes to hundreds of partitions use all cores instead of one, and partition discovery
    runs one task per core instead of one per directory. The many small files are packed into a
    few evenly sized read tasks.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    return fallback_settings(spark, settings)


def range_partition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that a partitioned write is balanced across tasks.

    A small partition becomes one file. A skewed one is split and sorted by the first three
    non-partition columns, which also enables data skipping. Partitions are ordered by hash so
    that consecutive tiny ones aren't all assigned to the same task.
    """
    sort_cols = [
        *partition_by,
        *[name for name in df.columns if name not in partition_by][:3],
    ]
    return df.repartitionByRange(
        F.xxhash64(*partition_by), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def write_partitioned(
    df: DataFrame, directory: str, partition_by: Sequence[str]
) -> None:
    """Write partitioned Parquet, overwriting only the partitions present in ``df``."""
    with tune_for_many_partitions(df.sparkSession):
        _overwrite_partitions(
            range_partition_for_write(df, partition_by),
            directory,
            partition_by,
            "parquet",
        )


def append_idempotent(
    df: DataFrame, directory: str, batch_id: str, file_format: str = "parquet"
) -> None:
    """Append rows as partition ``batch=<batch_id>``. A retry overwrites it, avoiding duplicates."""
    _overwrite_partitions(
        df.withColumn("batch", F.lit(batch_id)), directory, ["batch"], file_format
    )


def _overwrite_partitions(
    df: DataFrame, directory: str, partition_by: Sequence[str], file_format: str
) -> None:
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(directory, format=file_format, mode="overwrite")


def append_with_sequence(
    spark: SparkSession,
    directory: str,
    batch_id: str,
    sequence_col: str,
    build_batch: Callable[[dict[int, int]], DataFrame],
    group_col: str | None = None,
) -> None:
    """Append a batch whose ``sequence_col`` continues from the directory's high-water marks.

    ``build_batch`` receives the highest sequence number so far for each value of ``group_col``,
    or under the key 0 if there is no grouping. Each batch records these in its commit marker, so
    earlier batches are never scanned. A batch that is already committed is skipped.

    Raises:
        RuntimeError: If another batch was interrupted, since their sequence numbers would collide.
    """
    fs = Files(spark)
    if fs.exists(_get_commit_marker_path(directory, batch_id)):
        return
    # Batches are logged in start order. Binary search finds the end of the log without listing it.
    log_index = bisect_left(
        range(1 << 32), True, key=lambda n: not fs.exists(f"{directory}/_turns/{n}")
    )
    last_batch_id, high_water_marks = (
        json.loads(fs.read_text(f"{directory}/_turns/{log_index - 1}"))
        if log_index
        else (batch_id, [])
    )
    if last_batch_id != batch_id:
        if not fs.exists(_get_commit_marker_path(directory, last_batch_id)):
            raise RuntimeError(
                f"Repeat the interrupted write of {last_batch_id} to {directory} first."
            )
        high_water_marks = json.loads(
            fs.read_text(_get_commit_marker_path(directory, last_batch_id))
        )
    batch_df = build_batch(dict(high_water_marks))
    fs.write_text(
        f"{directory}/_turns/{log_index}", json.dumps([batch_id, high_water_marks])
    )
    append_idempotent(batch_df, directory, batch_id)

    high_water_marks = dict(high_water_marks)
    schema = ", ".join(
        f"{name} BIGINT" for name in filter(None, [sequence_col, group_col])
    )
    written_df = read_batch(spark, directory, schema, batch_id)
    for group, batch_max in (
        written_df.groupBy(group_col or F.lit(0).alias("only"))
        .max(sequence_col)
        .collect()
    ):
        high_water_marks[group] = max(batch_max, high_water_marks.get(group, batch_max))
    fs.write_text(
        _get_commit_marker_path(directory, batch_id),
        json.dumps(list(high_water_marks.items())),
    )


def is_batch_committed(spark: SparkSession, directory: str, batch_id: str) -> bool:
    """Return whether ``append_with_sequence`` has committed this batch."""
    return Files(spark).exists(_get_commit_marker_path(directory, batch_id))


def _get_commit_marker_path(directory: str, batch_id: str) -> str:
    return f"{directory}/_finished/{quote(batch_id, safe='')}"


def read_folder(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Read a Parquet directory. The explicit schema allows an empty directory to be read too."""
    return (
        spark.read.schema(schema)
        .parquet(directory)
        .select(*StructType.fromDDL(schema).names)
    )


def read_batch(
    spark: SparkSession, directory: str, schema: str, batch_id: str
) -> DataFrame:
    """Read a single batch written by ``append_idempotent``."""
    df = read_folder(spark, directory, f"{schema}, batch STRING")
    return df.filter(F.col("batch") == batch_id).drop("batch")


def materialize_batch(df: DataFrame, directory: str, batch_id: str) -> DataFrame:
    """Write a batch with ``append_idempotent`` and read it back to avoid recomputation."""
    append_idempotent(df, directory, batch_id)
    return read_batch(df.sparkSession, directory, df.schema.toDDL(), batch_id)

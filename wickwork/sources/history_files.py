"""Read and archive vendor CSV downloads, one row per file: ``file_id``, ``symbol``, ``content``."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.landing import with_symbol, union_feeds
from wickwork.operators.ordering import with_global_row_number
from wickwork.session import (
    truncate_lineage,
    prepare_join_side,
    register_pickle_by_value,
)
from wickwork.sources.files import Files

register_pickle_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_history(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read the files for one ``symbol``, or all files under ``<path>/symbol=<ticker>/``.

    File ids start at 1 and follow path order, so name newer downloads to sort after older ones.
    """
    if symbol is None:
        files_df = _read_binary_files(
            spark, path, f"{_BINARY_FILE_SCHEMA}, symbol STRING"
        )
    else:
        files_df = with_symbol(
            _read_binary_files(spark, path, _BINARY_FILE_SCHEMA), symbol
        )
    file_ids_df = with_global_row_number(
        files_df.select("path"), ["path"], "file_id", start=1
    )
    return files_df.join(prepare_join_side(file_ids_df), "path").select(
        "file_id", "symbol", "content"
    )


def archive_downloads(downloads_df: DataFrame, archive_dir: str) -> DataFrame:
    """Write each ``content`` unchanged to ``<archive_dir>/<file_id>.csv`` and read the files back.

    Null content produces no file and is returned as null. Spark's writers can't write raw bytes,
    so the directory must be on a file system that pyarrow supports.
    """
    fs = Files(downloads_df.sparkSession)
    fs.make_folder(archive_dir)
    uri = fs.uri(archive_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"], batch["content"], strict=True
            ):
                if content.is_valid:
                    with arrow_fs.open_output_stream(f"{root}/{file_id}.csv") as file:
                        file.write(content.as_buffer())
            n_bytes = pc.binary_length(batch["content"]).cast(pa.int64())
            yield batch.drop_columns("content").append_column("n_bytes", n_bytes)

    files_df = downloads_df.select("file_id", "symbol", "content")
    manifest_df = truncate_lineage(
        files_df.mapInArrow(
            write_files, "file_id BIGINT, symbol STRING, n_bytes BIGINT"
        )
    )
    contents_df = _read_binary_files(
        downloads_df.sparkSession, archive_dir, _BINARY_FILE_SCHEMA
    ).select(
        F.substring_index("_metadata.file_name", ".", 1)
        .cast("bigint")
        .alias("file_id"),
        "content",
    )
    non_empty_df = contents_df.join(
        prepare_join_side(manifest_df.filter("n_bytes > 0")), "file_id"
    )
    # Spark's reader skips empty files, so rebuild those rows from the manifest.
    empty_df = manifest_df.filter("zeroifnull(n_bytes) = 0").withColumn(
        "content", F.when(F.isnotnull("n_bytes"), F.lit(b""))
    )
    return union_feeds(empty_df, non_empty_df).drop("n_bytes")


def _read_binary_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.format("binaryFile").schema(schema).load(path)

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.session import prepare_join_side, get_checkpoint_dir, generate_unique_name

# A row can be several megabytes, so the writer must check the row group size after every row.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def document_key(doc_id: Column, hashed_text: Column) -> Column:
    """Build a non-null join key shared only by rows with the same id and text."""
    return F.struct(doc_id.cast("long").alias("doc_id"), hashed_text.alias("text_hash"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on id and text hash, keeping all ``docs`` columns."""
    exclusion_key = document_key(F.col("doc_id"), F.col("text_hash"))
    keys = prepare_join_side(exclusions.select(exclusion_key.alias("key")).distinct())
    doc_key = document_key(docs["doc_id"], text_hash(docs["text"]))
    return docs.join(keys, doc_key == keys["key"], "left_anti")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Stage large rows as Parquet so they are computed once and readers can prune columns."""
    spark = df.sparkSession
    path = new_staging_path(spark, prefix)
    writer = df.write.options(**LARGE_ROW_PARQUET_OPTIONS).option(
        "parquet.compression.codec.zstd.level", "1"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, making Spark evaluate ``value`` once instead of per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of a text, for use as a fixed-size join key."""
    return F.unhex(F.sha2(text, 256))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def in_blocks(
    texts: DataFrame, n_bytes: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Hash each row to a ``block`` of about ``block_bytes``; return the rows and block count."""
    n_blocks = max(n_bytes // block_bytes, get_shuffle_partitions(texts.sparkSession))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    return texts.withColumn("block", block), n_blocks


def deduplicate_documents(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return one full ``row`` struct per ``key`` (a ``document_key``) and ``extra_keys``.

    Duplicates are combined map-side, before the shuffle. Ties are broken on the remaining
    columns, so the result is deterministic.
    """
    key = document_key(F.col("doc_id"), text_hash()).alias("key")
    row = F.struct("*")
    representative = F.min_by(row, row.dropFields("text").cast("string"))
    return docs.groupBy(key, *extra_keys).agg(representative.alias("row"))

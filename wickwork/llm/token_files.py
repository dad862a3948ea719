"""Write and read a corpus as a single ordered stream of Huffman-coded token ids.

The bit streams are stored in Parquet files, so Spark commits them atomically on any file system.

``code/``
    Each ``token_id`` and its code ``length``, which define the canonical Huffman code.
``segments/``
    Runs of whole documents in stream order: their ``shard``, their token offset within the shard
    (``first``), their ``doc_ids`` and ``doc_lengths``, the encoded ``bits``, and a bit offset
    (``checkpoints``) for every ``block_tokens`` ids. Decoding can start at any checkpoint.
``shards/``
    Each ``shard`` and its token offset in the stream (``shard_start``). Written last.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    listed,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from wickwork.llm.encoding import SharedTokenizer
from wickwork.llm.frames import LARGE_ROW_PARQUET_OPTIONS, materialize
from wickwork.llm.huffman import HuffmanCode, limited_code_lengths
from wickwork.operators.ordering import before
from wickwork.session import prepare_join_side

SEGMENT_TOKENS = 1 << 16

_CODE_SCHEMA = "token_id BIGINT, length INT"
_SHARD_SCHEMA = "shard INT, shard_start BIGINT"
_SEGMENT_SCHEMA = (
    "shard INT, first BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, "
    "block_tokens BIGINT, checkpoints ARRAY<BIGINT>, bits BINARY"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    order: Sequence[Column | str] = ("doc_id",),
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write them to a new folder in ``order``.

    Null or empty text is stored as just the end id, and texts are never truncated. Duplicate rows
    are preserved. Nulls sort first, and ties are broken by ``doc_id`` and a hash of the text, so
    the stream is deterministic. Other columns are ignored, and empty input produces files with no
    documents.

    Args:
        docs: Rows of ``doc_id`` and ``text``.
        folder: The output directory. Existing data is never overwritten.
        tokenizer_path: Path to a JSON file in the ``tokenizers`` library's format.
        end_id: The end-of-document token id.
        order: Columns of ``docs`` to sort the stream by, ascending.
        max_code_bits: Maximum code length. The decoding table has ``2 ** max_code_bits`` entries.
        block_tokens: The number of tokens between checkpoints.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    vocab_size = max(tokenizer.n_ids, end_id + 1)
    id_dtype = np.uint16 if vocab_size <= 1 << 16 else np.uint32
    sort_keys = [
        *(F.col(key) if isinstance(key, str) else key for key in order),
        F.col("doc_id"),
    ]
    # The last key only breaks ties between duplicates, so a skewed key can span several shards.
    sort_keys += [F.xxhash64("text"), F.monotonically_increasing_id()]
    sort_columns = {f"place_{i}": key for i, key in enumerate(sort_keys)}
    texts = docs.select(
        *(key.alias(name) for name, key in sort_columns.items()),
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    tokenized = materialize(_tokenize(texts, tokenizer, end_id, id_dtype), "token_ids")

    code_lengths = limited_code_lengths(
        _global_counts(tokenized, vocab_size), max_code_bits
    )
    used_ids = np.flatnonzero(code_lengths)
    code_table = pa.table(
        {"token_id": used_ids, "length": code_lengths[used_ids].astype(np.int32)}
    )
    spark.createDataFrame(code_table, _CODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/code"
    )

    sorted_docs = (
        tokenized.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
    )
    segments = _compress_segments(
        sorted_docs, HuffmanCode(code_lengths), id_dtype, block_tokens
    )
    segments.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{folder}/segments", compression="none"
    )
    _shard_starts(_read_part(spark, folder, "segments", _SEGMENT_SCHEMA)).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is binary, with one little-endian unsigned 32-bit integer per token.
    """
    code_table = _read_part(spark, folder, "code", _CODE_SCHEMA).toArrow()
    token_ids = code_table["token_id"].to_numpy()
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    code_lengths[token_ids] = code_table["length"].to_numpy()
    code = HuffmanCode(code_lengths)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "bits"):
            yield from _decode_segments(batch, code)

    shards = prepare_join_side(_read_part(spark, folder, "shards", _SHARD_SCHEMA))
    segments = _read_part(spark, folder, "segments", _SEGMENT_SCHEMA).join(
        shards, "shard"
    )
    return segments.withColumn(
        "start", F.col("shard_start") + F.col("first")
    ).mapInArrow(decompress, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")


def _read_part(spark: SparkSession, folder: str, subdir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{subdir}")


def _tokenize(
    texts: DataFrame, tokenizer: SharedTokenizer, end_id: int, id_dtype: type
) -> DataFrame:
    """Replace ``text`` with packed ``ids``, with batch token counts in each first row's ``tally``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, budget=4 << 20):
            ids, offsets = tokenizer.encoder().encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            counts = np.bincount(ids)
            used_ids = np.flatnonzero(counts)
            histogram = pa.StructArray.from_arrays(
                [used_ids, counts[used_ids]], ["token_id", "n"]
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "ids", pack_arrays(ids, offsets + np.arange(len(offsets)))
                )
                .append_column(
                    "tally",
                    listed(histogram, np.r_[0, np.full(len(batch), len(used_ids))]),
                )
            )

    added_fields = "ids BINARY, tally ARRAY<STRUCT<token_id: BIGINT, n: BIGINT>>"
    return texts.mapInArrow(
        tokenize, f"{texts.drop('text').schema.toDDL()}, {added_fields}"
    )


def _global_counts(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    totals = (
        tokenized.select(F.inline("tally"))
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, total in totals.collect():
        counts[token_id] = total
    return counts


def _compress_segments(
    sorted_docs: DataFrame, code: HuffmanCode, id_dtype: type, block_tokens: int
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in rebatch_by_bytes(
            batches, "ids", SEGMENT_TOKENS * np.dtype(id_dtype).itemsize
        ):
            ids, offsets = unpack_arrays(batch["ids"], id_dtype)
            bits, checkpoints = code.encode(ids, block_tokens)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "first": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": listed(batch["doc_id"], [0, len(batch)]),
                    "doc_lengths": listed(np.diff(offsets), [0, len(batch)]),
                    "block_tokens": [block_tokens],
                    "checkpoints": listed(checkpoints, [0, len(checkpoints)]),
                    "bits": [bits],
                }
            )
            token_offset += len(ids)

    return sorted_docs.mapInArrow(compress, _SEGMENT_SCHEMA)


def _shard_starts(segments: DataFrame) -> DataFrame:
    """Compute each shard's token offset in the stream.

    The unpartitioned window processes only one row per sort task, regardless of corpus size.
    """
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    start_offset = F.zeroifnull(F.sum("n_tokens").over(before(Window.orderBy("shard"))))
    return shard_sizes.select("shard", start_offset.alias("shard_start"))


def _decode_segments(
    batch: pa.RecordBatch, code: HuffmanCode
) -> Iterator[pa.RecordBatch]:
    """Decode the blocks of all segments at once and yield one batch of documents per segment."""
    bits, byte_offsets = flatten_bytes(batch["bits"])
    n_blocks = batch["checkpoints"].value_lengths().to_numpy()
    checkpoints = batch["checkpoints"].flatten().to_numpy()
    checkpoints = checkpoints + np.repeat(8 * byte_offsets[:-1], n_blocks)
    blocks = code.decode(bits, checkpoints, batch["block_tokens"][0].as_py())
    for row, segment_blocks in enumerate(
        np.split(blocks, lengths_to_offsets(n_blocks)[1:-1])
    ):
        lengths = batch["doc_lengths"][row].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"][row].values,
                "start": batch["start"][row].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": pack_arrays(
                    segment_blocks.astype("<u4", order="C").ravel(), offsets
                ),
            }
        )

"""Count tokens per document without transferring the tokens out of the Python workers."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.llm.arrays import BATCH_BYTES, rebatch_by_bytes
from wickwork.llm.encoding import SharedTokenizer
from wickwork.llm.frames import select_id_and_text


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one scan without a shuffle.

    Texts are encoded in batches of about ``batch_bytes``, regardless of row count. A longer text is
    split across batches at boundaries that no token spans, so its count is still exact. Only the
    lengths are sent back to the JVM. No special tokens are added; a special token that appears
    literally in a text counts as one token.

    Null text is treated as empty. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, budget=batch_bytes):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": tokenizer.encoder().count(batch["text"], batch_bytes),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )

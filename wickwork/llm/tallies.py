"""Count 64-bit keys across the corpus and return the totals to each block that contains them.

Each block of documents pre-aggregates its keys and packs them into one row per key range, or
*bucket*. Even a hot key is shuffled only once per block, and nothing is broadcast or collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickwork.llm.arrays import pack_arrays, run_start_mask, unpack_arrays

PARTIAL_COUNTS_SCHEMA = "block BIGINT, bucket BIGINT, keys BINARY, counts BINARY"


def tally(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack a block's key counts into one ``PARTIAL_COUNTS_SCHEMA`` row per bucket.

    ``keys`` must be distinct, ascending and uniformly distributed.
    """
    buckets = ((keys >> np.uint64(33)).astype(np.int64) * n_buckets) >> 31
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(bucket_starts), block_id, np.int64),
            "bucket": buckets[bucket_starts],
            "keys": pack_arrays(keys, offsets),
            "counts": pack_arrays(counts.astype(np.uint32), offsets),
        }
    )


def sum_counts_by_key(partial_counts: DataFrame) -> DataFrame:
    """Return each distinct ``key``, as a signed integer, with its ``total`` across all blocks."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_bucket_counts(bucket)
        return pa.table({"key": keys.view(np.int64), "total": totals})

    return partial_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, "key BIGINT, total BIGINT"
    )


def replies(partial_counts: DataFrame) -> DataFrame:
    """Return the corpus-wide ``totals`` for the keys in each row of partial counts."""

    def attach_totals(bucket: pa.Table) -> pa.Table:
        _, totals, key_indices = _sum_bucket_counts(bucket)
        _, offsets = unpack_arrays(bucket["counts"], np.uint32)
        packed_totals = pack_arrays(totals[key_indices], offsets)
        return bucket.select(["block", "bucket"]).append_column("totals", packed_totals)

    schema = "block BIGINT, bucket BIGINT, totals BINARY"
    return partial_counts.groupBy("bucket").applyInArrow(attach_totals, schema)


def totals_in_key_order(block_totals: pa.Table) -> np.ndarray:
    """Unpack one block's totals from ``replies``, in the order of the keys passed to ``tally``."""
    return unpack_arrays(block_totals.sort_by("bucket")["totals"], np.int64)[0]


def _sum_bucket_counts(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, key_indices = np.unique(
        unpack_arrays(bucket["keys"], np.uint64)[0], return_inverse=True
    )
    totals = np.bincount(key_indices, unpack_arrays(bucket["counts"], np.uint32)[0])
    return keys, totals.astype(np.int64), key_indices

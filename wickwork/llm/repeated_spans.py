"""Exact substring deduplication, using a suffix ordering built by prefix-free parsing.

1. Parse blocks of documents into phrases and count each phrase across the corpus.
2. Prune suffixes with a unique phrase in their leading bytes. These can't repeat, and are the
   majority. Group the rest into runs and partition by core, so equal suffixes share a bucket.
3. In each bucket, combine the suffix orders of the dictionary and the parse into the corpus suffix
   order, and mark suffixes whose common prefix with a neighbour reaches the required depth.
4. Shuffle the marks back to their blocks and remove the covered bytes.

See ``prefix_free`` for terminology. To avoid skew, duplicate texts are parsed only once, runs are
deduplicated within each block, and runs of a hot phrase are partitioned by individual suffix.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    flatten_bytes,
    listed,
    lengths_to_offsets,
    parent_indices,
    pack_arrays,
    ranges,
)
from wickwork.llm.frames import digest, select_id_and_text, in_blocks
from wickwork.llm.prefix_free import (
    ParseParams,
    digest_slices,
    find_triggers,
    phrase_hashes,
    find_repeated_suffixes,
)
from wickwork.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    replies,
    tally,
    totals_in_key_order,
)
from wickwork.session import truncate_lineage, prepare_join_side

_RUN_SCHEMA = (
    "bucket BIGINT, head BINARY, core BINARY, tail BINARY, twin BOOLEAN, "
    "anchors ARRAY<BIGINT>, block BIGINT"
)
_MARK_SCHEMA = "block BIGINT, anchors ARRAY<BIGINT>, mask BIGINT"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    block_bytes: int = 4 << 20,
    crowd: int = 100_000,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes``.

    Texts are compared as UTF-8. All occurrences are removed, including overlapping ones and those
    within a single document. Substrings never cross document boundaries, and are compared by their
    bytes or by 128-bit digests.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as copies of
    each other. Every input row produces one output row, including duplicates and rows with null
    ids. Extra columns are ignored, and empty input gives an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a repeat to remove; must be at least 13.
        block_bytes: Approximate number of bytes a task parses at once.
        crowd: Skew threshold: the phrase count above which its runs are spread across buckets.
            Does not affect the results.

    Returns:
        ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``[start, end)`` ranges, and the
        ``kept`` bytes. Removing a span may split a multi-byte character.
    """
    params = ParseParams(min_bytes)
    resolved_df, to_parse_df, n_bytes = _split_short_and_duplicate_texts(
        select_id_and_text(docs), min_bytes
    )
    blocks_df, n_blocks = in_blocks(to_parse_df, n_bytes, block_bytes)

    def count_phrases(rows: pa.Table) -> pa.Table:
        block = _Block.of(rows)
        hashes = phrase_hashes(block.data, find_triggers(block.data, params), params)
        return tally(block.number, *np.unique(hashes, return_counts=True), n_blocks)

    def partition_runs(rows: pa.Table, counts: pa.Table) -> pa.Table:
        block = _Block.of(rows)
        runs = _find_candidate_runs(block, totals_in_key_order(counts), params)
        return _bucket_runs(block, runs, params, n_blocks, crowd)

    def mark_repeats(runs: pa.Table) -> pa.Table:
        masks = find_repeated_suffixes(runs, params).view(np.int64)
        marks = runs.select(["block", "anchors"]).append_column("mask", pa.array(masks))
        return marks.filter(
            (masks != 0) & (pc.list_value_length(runs["anchors"]).to_numpy() > 0)
        )

    def remove_spans(rows: pa.Table, marks: pa.Table) -> pa.Table:
        return _remove_marked_spans(_Block.of(rows), marks, params)

    by_block = blocks_df.groupBy("block")
    counts = replies(by_block.applyInArrow(count_phrases, PARTIAL_COUNTS_SCHEMA))
    runs = by_block.cogroup(counts.groupBy("block")).applyInArrow(
        partition_runs, _RUN_SCHEMA
    )
    marks = runs.groupBy("bucket").applyInArrow(mark_repeats, _MARK_SCHEMA)
    deduped_df = by_block.cogroup(marks.groupBy("block")).applyInArrow(
        remove_spans, _RESULT_SCHEMA
    )
    return deduped_df.unionByName(resolved_df)


class _Block(NamedTuple):
    """A block's rows, sorted identically in every stage, and their concatenated text bytes."""

    number: int
    rows: pa.Table
    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows["block"][0].as_py(), rows, *flatten_bytes(rows["text"]))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


class _Runs(NamedTuple):
    """The start, anchor and end offsets of each run, and the corpus count of its anchor phrase."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*(field[selection] for field in self))


def _split_short_and_duplicate_texts(
    docs: DataFrame, min_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Separate out short texts, which are unchanged, and long duplicates, which are fully removed.

    Returns their result rows, the distinct long texts to parse, and those texts' total bytes.
    """
    n_bytes = F.octet_length("text").cast("long")
    hashed_df = docs.withColumns({"digest": digest("text"), "n_bytes": n_bytes})
    is_long = F.col("n_bytes") >= min_bytes
    is_duplicate = F.col("copied")
    distinct_df = truncate_lineage(
        hashed_df.filter(is_long)
        .groupBy("digest", "n_bytes")
        .agg(F.count("*").alias("n_rows"), F.min("doc_id").alias("first_id"))
    )
    duplicates_df = prepare_join_side(distinct_df.filter("n_rows > 1").drop("n_bytes"))
    flagged_df = hashed_df.join(duplicates_df, "digest", "left").withColumn(
        "copied", F.isnotnull("n_rows")
    )
    needed_text = F.when(
        ~is_duplicate | F.equal_null("doc_id", "first_id"), F.col("text")
    ).alias("text")
    short_or_duplicate_df = truncate_lineage(
        flagged_df.filter(is_duplicate | ~is_long).select(
            "doc_id", needed_text, "copied", "n_bytes"
        )
    )
    resolved_df = short_or_duplicate_df.selectExpr(
        *("doc_id", "n_bytes"),
        "IF(copied, array(struct(0L AS start, n_bytes AS end)), array()) AS spans",
        "IF(copied, X'', binary(text)) AS kept",
    )
    unique_df = flagged_df.filter(is_long & ~is_duplicate).select(
        "doc_id", "text", "copied"
    )
    representatives_df = (
        short_or_duplicate_df.filter("copied AND text IS NOT NULL")
        .drop("n_bytes")
        .distinct()
    )
    return (
        resolved_df,
        unique_df.union(representatives_df),
        distinct_df.agg(F.sum("n_bytes")).first()[0] or 0,
    )


def _find_candidate_runs(
    block: _Block, dictionary_counts: np.ndarray, params: ParseParams
) -> _Runs:
    """Find runs of suffixes that reach the full depth without containing a unique phrase."""
    triggers = find_triggers(block.data, params)
    _, phrase_ids = np.unique(
        phrase_hashes(block.data, triggers, params), return_inverse=True
    )
    counts = dictionary_counts[phrase_ids]
    anchors = triggers[:-1]
    unique_phrase_limits = np.where(
        counts == 1, triggers[1:] + params.window - 1, len(block.data)
    )
    end_limits = np.minimum.accumulate(unique_phrase_limits[::-1])[::-1]
    row_indices = block.row_at(anchors)
    starts = np.maximum(np.append(0, anchors + 1)[:-1], block.offsets[row_indices])
    ends = np.minimum.reduce(
        [anchors + params.depth, end_limits, block.offsets[row_indices + 1]]
    )
    return _Runs(starts, anchors, ends, counts).take(starts + params.depth <= ends)


def _bucket_runs(
    block: _Block, runs: _Runs, params: ParseParams, n_buckets: int, crowd: int
) -> pa.Table:
    """Return the block's distinct runs as ``_RUN_SCHEMA`` rows, bucketed by core digest.

    A run duplicated within the block (``twin``) is already known to repeat. It is sent to its core
    bucket without anchors, only so other runs can match it. Its anchors are emitted in a second
    row, bucketed by block number.
    """
    run_digests = _as_binary(digest_slices(block.data, runs.starts, runs.ends))
    codes = pc.dictionary_encode(run_digests).indices.to_numpy()
    sort_order = np.argsort(codes, kind="stable")
    run_counts = np.bincount(codes)
    distinct_runs = runs.take(sort_order[lengths_to_offsets(run_counts)[:-1]])
    is_duplicate = run_counts > 1

    def bucket_by_core(
        parts: dict[str, pa.Array], anchors: np.ndarray, duplicate_mask: np.ndarray
    ) -> dict:
        buckets = np.frombuffer(flatten_bytes(parts["core"])[0], "<i8")[::2] % n_buckets
        anchor_lists = listed(
            anchors[~duplicate_mask], lengths_to_offsets(~duplicate_mask)
        )
        return {
            "bucket": buckets,
            **parts,
            "twin": duplicate_mask,
            "anchors": anchor_lists,
        }

    is_hot = distinct_runs.counts > crowd
    normal_runs = distinct_runs.take(~is_hot)
    hot_runs = distinct_runs.take(is_hot)
    n_suffixes = hot_runs.ends - hot_runs.starts - params.depth + 1
    suffix_starts = ranges(hot_runs.starts, n_suffixes)
    tables = [
        bucket_by_core(
            _extract_run_parts(block.data, normal_runs, params),
            normal_runs.anchors,
            is_duplicate[~is_hot],
        ),
        bucket_by_core(
            _extract_single_suffix_parts(block.data, suffix_starts, params),
            suffix_starts,
            np.repeat(is_duplicate[is_hot], n_suffixes),
        ),
        {
            "bucket": np.full(is_duplicate.sum(), block.number),
            **_extract_run_parts(block.data, distinct_runs.take(is_duplicate), params),
            "twin": is_duplicate[is_duplicate],
            "anchors": listed(
                runs.anchors[sort_order], lengths_to_offsets(run_counts)
            ).filter(is_duplicate),
        },
    ]
    rows = pa.concat_tables(map(pa.table, tables)).combine_chunks()
    return rows.append_column("block", pa.array(np.full(len(rows), block.number)))


def _extract_run_parts(
    data: bytes, runs: _Runs, params: ParseParams
) -> dict[str, pa.Array]:
    core_ends = runs.anchors + params.core
    return {
        "head": _pack_slices(data, runs.starts, runs.anchors),
        "core": _as_binary(digest_slices(data, runs.anchors, core_ends)),
        "tail": _pack_slices(data, core_ends, runs.ends),
    }


def _extract_single_suffix_parts(
    data: bytes, starts: np.ndarray, params: ParseParams
) -> dict:
    """Build single-suffix runs. The core covers the full depth, so the tail is a constant."""
    return {
        "head": pa.repeat(b"", len(starts)),
        "core": _as_binary(digest_slices(data, starts, starts + params.depth)),
        "tail": pa.repeat(bytes(params.reach), len(starts)),
    }


def _as_binary(values: np.ndarray) -> pa.Array:
    return pack_arrays(values, np.arange(len(values) + 1))


def _pack_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    slice_bytes = np.frombuffer(data, np.uint8)[ranges(starts, ends - starts)]
    return pack_arrays(slice_bytes, lengths_to_offsets(ends - starts))


def _remove_marked_spans(
    block: _Block, marks: pa.Table, params: ParseParams
) -> pa.Table:
    """Remove a block's marked spans. Omits duplicate texts, which were only needed for matching."""
    anchors = pc.list_flatten(marks["anchors"]).to_numpy()
    masks = marks["mask"].to_numpy()[
        parent_indices(pc.list_value_length(marks["anchors"]).to_numpy())
    ]
    is_repeat_start = np.zeros(len(block.data), bool)
    for offset in range(params.gap):
        is_repeat_start[anchors[masks >> offset & 1 == 1] - offset] = True

    positions = np.flatnonzero(is_repeat_start)
    row_indices = block.row_at(positions)
    is_span_start = (np.diff(positions, prepend=0) > params.depth) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    starts = positions[is_span_start]
    ends = positions[np.roll(is_span_start, -1)] + params.depth
    span_offsets = np.searchsorted(
        row_indices[is_span_start], np.arange(len(block.offsets))
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    text_starts = block.offsets[row_indices[is_span_start]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    result = {
        "doc_id": block.rows["doc_id"],
        "n_bytes": np.diff(block.offsets),
        "spans": listed(spans, span_offsets),
        "kept": pack_arrays(
            np.frombuffer(block.data, np.uint8)[keep_mask], kept_offsets
        ),
    }
    return pa.table(result).filter(pc.invert(block.rows["copied"]))

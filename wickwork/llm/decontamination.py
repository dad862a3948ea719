"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and keeps the minimum of
every w consecutive hashes as a fingerprint. Two texts that share ``w + k - 1`` consecutive words
are guaranteed to share a fingerprint. Document fingerprints are joined with benchmark fingerprints;
each candidate is expanded to the full windows in which it was the minimum, then verified by
comparing their words. Finally, overlapping windows are merged into spans.

The corpus is scanned once and never shuffled. A size-bounded Bloom filter discards nearly all
non-matching fingerprints. A saturated filter only passes more false positives to the join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    rebatch_by_bytes,
    listed,
    lengths_to_offsets,
    ranges,
    sliding_minimum,
)
from wickwork.llm.frames import select_id_and_text, text_hash, exclude_documents
from wickwork.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedBatch,
    hash_ngrams,
    tokenize_batch,
)
from wickwork.operators.ordering import before, cumulative_window
from wickwork.session import truncate_lineage

MAX_FILTER_CELLS = 1 << 22  # 64 bits per cell, 32 MB in total

_PROBED_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, n_words BIGINT, "
    "hits ARRAY<STRUCT<fingerprint: BIGINT, words: BINARY, start: BIGINT, end: BIGINT>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Compute the word overlap between each row of ``docs`` and the benchmark items.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    A word matches if it falls within an occurrence of ``window`` consecutive words of an item, or
    of an entire item that is shorter than ``window``.

    Null and empty texts have no words, and long texts are never truncated. Duplicate rows and
    rows with a null ``doc_id`` are scored independently. Items with a null id still match but are
    omitted from ``item_ids``. Other columns are ignored, and either input may be empty.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        window: Minimum length, in words, at which a shared span is guaranteed to be detected.
        min_percent: Minimum percentage of matched words to flag a document as contaminated.

    Returns:
        A DataFrame with ``doc_id``, ``n_words``, ``n_hit`` (matched word count), ``spans`` (maximal
        runs of matched words, with zero-based ``start`` and exclusive ``end``), ``item_ids``
        (sorted strings) and ``contaminated``.
    """
    return _score_contamination(docs, benchmark, window, min_percent).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop contaminated rows from ``docs``, keeping clean texts that share their ids."""
    scored = _score_contamination(docs, benchmark, window, min_percent)
    return exclude_documents(docs, scored.filter("contaminated"))


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    windows = truncate_lineage(_benchmark_windows(benchmark, window))
    probed = truncate_lineage(
        _probe_bloom_filter(docs, windows).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    matches = probed.select("row", F.inline("hits")).join(
        windows, ["fingerprint", "words"]
    )
    n_hit = F.zeroifnull("n_hit")
    return probed.join(_merge_into_spans(matches), "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def winnow(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the fingerprint (minimum k-gram hash) of each window of ``length`` words."""
    ngram_size = length // 2 + 1
    return sliding_minimum(
        hash_ngrams(word_hashes, ngram_size).view(np.int64), length - ngram_size + 1
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark window with its fingerprint and the items containing it."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = tokenize_batch(batch["text"], ALPHANUMERIC_TABLE)
            hashes = words.hashes()
            lengths = np.minimum(words.lengths, window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                item_indices = np.flatnonzero(lengths == length)
                n_windows = words.lengths[item_indices] - length + 1
                starts = ranges(words.offsets[item_indices], n_windows)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            np.repeat(item_indices, n_windows)
                        ),
                        "length": np.full(len(starts), length, np.int64),
                        "fingerprint": winnow(hashes, length)[starts],
                        "words": _join_window_words(words, starts, length),
                    }
                )

    items = benchmark.selectExpr(
        "CAST(item_id AS STRING)", "coalesce(text, '') AS text"
    )
    schema = "item_id STRING, length BIGINT, fingerprint BIGINT, words BINARY"
    return (
        items.mapInArrow(extract_windows, schema)
        .groupBy("length", "fingerprint", "words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _probe_bloom_filter(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's windows whose fingerprints pass the benchmark's Bloom filter."""
    counts_by_length = dict(windows.groupBy("length").count().collect())
    bloom_filter = _build_bloom_filter(windows, sum(counts_by_length.values()))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    lengths = sorted(counts_by_length) or [1]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = tokenize_batch(batch["text"], ALPHANUMERIC_TABLE)
            hits = _extract_candidate_windows(words, lengths, broadcast_filter.value)
            key_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                {**key_columns, "n_words": words.lengths, "hits": hits}
            )

    texts = select_id_and_text(docs).withColumn("text_hash", text_hash())
    return texts.mapInArrow(probe, _PROBED_SCHEMA)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter of 64-bit cells.

    A fingerprint's low 12 bits select two bit positions, and the remaining bits select the cell.
    """
    n_cells = min(1 << (4 * n_windows).bit_length(), MAX_FILTER_CELLS)
    mask_expr = "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(fingerprint >> 6 & 63))"
    cell_masks = (
        windows.groupBy(
            F.shiftright("fingerprint", 12).bitwiseAND(n_cells - 1).alias("cell")
        )
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cell = bloom_filter[(fingerprints >> 12) & (len(bloom_filter) - 1)]
    return (cell >> (fingerprints & 63)) & (cell >> (fingerprints >> 6 & 63)) & 1 == 1


def _extract_candidate_windows(
    words: TokenizedBatch, lengths: Sequence[int], bloom_filter: np.ndarray
) -> pa.Array:
    """For each text, return the full windows whose fingerprints pass the Bloom filter."""
    hashes = words.hashes()
    hit_chunks = []
    index_chunks = []
    for length in lengths:
        fingerprints = winnow(hashes, length)
        starts = np.flatnonzero(_might_contain(bloom_filter, fingerprints))
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        in_bounds = starts + length <= words.offsets[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        local_starts = starts - words.offsets[text_indices]
        fields = [
            fingerprints[starts],
            _join_window_words(words, starts, length),
            local_starts,
            local_starts + length,
        ]
        hit_chunks.append(
            pa.StructArray.from_arrays(fields, ["fingerprint", "words", "start", "end"])
        )
        index_chunks.append(text_indices)
    text_indices = np.concatenate(index_chunks)
    hits = pa.concat_arrays(hit_chunks).take(np.argsort(text_indices))
    return listed(
        hits,
        lengths_to_offsets(np.bincount(text_indices, minlength=len(words.lengths))),
    )


def _join_window_words(
    words: TokenizedBatch, starts: np.ndarray, length: int
) -> pa.Array:
    window_words = words.vocabulary.take(
        words.codes[starts[:, None] + np.arange(length)].ravel()
    )
    return pc.binary_join(
        listed(window_words, length * np.arange(len(starts) + 1)), b" "
    )


def _merge_into_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    is_span_start = F.coalesce(
        F.col("start") > F.max("end").over(before(window_spec)), F.lit(True)
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    return (
        matches.withColumn("opens_span", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens_span").over(cumulative_window(window_spec)))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            item_ids.alias("item_ids"),
        )
    )

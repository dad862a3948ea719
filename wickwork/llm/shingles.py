"""Word shingle sets and their exact intersection sizes, for the texts within a single task."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickwork.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_start_mask,
)
from wickwork.llm.words import hash_ngrams, tokenize_batch

_COLUMN_BATCH_SIZE = 2048


class ShingleSets(NamedTuple):
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``: distinct, ascending 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, n_words: int) -> "ShingleSets":
        """Build sets of shingles of length ``n_words``. A shorter text with any words gives one."""
        words = tokenize_batch(texts)
        # Zero-pad each text so that short texts still produce a full shingle.
        starts = lengths_to_offsets(words.lengths + n_words - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], words.lengths)] = words.hashes()
        n_shingles = np.maximum(words.lengths - n_words + 1, words.lengths > 0)
        hashes = hash_ngrams(padded, n_words)[ranges(starts[:-1], n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][n_shingles > 0]] = True
        return cls(hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def overlaps(self) -> np.ndarray:
        """Return the matrix of intersection sizes. The diagonal counts only shared shingles."""
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        columns = lengths_to_offsets(doc_freqs > 1)[shingle_ids[is_shared]]
        rows = parent_indices(self.sizes)[is_shared]
        n_sets = len(self.sizes)
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
            in_batch = (columns >= batch_start) & (
                columns < batch_start + _COLUMN_BATCH_SIZE
            )
            incidence = np.zeros(
                (n_sets, columns[in_batch].max() - batch_start + 1), np.float32
            )
            incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps

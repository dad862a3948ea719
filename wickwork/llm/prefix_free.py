"""Prefix-free parsing and suffix sorting for the bytes within a single task.

A *trigger* is a byte window whose minimum rolling hash is at its first or last position. This
depends only on the window's content, and any text has a trigger in every ``gap`` positions. A
*phrase* spans from one trigger to the end of the next, so no phrase suffix is a prefix of another.
Corpus suffixes can therefore be compared by the remainder of the phrase they start in, with ties
broken by the following phrases (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

The suffixes that start after one trigger and up to the next, their *anchor*, form a *run*. Up to
the comparison depth, a run has three parts: the ``head`` before the anchor, whose suffixes are
dictionary suffixes; the ``core`` starting at the anchor, which all of the run's suffixes cover; and
the ``tail``, which only the later ones extend into. Core and tail together form the parse suffix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickwork.llm.arrays import flatten_bytes, run_start_mask, sliding_minimum

_HASHED_BYTES = 8
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class ParseParams:
    """Parsing parameters that guarantee a complete phrase in every string of ``depth`` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if self.gap < 2:
            raise ValueError(
                f"Repeats of {self.depth} bytes are too short to hold a phrase."
            )

    @property
    def gap(self) -> int:
        """Maximum distance between triggers, capped so a run's suffixes fit in a 64-bit mask."""
        return min(64, (self.depth - _HASHED_BYTES + 1) // 3)

    @property
    def window(self) -> int:
        """Length of a trigger, which is also the overlap between consecutive phrases."""
        return self.gap + _HASHED_BYTES

    @property
    def reach(self) -> int:
        """Maximum length of a run's head or tail."""
        return self.gap - 1

    @property
    def core(self) -> int:
        """Length of a run's core."""
        return self.depth - self.reach


def find_triggers(data: bytes, params: ParseParams) -> np.ndarray:
    """Return the start offsets of all triggers in ascending order."""
    gap = params.gap
    triggers = [np.empty(0, np.int64)]
    ngrams = np.ndarray(
        max(len(data) - _HASHED_BYTES + 1, 0), "<u8", data, strides=(1,)
    )
    for start in range(0, len(ngrams) - gap, _CHUNK_SIZE):
        mixed = ngrams[start : start + _CHUNK_SIZE + gap] * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (mixed >> np.uint64(32)).astype(np.uint32)
        endpoint_min = np.minimum(hashes[:-gap], hashes[gap:])
        triggers.append(
            start + np.flatnonzero(endpoint_min == sliding_minimum(hashes, gap + 1))
        )
    return np.concatenate(triggers)


def phrase_hashes(data: bytes, triggers: np.ndarray, params: ParseParams) -> np.ndarray:
    """Return the parse: a 64-bit hash of the phrase starting at each trigger except the last."""
    ends = triggers[1:] + params.window
    return np.frombuffer(
        _hash_slices(data, triggers[:-1], ends, xxhash.xxh3_64_digest), "<u8"
    )


def digest_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each slice, used as a fingerprint of its bytes."""
    return np.frombuffer(
        _hash_slices(data, starts, ends, xxhash.xxh3_128_digest), "V16"
    )


def find_repeated_suffixes(runs: pa.Table, params: ParseParams) -> np.ndarray:
    """Return a mask per run, with bit ``n`` set if the suffix at ``anchor - n`` is repeated.

    ``runs`` has the columns ``head``, ``core`` (a digest), ``tail`` and ``twin``, which flags a row
    that represents multiple identical runs. A suffix is repeated if it shares its first ``depth``
    bytes with an adjacent suffix in sorted order.
    """
    parse_order, lcp = _sort_parse_suffixes(runs, params.reach)
    tail_lengths = pc.binary_length(runs["tail"]).to_numpy()[parse_order]
    has_duplicates = runs["twin"].to_numpy()[parse_order]
    masks = np.zeros(len(runs), np.uint64)
    orders = _iter_corpus_orders(runs["head"].take(parse_order), params.reach)
    for offset, (order, dictionary_ranks) in enumerate(orders):
        min_tail_length = params.reach - offset
        parse_ranks = np.cumsum(lcp < min_tail_length)[order]
        matches_previous = ~(
            run_start_mask(dictionary_ranks) | run_start_mask(parse_ranks)
        )
        is_repeated = (
            matches_previous | np.roll(matches_previous, -1) | has_duplicates[order]
        )
        is_repeated &= tail_lengths[order] >= min_tail_length
        masks[parse_order[order[is_repeated]]] |= np.uint64(1 << offset)
    return masks


def _sort_parse_suffixes(
    runs: pa.Table, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array and the longest common prefix (LCP) array of its tails.

    An LCP entry is -1 if the run does not share its core with the previous run.
    """
    order = pc.sort_indices(
        runs, [("core", "ascending"), ("tail", "ascending")]
    ).to_numpy()
    data, offsets = flatten_bytes(runs["tail"].take(order))
    tails = _gather_windows(data + bytes(max_length + 1), offsets[:-1], max_length + 1)
    lengths = np.diff(offsets)
    mismatches = tails[1:] != tails[:-1]
    mismatches[:, max_length] = True
    lcp = np.append(
        -1, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    )
    cores = np.frombuffer(flatten_bytes(runs["core"].take(order))[0], "V16")
    return order.astype(np.int64), np.where(run_start_mask(cores), -1, lcp)


def _iter_corpus_orders(
    heads: pa.ChunkedArray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each offset, yield run indices in corpus suffix order and their dictionary suffix ranks.

    ``heads`` must be in parse suffix order. Each step stable-sorts by one more byte to the left,
    which ranks the next longer dictionary suffixes and preserves parse suffix order for ties.
    """
    data, offsets = flatten_bytes(heads)
    right_aligned = _gather_windows(bytes(max_length) + data, offsets[1:], max_length)
    lengths = np.diff(offsets)
    order = np.arange(len(lengths))
    ranks = np.zeros(len(lengths), np.int64)
    yield order, ranks
    for offset in range(1, max_length + 1):
        in_bounds = lengths[order] >= offset
        order, ranks = order[in_bounds], ranks[in_bounds]
        first_bytes = right_aligned[order, max_length - offset]
        sort_idx = np.argsort(first_bytes, kind="stable")
        order = order[sort_idx]
        ranks = np.cumsum(
            run_start_mask(first_bytes[sort_idx]) | run_start_mask(ranks[sort_idx])
        )
        yield order, ranks


def _gather_windows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), width
    )[starts]


def _hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, hash_fn: Callable[[bytes], bytes]
) -> bytes:
    digests = bytearray()
    for chunk_start in range(0, len(starts), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
        digests += b"".join([hash_fn(data[start:end]) for start, end in bounds])
    return bytes(digests)

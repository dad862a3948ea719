"""Canonical, length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from wickwork.llm.arrays import lengths_to_offsets, run_start_mask

MAX_TABLE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).

    Raises:
        ValueError: If the used ids don't fit in ``max_bits``, or the decoding table would be
            too large.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_TABLE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Can't code {len(used_ids)} ids with a limit of {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned in order of code length, then token id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._width = max(int(lengths.max(initial=0)), 1)
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids; return the bitstream and a bit offset per ``block_tokens`` ids."""
        offsets = lengths_to_offsets(self._lengths.take(ids))
        starts = offsets[:-1]
        # A codeword starts in one 32-bit word and may overflow into the next.
        aligned_codes = self._patterns.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.add.reduceat(
            aligned_codes, np.flatnonzero(run_start_mask(starts >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_tokens],
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode one row of ``block_tokens`` ids per bit offset. Partial blocks end in garbage.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        padding = bytes(block_tokens * 4 + 8 - len(bitstream) % 4)
        words = np.frombuffer(bitstream + padding, ">u4").astype(np.uint64)
        word_pairs = words[:-1] << np.uint64(32) | words[1:]
        bit_offsets = block_offsets.astype(np.int64)
        entries = np.empty((block_tokens, len(bit_offsets)), np.uint32)
        for entry in entries:
            lookahead = word_pairs.take(bit_offsets >> 5)
            lookahead <<= (bit_offsets & 31).view(np.uint64)
            lookahead >>= np.uint64(64 - self._width)
            entry[:] = self._table.take(lookahead.view(np.int64))
            bit_offsets += entry & 31
        entries >>= 5
        return entries.T

    @cached_property
    def _shares(self) -> np.ndarray:
        """The number of decoding table entries prefixed by each codeword, in canonical order."""
        return 1 << (self._width - self._lengths[self._in_order].astype(np.int64))

    @cached_property
    def _patterns(self) -> np.ndarray:
        """Each id's codeword, left-aligned in a 64-bit word."""
        codewords = np.zeros(len(self._lengths), np.uint64)
        codewords[self._in_order] = lengths_to_offsets(self._shares)[:-1]
        return codewords << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping lookahead bits to an id and its code length (low 5 bits)."""
        entries = self._in_order << 5 | self._lengths[self._in_order]
        return np.repeat(entries.astype(np.uint32), self._shares)

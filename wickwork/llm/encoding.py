"""Fast, exact batch tokenization built on the ``tokenizers`` library.

Texts are split into roughly word-sized pretokens at *safe boundaries*, which no token can span. The
library encodes each distinct pretoken and the result is stored in a fixed-size cache, so most of a
corpus is encoded by array lookups. If the boundaries aren't known to be safe for a tokenizer, texts
are passed to it unsplit.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wickwork.llm.arrays import (
    BATCH_BYTES,
    chunk_ranges,
    flatten_bytes,
    lengths_to_offsets,
    pack_arrays,
    ranges,
)

_KEY_BYTES = 24
_CACHE_BITS = 21
_MAX_POOLED_IDS = 1 << 23

# Pre-tokenization regex used by tokenizers with end-of-word markers.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that need no context beyond a run of whitespace or combining marks.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ʯ]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer's JSON definition, broadcast once to each executor."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, stored on the broadcast to reuse its cache across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


class Encoder:
    """Produces the same token ids as the library, without added tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._family = _family(json.loads(definition))
        self._cache = _PretokenCache()

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each non-null text."""
        data, boundaries, first_pretokens = self._cut(texts)
        lengths = [
            lengths for _, lengths in self._look_up(data, boundaries, batch_bytes)
        ]
        return np.diff(
            lengths_to_offsets(_concat_arrays(lengths, np.int64))[first_pretokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        data, boundaries, first_pretokens = self._cut(texts)
        ids, token_counts = [], []
        for starts, lengths in self._look_up(data, boundaries, BATCH_BYTES):
            ids.append(self._cache.pool.take(ranges(starts, lengths)))
            token_counts.append(lengths)
        return (
            _concat_arrays(ids, np.uint32),
            lengths_to_offsets(_concat_arrays(token_counts, np.int64))[first_pretokens],
        )

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded bytes, the pretoken offsets and each text's first pretoken index."""
        raw, offsets = flatten_bytes(texts)
        data = np.frombuffer(raw + bytes(_KEY_BYTES), np.uint8)
        is_boundary = (
            _safe_boundaries(data) if self._family else np.zeros(len(data), bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return data, boundaries, np.searchsorted(boundaries, offsets)

    def _look_up(
        self, data: np.ndarray, boundaries: np.ndarray, batch_bytes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pretokens' pool offsets and token counts in batches of about ``batch_bytes``."""
        for first, last in chunk_ranges(np.diff(boundaries), batch_bytes):
            offsets = boundaries[first : last + 1]
            keys = _pretoken_keys(data, offsets)
            starts, lengths, misses = self._cache.find(keys)
            uncached = pc.dictionary_encode(pack_arrays(data, offsets).take(misses))
            new_starts, new_lengths = self._cache.add_ids(
                self._encode_pieces(uncached.dictionary)
            )
            codes = uncached.indices.to_numpy()
            starts[misses], lengths[misses] = new_starts[codes], new_lengths[codes]
            cacheable = misses[offsets[misses + 1] - offsets[misses] < _KEY_BYTES]
            self._cache.remember(keys[cacheable], starts[cacheable], lengths[cacheable])
            yield starts, lengths

    def _encode_pieces(self, pretokens: pa.Array) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        model_tokenize = self._tokenizer.model.tokenize
        is_byte_level = self._family == "byte_level"

        def encode_pretoken(pretoken: bytes) -> list[int]:
            text = pretoken.decode(errors="replace")
            if is_byte_level and _LATIN_WORD.fullmatch(text):
                # The library wouldn't split this, and calling the model directly is 3x as fast.
                byte_level_text = pretoken.decode("latin-1").translate(_BYTE_SPELLING)
                return [token.id for token in model_tokenize(byte_level_text)]
            return encode([text], add_special_tokens=False)[0].ids

        return [
            encode_pretoken(pretoken)
            for pretoken in pretokens.to_numpy(zero_copy_only=False)
        ]


class _PretokenCache:
    """A direct-mapped cache from the exact bytes of short pretokens to their pooled token ids."""

    def __init__(self) -> None:
        # Slot layout: three int64s of key, then pool offset (high 32 bits) and token count (low 32).
        self._slots = np.full((1 << _CACHE_BITS, 4), -1, np.int64)
        self.pool = np.empty(0, np.uint32)
        self._n_pooled = 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's pool offset and token count, and the indices of cache misses."""
        if self._n_pooled > _MAX_POOLED_IDS:
            self._slots.fill(-1)
            self._n_pooled = 0
        entries = self._slots.take(self._slot_of(keys), axis=0)
        mismatch = (
            (entries[:, 0] ^ keys[:, 0])
            | (entries[:, 1] ^ keys[:, 1])
            | (entries[:, 2] ^ keys[:, 2])
        )
        return entries[:, 3] >> 32, entries[:, 3] & 0xFFFFFFFF, np.flatnonzero(mismatch)

    def add_ids(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Append lists of token ids to the pool and return their start offsets and lengths."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        offsets = self._n_pooled + lengths_to_offsets(lengths)
        if offsets[-1] > len(self.pool):
            self.pool = np.resize(self.pool, offsets[-1] * 3 // 2)
        self.pool[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(ids), np.uint32
        )
        self._n_pooled = offsets[-1]
        return offsets[:-1], lengths

    def remember(
        self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Insert each key into its slot, evicting any existing entry."""
        slots, first_indices = np.unique(self._slot_of(keys), return_index=True)
        self._slots[slots] = np.column_stack([keys, starts << 32 | lengths])[
            first_indices
        ]

    @staticmethod
    def _slot_of(keys: np.ndarray) -> np.ndarray:
        multiplier = 0x2545F4914F6CDD1D
        hashes = (
            (keys[:, 2] * multiplier + keys[:, 1]) * multiplier + keys[:, 0]
        ) * multiplier
        return (hashes >> (64 - _CACHE_BITS)) & ((1 << _CACHE_BITS) - 1)


def _pretoken_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each pretoken's zero-padded prefix and a trailing length byte into three int64s."""
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    sliding_windows = np.ndarray(
        len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
    )
    keys = sliding_windows[offsets[:-1]].view(np.uint8).reshape(-1, _KEY_BYTES)
    keys &= (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).take(
        lengths, axis=0
    )
    keys[:, -1] = lengths
    return keys.view(np.int64)


def _safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a pretoken.

    A pretoken starts at the last space or line feed of a whitespace run, and at a period or comma
    that follows an ASCII letter.
    """
    is_non_space = data > ord(" ")
    for lead_byte in _WIDE_SPACE_LEADS:
        is_non_space &= data != lead_byte
    is_boundary = (data == ord(" ")) | (data == ord("\n"))
    is_boundary[:-1] &= is_non_space[1:]
    lower = data[:-1] | 0x20
    after_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_boundary[1:] |= after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return is_boundary


def _family(definition: dict) -> str | None:
    """Return ``byte_level`` or ``word_ends`` if safe boundaries hold for a tokenizer, else None."""
    for token in definition.get("added_tokens", []):
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(r"<\|\w+\|>", token["content"]):
            return None
    normalizer = definition.get("normalizer")
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    match definition.get("pre_tokenizer"):
        case {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        } if not steps:
            return "byte_level"
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel"},
            ]
        } if pattern == _WORD_END_PATTERN and all(
            step in _LOCAL_NORMALIZERS for step in steps
        ):
            return "word_ends"
    return None


def _concat_arrays(parts: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *parts])

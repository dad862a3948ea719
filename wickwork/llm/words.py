"""Words and word n-grams, as column expressions and as arrays inside a task."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.llm.arrays import flatten_bytes, pack_arrays, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tables for bytes.translate. Both lower-case A-Z; the second also blanks ASCII punctuation.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)

_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts, end to end.

    Attributes:
        codes: Each word's place in ``vocabulary``.
        vocabulary: The distinct words as bytes, and perhaps an empty one that no code names.
        offsets: Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """Each text's number of words."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spellings = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashes(self) -> np.ndarray:
        """That hash for each word of the texts."""
        return self.vocabulary_hashes()[self.codes]


def tokenize_batch(
    texts: pa.Array | pa.ChunkedArray, folding: bytes = LOWERCASE_TABLE
) -> TokenizedBatch:
    """Map the bytes of non-null texts through ``folding`` and split them at ASCII white space."""
    data, offsets = flatten_bytes(texts)
    folded = pack_arrays(np.frombuffer(data.translate(folding), np.uint8), offsets)
    pieces = pc.ascii_split_whitespace(folded.view(pa.string()))
    encoded = pc.dictionary_encode(pieces.values.view(pa.binary()))
    # White space at either end of a text leaves an empty piece there.
    empty = np.flatnonzero(pc.binary_length(pieces.values).to_numpy() == 0)
    piece_offsets = pieces.offsets.to_numpy()
    return TokenizedBatch(
        np.delete(encoded.indices.to_numpy(), empty),
        encoded.dictionary,
        piece_offsets - np.searchsorted(empty, piece_offsets),
    )


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    n_grams = max(len(word_hashes) - size + 1, 0)
    grams = word_hashes[:n_grams].copy()
    for shift in range(1, size):
        grams *= _NGRAM_HASH_BASE
        grams += word_hashes[shift : shift + n_grams]
    return mix64(grams)


def tokenize_column(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and no other letter."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Moving between Arrow batches and flat numpy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Index ranges over consecutive items, each within ``budget`` but for its last item."""
    run_of_item = lengths_to_offsets(sizes)[:-1] // budget
    return pairwise([*np.flatnonzero(run_start_mask(run_of_item)).tolist(), len(sizes)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches anew, so that each holds about ``budget`` bytes of a non-null column."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), budget
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start`` to ``start + length - 1`` of every range, end to end."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by doubling the span covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, one to one. The constants are SplitMix64's."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """The non-null values of a string or binary column end to end, and their offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``packed`` stored in a binary column, and each row's offset among them."""
    data, offsets = flatten_bytes(column)
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` is the memory of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def listed(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

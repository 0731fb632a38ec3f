"""NumPy and Arrow helpers for ragged arrays: many short segments in one flat array, delimited by ``offsets``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed, collision-free 64-bit hash of each integer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty], axis=-1)
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), non_empty_sums.dtype)
    sums[..., non_empty] = non_empty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a view of every sliding 8-byte window as a little-endian integer."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and zero-based offsets for a string or binary array without nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    dtype = np.dtype(
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, dtype, len(values) + 1, values.offset * dtype.itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per segment."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounded_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    _, offsets = flat_bytes(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` in ``column`` (or a single row), to limit task memory."""
    for batch in batches:
        for row_slice in bounded_slices(batch[column], max_bytes):
            yield batch[row_slice]

"""NumPy and Arrow helpers for processing a partition in chunks of a few megabytes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20
# The odd integer nearest to 2**64 over the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that their sums rarely collide."""
    mixed = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def slice_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is below `limit`."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split a text column into slices of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound memory use per task."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine small batches into tables of about `target_rows` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column without nulls."""
    large = values.cast(pa.large_binary())
    _, offset_buffer, data = large.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and its element offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from a flat array and its element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary column with one value per row."""
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_column_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)

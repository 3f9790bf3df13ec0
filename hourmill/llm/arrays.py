"""NumPy views of Arrow batches, for use inside tasks.

Variable-length rows are stored as a flat array plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def split_rows(offsets: np.ndarray, size: int) -> Ragged:
    """Split rows into chunks of at most ``size``. Return chunk offsets and chunk counts per row."""
    n_chunks = -(-np.diff(offsets) // size)
    starts = np.repeat(offsets[:-1], n_chunks) + size * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return np.append(starts, offsets[-1]), n_chunks


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unpack_binary(column: pa.Array, dtype: np.dtype | type | str = np.uint8) -> Ragged:
    """Unpack a string or binary column into ``dtype`` values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack values and offsets into a binary column. Inverse of ``unpack_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and offsets. Nulls become empty rows."""
    return column.flatten(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from values and offsets. Inverse of ``flatten``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Slice batches at row boundaries into about ``size`` bytes of ``column`` to bound memory use."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for row_slice in runs(starts // size):
            yield batch[row_slice]


def releases_memory(
    task: Callable[[Iterable], Iterable],
) -> Callable[[Iterable], Iterator]:
    """Decorate a task to release unused memory to the operating system.

    Python workers are reused across tasks and each allocator retains freed memory, so a worker
    would otherwise hold Arrow's peak allocation on top of NumPy's. To avoid this, Arrow shares
    the system allocator with NumPy while the task runs.
    """

    @wraps(task)
    def wrapper(batches: Iterable) -> Iterator:
        original_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        # PyArrow only releases memory from the current default pool.
        original_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            # Release memory from the previous task's broadcasts, which the worker just dropped.
            system_pool.release_unused()
            yield from task(batches)
        finally:
            system_pool.release_unused()
            pa.set_memory_pool(original_pool)

    return wrapper

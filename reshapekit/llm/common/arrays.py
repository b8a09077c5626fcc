"""NumPy helpers for flattened ragged arrays and 64-bit hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def eight_byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a zero-copy view that reads each sliding 8-byte window of ``data`` as one number."""
    return np.ndarray((max(len(data) - 7, 0),), dtype, data, strides=(1,))


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and flattened values of an Arrow list array, treating NULL as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return lengths, pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_hash_sets(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Return each row's distinct hashes as sorted int64 values. ``row_indices`` must be sorted."""
    values = hashes.view(np.int64).copy()
    for start, length in zip(
        *(part.tolist() for part in find_runs(row_indices)), strict=True
    ):
        values[start : start + length].sort()
    distinct = is_run_start(row_indices, values)
    return to_list_array(
        np.bincount(row_indices[distinct], minlength=n_rows), values[distinct]
    )


def to_binary(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array, treating NULL as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

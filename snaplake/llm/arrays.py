"""NumPy and Arrow helpers for vectorized processing of document batches.

Values from multiple documents are concatenated into one flat array. The segment for document `i`
is `values[offsets[i] : offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into one binary value, which avoids per-element overhead in Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    array: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array without nulls into flat values and offsets."""
    array = array.cast(pa.binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    return array.flatten(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

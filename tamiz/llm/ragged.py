"""Ragged arrays: variable-length sequences in one flat array, where sequence i is `values[bounds[i]:bounds[i + 1]]`."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each sequence to a float64 with `ufunc`, returning 0 for empty sequences."""
    results = np.zeros(len(bounds) - 1)
    is_non_empty = np.diff(bounds) > 0
    results[is_non_empty] = ufunc.reduceat(
        values, bounds[:-1][is_non_empty], dtype=np.float64
    )
    return results


def count_distinct(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's sorted distinct values, their counts, and the bounds shared by both arrays."""
    values = values.copy()
    for sequence in np.split(values, bounds[1:-1]):
        sequence.sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and bounds. The caller must ensure the bytes are valid UTF-8."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def translate(texts: pa.Array, old: str, new: str) -> pa.StringArray:
    """Return `texts` with each ASCII character in `old` replaced by the corresponding character in `new`."""
    data, bounds = from_strings(texts)
    translated = data.tobytes().translate(bytes.maketrans(old.encode(), new.encode()))
    return to_strings(np.frombuffer(translated, np.uint8), bounds)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)

"""NumPy helpers for ragged arrays, stored as flat values plus an array of segment offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``width`` unsigned values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to segment offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def pad_segments(
    offsets: np.ndarray, values: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad both ends of each segment with ``pad_width`` zeros; return the new starts and values."""
    empty, zeros = pa.array(
        [b"", bytes(pad_width * values.itemsize)], pa.large_binary()
    )
    padded = pc.binary_join_element_wise(
        empty, _as_binary(offsets, values), empty, zeros
    )
    bounds = counts_to_offsets(np.diff(offsets) + 2 * pad_width)
    return bounds[:-1] + pad_width, np.frombuffer(
        padded.buffers()[2] or b"", values.dtype, bounds[-1]
    )


def take_ranges(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Gather the values in one or more ascending, disjoint ranges, with one copy per range."""
    bounds = np.column_stack([starts, starts + counts]).ravel()
    taken = _as_binary(bounds, values).take(np.arange(0, len(bounds), 2))
    return np.frombuffer(taken.buffers()[2], values.dtype, counts.sum())


def _as_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int64) * values.itemsize), pa.py_buffer(
        values
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment along the first axis, using ``fill_value`` for empty segments."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], axis=0)
    return result


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index into ``values`` of the first maximum of each non-empty segment."""
    segment_max = np.repeat(
        reduce_segments(np.maximum, values, offsets), np.diff(offsets)
    )
    indices = np.flatnonzero(values == segment_max)
    return indices[np.searchsorted(indices, offsets[:-1][offsets[1:] > offsets[:-1]])]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each value and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def frequent_hash_mask(hashes: np.ndarray, threshold: int) -> np.ndarray:
    """Flag all 64-bit hashes seen more than ``threshold`` times, with a few false positives."""
    halves = hashes.view(np.uint32)
    hashes32 = halves[::2] ^ halves[1::2]
    sorted_hashes = np.sort(hashes32)
    frequent = sorted_hashes[threshold:][
        sorted_hashes[threshold:] == sorted_hashes[:-threshold]
    ]
    if not len(frequent):
        return np.zeros(len(hashes32), bool)
    slot_mask = (2 << min(64 * len(frequent), len(hashes32)).bit_length()) - 1
    is_frequent = np.zeros(slot_mask + 1, bool)
    is_frequent[frequent & slot_mask] = True
    return is_frequent.take(hashes32 & slot_mask)


def look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Look up ``queries`` in a table sorted by key, returning ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array; null lists become empty segments."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return counts_to_offsets(counts), lists.flatten().to_numpy(zero_copy_only=False)

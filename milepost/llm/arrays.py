"""Vectorized NumPy operations on ragged arrays: sequences stored in one flat array with Arrow-style offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to 0, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first element and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct_per_sequence(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the values and their new offsets."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_run_start = mark_run_starts(values)
    is_run_start[offsets[:-1][lengths > 0]] = True
    return values[is_run_start], lengths_to_offsets(sums(is_run_start, offsets))


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of the sliding windows that fit within each sequence, and the count per sequence."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), window_counts


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` elements."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` elements."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size += shift
    return values


def window_ranks(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Rank sliding windows of small integers by sorting. Two windows share a rank if and only if they are equal.

    Each pass packs as many shorter-window ranks as fit into one integer key, so any window size needs few sorts.
    """
    if len(symbols) < window_size:
        return np.zeros(0, np.int64)
    ranks, current_size = symbols.astype(np.int64), 1
    while current_size < window_size:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        next_size = min(current_size * (63 // bits_per_rank), window_size)
        num_windows = len(symbols) - next_size + 1
        keys = np.zeros(num_windows, np.int64)
        for shift in (
            *range(0, next_size - current_size, current_size),
            next_size - current_size,
        ):
            keys = (keys << bits_per_rank) | ranks[shift : shift + num_windows]
        ranks = np.unique(keys, return_inverse=True)[1]
        current_size = next_size
    return ranks


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an Arrow string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

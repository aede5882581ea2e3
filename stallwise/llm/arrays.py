"""NumPy and Arrow helpers for executor-side code.

Ragged arrays are stored as one flat array of values plus the length of each sublist, or *run*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run. True counts as 1, and unsigned sums wrap on overflow."""
    sums = np.zeros(len(lengths), np.int64 if values.itemsize < 8 else values.dtype)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def is_new(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each group of consecutive equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts."""
    sorted_values = np.sort(values)
    group_starts = np.flatnonzero(is_new(sorted_values))
    return sorted_values[group_starts], np.diff(group_starts, append=len(sorted_values))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit hashes and each input hash's index into them.

    ``sort`` is much faster than ``argsort``, so each hash's original index is packed into its low
    bits before sorting. A second sort over the nearly sorted result fixes any ordering that
    depended on the overwritten bits.
    """
    bits = len(hashes).bit_length()
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & (1 << bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_first = is_new(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], codes


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``keys``, returning their indices and a mask of which were found."""
    if not len(sorted_values):
        return np.zeros(keys.shape, np.int64), np.zeros(keys.shape, bool)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def slices_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``max_cost`` each.

    An element that exceeds the limit by itself gets its own slice.
    """
    cumulative, start = run_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(cumulative, cumulative[start] + max_cost, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value lengths of a non-null string or binary column."""
    binary = column.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of one run per row."""
    offsets = pa.py_buffer(run_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one run per row."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def encode_varints(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as a binary array of varints (seven bits per byte).

    The result has one row per run, or a single row if ``lengths`` is omitted.
    """
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = run_offsets(widths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions, remaining = offsets[:-1], values
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    row_offsets = [0, len(values)] if lengths is None else run_offsets(lengths)
    return to_binary_array(encoded, np.diff(offsets[row_offsets]))


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`encode_varints` into a flat integer array."""
    encoded, _ = flatten_bytes(column)
    last_indices = np.flatnonzero(encoded < 128)
    values = encoded[last_indices].astype(np.int64)
    pending = np.flatnonzero(encoded[last_indices - 1] > 127)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | encoded[last_indices[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[encoded[last_indices[pending] - lookback] > 127]
    return values

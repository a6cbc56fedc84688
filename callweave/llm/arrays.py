"""NumPy and Arrow helpers for ragged arrays, stored as contiguous segments of one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at ``offsets``."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def iter_chunk_bounds(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` segment ranges of at most ``max_elements``. An oversized segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def lookup_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or the array's length if the value is missing."""
    indices = np.searchsorted(sorted_array, values)
    if len(sorted_array):
        indices[sorted_array.take(indices, mode="clip") != values] = len(sorted_array)
    return indices


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix another 64-bit value into each hash."""
    mixed = (hashes * _HASH_MULTIPLIER ^ values) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` into segments of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from parallel field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

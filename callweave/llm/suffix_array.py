"""Suffix sorting of one shard's tokens by prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007)."""

import numpy as np

from callweave.llm.arrays import run_start_mask


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the 1-based rank of each suffix.

    Symbols are integers from 0 to roughly ``len(symbols)``. If ``depth`` is given, only the first ``depth`` symbols
    are compared; suffixes that share that prefix get the same rank and keep their original order.
    """
    size = len(symbols)
    bits = max(size, int(symbols.max(initial=0))).bit_length()
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while len(slots):
        keys, suffixes = _sorted_pairs(keys, suffixes, bits)
        is_run_start = run_start_mask(keys)
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, slots, 0)) + 1
        if prefix_length == depth:
            break
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        step = (
            prefix_length
            if depth is None
            else min(prefix_length, depth - prefix_length)
        )
        keys = rank[suffixes] << bits | rank[np.minimum(suffixes + step, size)]
        prefix_length += step
    return order, rank[:size]


def _sorted_pairs(
    keys: np.ndarray, suffixes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then suffix. If both fit in one int64, sorting the packed values is several times faster."""
    if 3 * bits < 64:
        packed = np.sort(keys << bits | suffixes)
        return packed >> bits, packed & (1 << bits) - 1
    order = np.lexsort((suffixes, keys))
    return keys[order], suffixes[order]

"""Find substrings shared by distinct pages of a host, using a suffix array over their concatenated tokens."""

import numpy as np

from callweave.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_sorted,
    run_start_mask,
)
from callweave.llm.parsed_pages import ParsedPages
from callweave.llm.suffix_array import sort_suffixes
from callweave.llm.texts import NOT_SPACE

# A block counts as shared by n pages if repeats found on at least n pages cover this fraction of its words.
_COVERAGE_THRESHOLD = 0.8


class TokenStream:
    """The concatenated tokens of pages sorted by ``hosts``, with each block's words enclosed in two slot markers.

    A window is the ``window_size`` tokens starting at a position. Any repeat at least that long is a run of repeated
    windows, and the markers let it span the short blocks of a menu.
    """

    def __init__(self, pages: ParsedPages, hosts: np.ndarray, window_size: int) -> None:
        words = pages.texts.words(NOT_SPACE)
        self._spellings, word_codes = words.spellings.distinct()
        self._slots, slot_codes = np.unique(pages.slots, return_inverse=True)

        token_block_ids = offsets_to_segment_ids(lengths_to_offsets(words.counts + 2))
        self._word_offsets = words.offsets
        self._word_positions = (
            np.arange(len(word_codes)) + 2 * offsets_to_segment_ids(words.offsets) + 1
        )
        self._symbols = slot_codes[token_block_ids] + len(self._spellings)
        self._symbols[self._word_positions] = word_codes
        self._page = offsets_to_segment_ids(pages.offsets)[token_block_ids]
        self._hosts, self._width = hosts, window_size
        self._fits_page = (
            self._page
            == np.append(self._page, np.full(window_size - 1, -1))[window_size - 1 :]
        )

    def pages_per_window(self) -> np.ndarray:
        """For each position, count the same-host pages in this stream that contain its window."""
        order, rank = sort_suffixes(self._symbols, self._width)
        order = order[self._fits_page[order]]
        page_ids = self._page[order]
        interval_ids = np.cumsum(run_start_mask(rank[order], self._hosts[page_ids]))
        counts = np.zeros(len(rank), np.int64)
        counts[order] = np.bincount(
            interval_ids[run_start_mask(interval_ids, page_ids)]
        )[interval_ids]
        return counts

    def window_hashes(self) -> np.ndarray:
        """Hash the window at each position. Hashes are comparable across the shards of a host."""
        token_hashes = np.append(self._spellings.hashes(), self._slots)[self._symbols]
        hashes = token_hashes
        for offset in range(1, self._width):
            hashes = combine_hashes(hashes, np.roll(token_hashes, -offset))
        return hashes.view(np.int64)

    def distinct_windows(self) -> np.ndarray:
        """Return the sorted, deduplicated window hashes of these pages."""
        hashes = np.sort(self.window_hashes()[self._fits_page])
        return hashes[run_start_mask(hashes)]

    def count_pages(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Count the pages in this stream that contain each window in ``sorted_hashes``."""
        indices = self.places_among(sorted_hashes)
        is_match = indices < len(sorted_hashes)
        window_page_keys = np.unique(
            indices[is_match] * len(self._hosts) + self._page[is_match]
        )
        return np.bincount(
            window_page_keys // len(self._hosts), minlength=len(sorted_hashes)
        )

    def places_among(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the index of each position's window in ``sorted_hashes``, or ``len(sorted_hashes)`` if absent."""
        return np.where(
            self._fits_page,
            lookup_sorted(sorted_hashes, self.window_hashes()),
            len(sorted_hashes),
        )

    def pages_per_block(self, pages_per_window: np.ndarray) -> np.ndarray:
        """For each block, count the pages that share repeats covering most of its words (1 if it is unique)."""
        pages_per_token = np.maximum(pages_per_window, 1)
        for offset in range(1, self._width):
            np.maximum(
                pages_per_token[offset:],
                pages_per_window[:-offset],
                out=pages_per_token[offset:],
            )
        block_count_keys = np.sort(
            offsets_to_segment_ids(self._word_offsets) << 32
            | pages_per_token[self._word_positions]
        )
        max_uncovered = (
            np.diff(self._word_offsets) * (1 - _COVERAGE_THRESHOLD)
        ).astype(np.int64)
        return block_count_keys[self._word_offsets[:-1] + max_uncovered] & 2**32 - 1

"""An FM-index over the words of one shard (Ferragina and Manzini, "Indexing compressed text", 2005)."""

import numpy as np

from callweave.llm.arrays import lengths_to_offsets
from callweave.llm.suffix_array import sort_suffixes

_SAMPLE_INTERVAL = 16
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_clear = len(bits) - self._set_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6]
            & (_LOW_BIT_MASKS[positions & 63] + np.uint64(1))
            != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        return self._set_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level (Claude and Navarro, "The wavelet matrix", 2012).

    Levels split on the least significant bit first, so the leaves are sorted by symbol. Descending from a position
    therefore yields its rank plus the number of smaller symbols, which is the LF-mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf level for the given symbol, defaulting to the symbol stored at that position."""
        for level, bits in enumerate(self._levels):
            is_set = bits[positions] if symbols is None else symbols & (1 << level) != 0
            rank = bits.rank(positions)
            positions = np.where(is_set, bits.n_clear + rank, positions - rank)
        return positions


class FmIndex:
    """A phrase index over positive symbols that stores their Burrows-Wheeler transform instead of the sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array, _ = sort_suffixes(text)
        is_sampled = suffix_array % _SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized backward search for the phrases ``symbols[start:start + length]``.

        Returns each phrase's first suffix array row and its number of occurrences.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            previous_symbols = symbols[starts[active] + lengths[active] - n_matched]
            bounds[:, active] = self._transform.descend(
                bounds[:, active], previous_symbols
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > n_matched)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        for n_steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            active = active[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
        return positions

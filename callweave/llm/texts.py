"""Text batches as flat NumPy arrays, for vectorized processing within tasks without Python loops over words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from callweave.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    iter_chunk_bounds,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_TEXT_BYTES = 32


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table that maps the given byte values to 1 and all others to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_SPACE = byte_class(value for value in range(256) if not bytes([value]).isspace())
# ASCII letters and digits, plus all non-ASCII bytes.
WORD_BYTES = byte_class(
    value for value in range(256) if value > 127 or bytes([value]).isalnum()
)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray | list) -> "Texts":
        """Build a batch from strings or bytes. Nulls become empty texts."""
        column = (
            pa.array(texts, pa.large_binary())
            if isinstance(texts, list)
            else texts.cast(pa.large_binary())
        )
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        ).fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow array of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at ``indices``, in the given order."""
        return Texts.of(self.to_arrow().take(indices))

    def slices(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield consecutive chunks of whole texts, up to ``max_bytes`` each. A longer text gets its own chunk."""
        for start, end in (
            iter_chunk_bounds(self.offsets, max_bytes) if len(self) else [(0, 0)]
        ):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def is_in(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def words(self, word_bytes: bytes) -> "Words":
        """Tokenize each text into maximal runs of bytes from the given ``byte_class``."""
        is_word_byte = self.is_in(word_bytes)
        starts, ends = find_true_runs(is_word_byte, self.offsets)
        tokens = Texts(self.data[is_word_byte], lengths_to_offsets(ends - starts))
        return Words(tokens, starts, ends, np.searchsorted(starts, self.offsets))

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text, stable across processes. Hashing is vectorized for short texts."""
        lengths = self.lengths
        uint64_windows = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = combine_hashes(
            lengths.astype(np.uint64),
            uint64_windows[self.offsets[:-1]] & _LOW_BYTE_MASKS[lengths.clip(max=8)],
        )
        for offset in range(8, _LONG_TEXT_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset)
            lane = (
                uint64_windows[self.offsets[remaining] + offset]
                & _LOW_BYTE_MASKS[(lengths[remaining] - offset).clip(max=8)]
            )
            hashes[remaining] = combine_hashes(hashes[remaining], lane)
        for i in np.flatnonzero(lengths > _LONG_TEXT_BYTES):
            hashes[i] = xxhash.xxh64_intdigest(
                self.data[self.offsets[i] : self.offsets[i + 1]]
            )
        return hashes

    def code_points(self, indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the texts at ``indices``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with their byte positions. The words of text ``i`` start at ``offsets[i]``."""

    spellings: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

"""Serialize parsed pages as compressed blobs, which are cheaper to shuffle and pass to Python than nested rows."""

from collections.abc import Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from callweave.llm.arrays import lengths_to_offsets
from callweave.llm.html_blocks import Block, Container
from callweave.llm.texts import Texts

_UINT32_DTYPE = np.dtype("<u4")
_PER_BLOCK = len(Block._fields) - 1
_PER_BOX = len(Container._fields)


def compress_page(
    blocks: list[Block],
    containers: list[Container],
    compressor: zstandard.ZstdCompressor,
) -> bytes:
    """Serialize and compress a page.

    The layout is the block and container counts, their integer fields, and then the newline-terminated block texts.
    Block texts must not contain newlines.
    """
    int_fields = [
        len(blocks),
        len(containers),
        *chain.from_iterable(block[1:] for block in blocks),
        *chain(*containers),
    ]
    return compressor.compress(
        np.array(int_fields, _UINT32_DTYPE).tobytes()
        + "".join(f"{b.text}\n" for b in blocks).encode()
    )


class ParsedPages:
    """A batch of decompressed pages. The block ``texts`` and ``slots`` of page ``i`` start at ``offsets[i]``."""

    def __init__(self, compressed: pa.ChunkedArray) -> None:
        decompressor = zstandard.ZstdDecompressor()
        self._blocks = []
        self._boxes = []
        self._lines = []
        for page in map(decompressor.decompress, compressed.to_pylist()):
            n_blocks, n_containers = np.frombuffer(page, _UINT32_DTYPE, 2).tolist()
            int_fields = np.frombuffer(
                page, _UINT32_DTYPE, 2 + n_blocks * _PER_BLOCK + n_containers * _PER_BOX
            )
            self._blocks.append(
                int_fields[2 : 2 + n_blocks * _PER_BLOCK].reshape(-1, _PER_BLOCK)
            )
            self._boxes.append(
                int_fields[2 + n_blocks * _PER_BLOCK :].reshape(-1, _PER_BOX)
            )
            self._lines.append(page[int_fields.nbytes :])
        self.offsets = lengths_to_offsets(np.fromiter(map(len, self._blocks), np.int64))
        self.slots = np.concatenate(self._blocks)[:, Block._fields.index("slot") - 1]
        self.texts = Texts.of(
            pc.split_pattern(pa.array([b"".join(self._lines)]), "\n").flatten()[:-1]
        )

    def __iter__(self) -> Iterator[tuple[list[Block], list[Container]]]:
        for blocks, containers, lines in zip(
            self._blocks, self._boxes, self._lines, strict=True
        ):
            columns = lines.decode().split("\n")[:-1], *blocks.T.tolist()
            yield list(map(Block, *columns)), list(
                starmap(Container, containers.tolist())
            )

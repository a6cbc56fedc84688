"""Pack tokenized documents into training sequences using multiway differencing.

Documents are packed within their input partition, in pools of a few megabytes. A pool of a thousand sequences
already wastes less than one sequence on padding, so shuffling the tokens would bring no benefit.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
)

from callweave.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from callweave.llm.columns import text_or_empty
from callweave.llm.differencing import partition
from callweave.llm.texts import Texts
from callweave.llm.tokenization import Encoder, Vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_TASK = 2**36
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    trim_passes: int = 3,
    pool_bytes: int = 4 * 2**20,
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into pieces: ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. Each output row
    is a piece of ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian uint32 and placed at
    ``offset`` in its sequence. Every token belongs to exactly one piece. Sequences have no gaps and contain at most
    ``capacity`` tokens. Sequence ids are unique but not consecutive, and depend on the input partitioning, so write
    the result before reusing it.

    ``trim_passes`` trades more splits for less padding; see ``fill_windows``. A null or empty text is encoded as
    just ``end_id``, and a long text spans multiple sequences. Every row is packed, including duplicate rows and
    rows with a null or non-unique ``doc_id``. Other columns are not read.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(
        tuple(Vocabulary.read(tokenizer_file))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in filter(len, batches):
            encoder = encoder or Encoder(*vocabulary_broadcast.value)
            row_offset = 0
            for pool in Texts.of(batch["text"]).slices(pool_bytes):
                token_ids, offsets = encoder.encode(pool)
                token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                doc_lengths = np.diff(offsets) + 1
                doc_indices, piece_starts, piece_lengths, window_ids, piece_offsets = (
                    compute_packing_layout(doc_lengths, capacity, trim_passes)
                )
                packed_ids = token_ids[
                    concat_ranges(
                        lengths_to_offsets(doc_lengths)[doc_indices] + piece_starts,
                        piece_lengths,
                    )
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices + row_offset),
                        "start": piece_starts,
                        "length": piece_lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "sequence_id": window_ids + next_sequence_id,
                        "offset": piece_offsets,
                        "ids": _as_binary(packed_ids, piece_lengths),
                    }
                )
                row_offset = row_offset + len(pool)
                next_sequence_id = next_sequence_id + int(window_ids.max()) + 1

    texts_df = documents.select(
        "doc_id", make_valid_utf8(text_or_empty(text)).alias("text")
    )
    return texts_df.mapInArrow(
        pack_partition,
        f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, n_tokens, boundaries, ids)`` row per sequence.

    ``boundaries`` lists the start offset of each piece. ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a
    power of two, since those lengths can be batched without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        concatenated_ids,
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        padded_ids.alias("ids"),
    )


def compute_packing_layout(
    doc_lengths: np.ndarray, capacity: int, trim_passes: int
) -> np.ndarray:
    """Return a five-row array with the document index, start, length, window id and offset of every piece.

    Each document first fills as many full windows as possible. The remainders are then packed into shared windows.
    """
    n_full_windows, remainders = np.divmod(doc_lengths, capacity)
    zeros = np.zeros(n_full_windows.sum(), np.int64)
    starts = concat_ranges(np.zeros_like(n_full_windows), n_full_windows) * capacity
    full_pieces = np.stack(
        [
            offsets_to_segment_ids(lengths_to_offsets(n_full_windows)),
            starts,
            zeros + capacity,
            np.arange(len(zeros)),
            zeros,
        ]
    )

    docs_with_remainder = np.flatnonzero(remainders)
    remainder_pieces = []
    for window_id, pieces in enumerate(
        fill_windows(remainders[docs_with_remainder].tolist(), capacity, trim_passes),
        len(zeros),
    ):
        offset = 0
        for item, start, length in pieces:
            remainder_pieces.append(
                (
                    docs_with_remainder[item],
                    n_full_windows[docs_with_remainder[item]] * capacity + start,
                    length,
                    window_id,
                    offset,
                )
            )
            offset += length
    return np.hstack(
        [
            full_pieces,
            np.array(remainder_pieces, np.int64).reshape(-1, len(full_pieces)).T,
        ]
    )


def fill_windows(
    sizes: list[int], capacity: int, trim_passes: int
) -> list[list[tuple[int, int, int]]]:
    """Bin-pack items no larger than ``capacity`` into balanced windows of ``(item, start, length)`` pieces.

    Differencing starts with the minimum possible number of windows and adds more until none exceeds the capacity.
    Large items alone cannot be balanced precisely, which costs a few percent in padding. To reduce this, the first
    ``trim_passes`` passes instead split each window's overflow off one of its pieces and treat it as a new, small
    item. With zero trim passes, no item is split.
    """
    lengths = list(sizes)
    origins = [(item, 0) for item in range(len(sizes))]
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition(lengths, n_windows)
        overfull_windows = [
            (load - capacity, pieces) for load, pieces in windows if load > capacity
        ]
        if not overfull_windows:
            return [
                sorted((*origins[piece], lengths[piece]) for piece in pieces)
                for _, pieces in windows
            ]
        if trim_passes <= 0:
            n_windows += math.ceil(
                sum(overflow for overflow, _ in overfull_windows) / capacity
            )
            continue
        trim_passes -= 1
        for overflow, pieces in overfull_windows:
            if splittable_pieces := [
                piece for piece in pieces if lengths[piece] > overflow
            ]:
                piece = min(splittable_pieces, key=lengths.__getitem__)
                lengths[piece] -= overflow
                origins.append((origins[piece][0], origins[piece][1] + lengths[piece]))
                lengths.append(overflow)


def _as_binary(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return (
        Texts(
            token_ids.view(np.uint8), lengths_to_offsets(lengths) * token_ids.itemsize
        )
        .to_arrow()
        .cast(pa.binary())
    )

"""Detect benchmark contamination in training text using one FM-index per corpus shard.

A shard is a few megabytes of whole documents in scan order. Each is indexed within its partition and searched
for every benchmark phrase, so the corpus is never shuffled and duplicates cannot cause task skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from callweave.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
    struct_array,
)
from callweave.llm.columns import text_or_empty, with_struct_fields
from callweave.llm.fm_index import FmIndex
from callweave.llm.texts import WORD_BYTES, Texts, Words
from callweave.sources.scratch import store

_REMOVAL_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_FINDINGS_SCHEMA = (
    f"n_words bigint, removal_spans {_REMOVAL_SPANS_SCHEMA}, item_ids array<string>"
)
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 16 * 2**20,
    text: str = "text",
) -> DataFrame:
    """Flag the words in each document that match a phrase from ``benchmark (item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. A phrase is any
    ``window`` consecutive words of an item, or the whole item if it is shorter. The following columns are added,
    replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total and matched word counts
    - ``removal_spans``: merged runs of matched words, in code points and in words; ``redact`` removes them
    - ``item_ids``: the distinct ids of the matched items, sorted as strings
    - ``contaminated``: whether any words matched and they make up at least ``min_share`` of all words

    Null or empty documents and items have no words. Items with a null id still match but are omitted from
    ``item_ids``. A document larger than ``shard_bytes`` gets its own shard, and duplicate rows get the same result.

    The benchmark is measured and broadcast in blocks of about ``block_bytes``, with one corpus pass per block.
    """
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    distinct_items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    items = store(distinct_items, n_bytes=coalesce(F.sum(item_bytes), lit(0)))
    n_blocks = max(math.ceil(items.metrics["n_bytes"] / block_bytes), 1)

    spans = array().cast(_REMOVAL_SPANS_SCHEMA)
    item_ids = array().cast("array<string>")
    previous_pass = None
    for block_index in range(n_blocks):
        block = items.rows.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        ).toArrow()
        broadcast_block = documents.sparkSession.sparkContext.broadcast(block)
        documents = with_struct_fields(
            documents,
            _make_search_udf(broadcast_block, window, shard_bytes)(
                text_or_empty(text), spans, item_ids
            ),
        )
        spans = col("removal_spans")
        item_ids = col("item_ids")
        if block_index < n_blocks - 1:
            current_pass = store(documents)
            broadcast_block.destroy()
            if previous_pass:
                previous_pass.discard()
            documents = current_pass.rows
            previous_pass = current_pass
    items.discard()

    n_hit = aggregate(
        "removal_spans.n_words",
        lit(0).cast("bigint"),
        lambda total, n_words: total + n_words,
    )
    contaminated = (n_hit > 0) & (try_divide(n_hit, "n_words") >= min_share)
    return with_struct_fields(
        documents, struct(n_hit.alias("n_hit"), contaminated.alias("contaminated"))
    )


def _make_search_udf(
    broadcast_block: Broadcast, window: int, shard_bytes: int
) -> Callable[..., Column]:
    """Build a UDF that searches text for this block's phrases and merges the matches with those of previous blocks."""

    @arrow_udf(_FINDINGS_SCHEMA)
    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        phrases = _PhraseTable(broadcast_block.value, window)
        for texts, spans, item_ids in batches:
            row_offset = 0
            for shard in Texts.of(texts).slices(shard_bytes):
                yield _search_shard(
                    shard,
                    phrases,
                    spans.slice(row_offset, len(shard)),
                    item_ids.slice(row_offset, len(shard)),
                )
                row_offset += len(shard)

    return search


class _PhraseTable:
    """The phrases in a benchmark block, each stored as an offset and length into the items' concatenated words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Texts.of(items["text"]).lowered().words(WORD_BYTES)
        phrase_counts = np.minimum(
            words.counts, np.maximum(words.counts - window + 1, 1)
        )
        self.vocabulary, self.words = words.spellings.distinct()
        self.item_ids = items["item_id"].combine_chunks()
        self.items = offsets_to_segment_ids(lengths_to_offsets(phrase_counts))
        self.starts = concat_ranges(words.offsets[:-1], phrase_counts)
        self.lengths = np.minimum(words.counts, window)[self.items]


def _search_shard(
    shard: Texts,
    phrases: _PhraseTable,
    previous_spans: pa.ListArray,
    previous_ids: pa.ListArray,
) -> pa.Array:
    words = shard.lowered().words(WORD_BYTES)
    word_starts, lengths, doc_indices, item_indices = _find_occurrences(words, phrases)

    flat_spans = previous_spans.flatten()
    previous_starts = (
        words.offsets[_parent_row_indices(previous_spans)]
        + flat_spans.field("first_word").to_numpy()
    )
    word_starts = np.append(word_starts, previous_starts)
    lengths = np.append(lengths, flat_spans.field("n_words").to_numpy())

    ids = pa.concat_arrays(
        [
            phrases.item_ids.take(item_indices).cast(pa.string()),
            previous_ids.flatten().cast(pa.string()),
        ]
    )
    matched_items = pa.table(
        {"row": np.append(doc_indices, _parent_row_indices(previous_ids)), "id": ids}
    ).drop_null()
    matched_items = matched_items.group_by(["row", "id"], use_threads=False).aggregate(
        []
    )
    matched_items = matched_items.sort_by([("row", "ascending"), ("id", "ascending")])
    return struct_array(
        n_words=words.counts,
        removal_spans=_merge_spans(shard, words, word_starts, lengths),
        item_ids=list_array(
            np.bincount(matched_items["row"].to_numpy(), minlength=len(shard)),
            matched_items["id"].combine_chunks(),
        ),
    )


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    return offsets_to_segment_ids(lists.offsets.to_numpy())


def _find_occurrences(
    words: Words, phrases: _PhraseTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index and length of each phrase match, then the matching document and item indices."""
    vocabulary, codes = words.spellings.distinct()
    index = FmIndex(np.insert(codes + _FIRST_WORD, words.offsets[1:], _END_OF_DOCUMENT))

    shard_codes = (
        pc.index_in(phrases.vocabulary.to_arrow(), vocabulary.to_arrow())
        .fill_null(-1)
        .to_numpy()
    )
    symbols = shard_codes[phrases.words]
    oov_prefix_sums = lengths_to_offsets(symbols < 0)
    candidates = np.flatnonzero(
        oov_prefix_sums[phrases.starts]
        == oov_prefix_sums[phrases.starts + phrases.lengths]
    )
    rows, counts = index.search(
        symbols + _FIRST_WORD, phrases.starts[candidates], phrases.lengths[candidates]
    )

    # Duplicate phrases map to the same index rows, so locate each once for all the items that contain it.
    matches = np.stack(
        [rows, counts, phrases.lengths[candidates], phrases.items[candidates]]
    )
    matches = np.unique(matches[:, counts > 0], axis=1)
    (rows, counts, lengths), item_starts, n_items = np.unique(
        matches[:3], True, return_counts=True, axis=1
    )
    positions = index.locate(concat_ranges(rows, counts))
    phrase_indices = offsets_to_segment_ids(lengths_to_offsets(counts))
    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )

    matched_docs, matched_phrases = np.unique(
        np.stack([doc_indices, phrase_indices]), axis=1
    )
    item_indices = matches[
        3, concat_ranges(item_starts[matched_phrases], n_items[matched_phrases])
    ]
    return (
        positions - doc_indices,
        lengths[phrase_indices],
        np.repeat(matched_docs, n_items[matched_phrases]),
        item_indices,
    )


def _merge_spans(
    shard: Texts, words: Words, word_starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Merge overlapping and adjacent matches into spans within each document."""
    size = len(words.starts) + 1
    is_hit = (
        np.cumsum(
            np.bincount(word_starts, minlength=size)
            - np.bincount(word_starts + lengths, minlength=size)
        )[:-1]
        > 0
    )
    word_starts, word_ends = find_true_runs(is_hit, words.offsets)
    doc_indices = np.searchsorted(words.offsets, word_starts, "right") - 1
    start, end = shard.code_points(
        doc_indices, np.stack([words.starts[word_starts], words.ends[word_ends - 1]])
    )
    spans = struct_array(
        start=start,
        end=end,
        first_word=word_starts - words.offsets[doc_indices],
        n_words=word_ends - word_starts,
    )
    return list_array(np.bincount(doc_indices, minlength=len(shard)), spans)

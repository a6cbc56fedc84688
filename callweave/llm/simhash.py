"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Texts are read once to compute fingerprints. Identical fingerprints are then deduplicated by partial aggregation,
so a group of exact duplicates enters the similarity search as a single row, regardless of its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from callweave.functions.columns import quoted, unused_column_prefix
from callweave.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from callweave.llm.columns import text_or_empty
from callweave.llm.hamming_links import find_spanning_links
from callweave.llm.texts import NOT_SPACE, Texts
from callweave.operators.components import with_representatives
from callweave.operators.network import Network, to_undirected_edges
from callweave.operators.skew import Lookup, lookup_join
from callweave.sources.scratch import Stored, store

_SEED = 42
_SLICE_BYTES = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a bigint: each bit is set if it is set in the XXH64 of over half the shingles.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace, ASCII-lowercased and joined by
    spaces. Duplicate shingles are counted. A shorter text forms one shingle; a null text or one with no words gives 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(chunk, shingle_words)
            for chunk in Texts.of(texts).slices(_SLICE_BYTES)
        ]
        return pa.array(np.concatenate(fingerprints))

    return simhash(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 32,
    max_cell: int = 2048,
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size)`` for every input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    minimum id in the connected component, and is null only if all of its ids are null. Null and empty texts have
    fingerprint 0 and are linked like any other; long texts are not truncated. Rows that share an id are still
    grouped by their own text, and duplicate rows are preserved. Other columns are not read.

    ``n_pivots`` and ``max_cell`` (the maximum number of fingerprints compared pairwise at once) do not affect
    the result.
    """
    fingerprints = store(
        documents.select(
            "doc_id",
            fingerprint(text_or_empty(text), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = fingerprints.rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"), count("*").alias("n_rows")
    )
    clustered = _with_representative(
        store(distinct_fingerprints), max_distance, n_pivots, max_cell
    )
    groups = clustered.groupBy("leader").agg(
        F.min("least").alias("component_id"), F.sum("n_rows").alias("group_size")
    )
    group_lookup = lookup_join(clustered, groups, "leader", n_rows=fingerprints.n_rows)
    grouped = lookup_join(
        fingerprints.rows, group_lookup, "fingerprint", n_rows=fingerprints.n_rows
    )
    return grouped.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 32,
    max_cell: int = 2048,
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ``doc_id``, with all columns, from each ``find_near_duplicate_groups`` group.

    Null ids sort last. Ties are broken by a content hash, and only one copy of an exact duplicate row is kept.
    Texts are shuffled only if the measured size of the duplicate lookup table is too large to broadcast.
    """
    prefix = unused_column_prefix(documents)
    join_keys = [f"{prefix}id", f"{prefix}text"]
    keep_col = f"{prefix}stays"
    keyed = documents.withColumns(
        {join_keys[0]: xxhash64("doc_id"), join_keys[1]: xxhash64(text_or_empty(text))}
    )
    fingerprints = keyed.select(
        "doc_id",
        *join_keys,
        fingerprint(text_or_empty(text), shingle_words).alias("fingerprint"),
    )
    stored = store(fingerprints)
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", *join_keys)

    distinct_fingerprints = stored.rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    )
    clustered = _with_representative(
        store(distinct_fingerprints), max_distance, n_pivots, max_cell
    )
    groups = clustered.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("size")
    )
    duplicate_groups = lookup_join(
        clustered.drop("first"),
        groups.filter("size > 1"),
        "leader",
        n_rows=stored.n_rows,
    )
    duplicates = lookup_join(
        stored.rows, duplicate_groups, "fingerprint", n_rows=stored.n_rows
    )
    keep_flags = duplicates.groupBy(
        *join_keys, (sort_key == col("first")).alias(keep_col)
    ).count()
    duplicate_lookup = Lookup.of(
        keep_flags.filter(f"count > 1 OR NOT {keep_col}").drop("count"),
        any_repeated=bool_or(keep_col),
    )

    flagged = duplicate_lookup.join(keyed, join_keys, "left")
    columns = [quoted(name) for name in documents.columns]
    unique_rows = flagged.filter(isnull(keep_col)).select(*columns)
    if not duplicate_lookup.metrics["any_repeated"]:
        return unique_rows
    canonical_row = min_by(struct(*columns), xxhash64(to_json(struct(*columns))))
    return unique_rows.union(
        flagged.filter(keep_col)
        .groupBy(*join_keys)
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def _with_representative(
    distinct_fingerprints: Stored, max_distance: int, n_pivots: int, max_cell: int
) -> DataFrame:
    """Add a ``leader`` column identifying the connected component of each distinct ``fingerprint``."""
    network = Network.build(
        to_undirected_edges(
            find_spanning_links(
                distinct_fingerprints, max_distance, n_pivots, max_cell
            ),
            "a",
            "b",
        )
    )
    clustered = with_representatives(
        network, distinct_fingerprints.rows.withColumnRenamed("fingerprint", "id")
    )
    return clustered.rows.withColumnRenamed("id", "fingerprint")


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    words = texts.lowered().words(NOT_SPACE)
    joined_words = np.insert(
        words.spellings.data, words.spellings.offsets[1:], ord(" ")
    ).tobytes()
    byte_offsets = words.spellings.offsets + np.arange(len(words.spellings.offsets))

    n_shingles = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    text_ids = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.minimum(words.counts, shingle_words)[text_ids]
    bounds = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined_words[start:end], _SEED) for start, end in bounds),
        "<u8",
        len(shingle_starts),
    )

    # Building a histogram per hash byte takes an eighth of the work of counting each bit.
    histograms = (
        np.bincount(256 * text_ids + lane, minlength=256 * len(texts))
        for lane in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )

"""Detect personal data (PII) by bootstrapping from identifiers with a recognizable format.

Addresses, phone numbers and card numbers are the seeds. The words next to an identifier form context patterns such
as "reach me at _", and patterns and identifiers form a bipartite graph. A pattern's confidence is the
confidence-weighted fraction of its corpus occurrences filled by trusted identifiers, and an identifier takes the
confidence of its best pattern. Scoring the two alternately propagates confidence from the seeds to formats that no
rule covers (Agichtein and Gravano, "Snowball: extracting relations from large plain-text collections", 2000).

The texts are scanned twice and never shuffled; the iterations work on pre-aggregated counts.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from callweave.llm.arrays import (
    list_array,
    combine_hashes,
    offsets_to_segment_ids,
    struct_array,
)
from callweave.llm.columns import SPANS_SCHEMA, sorted_by, text_or_empty
from callweave.llm.identifiers import SEED_RULES, SeedRule, mentions
from callweave.llm.texts import WORD_BYTES, Texts, Words
from callweave.operators.skew import HotKeys, Lookup, lookup_join
from callweave.sources.scratch import Stored, materialize_with_cleanup, store

_CONTEXT_WORDS = 3
_SLICE_BYTES = 2 * 2**20
_BLOOM_FILTER_BITS = 2**26
_MENTIONS_SCHEMA = """array<struct<kind: string, start: bigint, end: bigint, instance: bigint,
    contexts: array<struct<pattern: string, phrase: bigint>>>>"""


class Findings(NamedTuple):
    """Detection results: ``(doc_id, spans)`` per input row and ``(pattern, kind, confidence)`` per trusted pattern."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: Sequence[SeedRule] = SEED_RULES,
    min_support: int = 3,
    min_confidence: float = 0.5,
    text: str = "text",
) -> Findings:
    """Find the spans of seed rule matches and of identifiers discovered by trusted patterns.

    A pattern is trusted if it occurs next to at least ``min_support`` distinct trusted identifiers and these fill
    at least ``min_confidence`` of its occurrences. Iteration stops when no new identifiers are found. Every mention
    of a discovered identifier is reported, labelled ``contextual_`` plus its pattern's dominant kind. Spans are
    sorted by kind (seed kinds first, in rule order) and then by start.

    Null and empty texts have no spans, and long texts are not truncated. Each row gets the spans of its own text,
    including duplicate rows and rows with a null or non-unique ``doc_id``. Ties between kinds go to the name that
    sorts last. Other columns are not read.
    """
    detected_df = documents.select(
        "doc_id", _detect_mentions(text_or_empty(text), seeds).alias("mentions")
    )
    docs_df = store(detected_df.withColumn("row", monotonically_increasing_id())).rows
    mentions_df = docs_df.select("row", inline("mentions"))
    seed_instances_df = (
        mentions_df.dropna(subset="kind")
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"))
    )
    texts_df = documents.select(text_or_empty(text).alias("text"))
    graph = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _build_pattern_graph(mentions_df, texts_df, min_support),
    )
    trusted_instances = store(seed_instances_df.withColumn("confidence", lit(1.0)))
    patterns_df, instances_df = _bootstrap(
        graph, trusted_instances, min_support, min_confidence
    )

    spans = expr(
        "transform(filter(mentions, m -> m.kind IS NOT NULL), m -> (m.kind, m.start, m.end))"
    ).cast(SPANS_SCHEMA)
    if instances_df is not None:
        kind_lookup = Lookup.of(
            instances_df.select(
                "instance", concat(lit("contextual_"), "kind").alias("kind")
            )
        )
        discovered_df = kind_lookup.join(
            mentions_df.filter("kind IS NULL").select(
                "row", "start", "end", "instance"
            ),
            "instance",
        )
        contextual_spans_df = discovered_df.groupBy("row").agg(
            collect_list(struct("kind", "start", "end")).alias("added")
        )
        docs_df = docs_df.join(contextual_spans_df, "row", "left")
        spans = concat(spans, coalesce("added", array()))
    kind_order = lit(
        [prefix + rule.kind for prefix in ("", "contextual_") for rule in seeds]
    ).cast("array<string>")
    sorted_spans = sorted_by(
        spans, lambda span: [array_position(kind_order, span.kind), span.start]
    )
    return Findings(docs_df.select("doc_id", sorted_spans.alias("spans")), patterns_df)


def _build_pattern_graph(
    mentions_df: DataFrame, texts_df: DataFrame, min_support: int
) -> DataFrame:
    """Build ``(pattern, instance, share)`` edges with each identifier's share of a pattern's corpus occurrences."""
    edges = store(
        mentions_df.select("instance", inline("contexts"))
        .groupBy("pattern", "phrase", "instance")
        .count()
    )
    pattern_stats_df = edges.rows.groupBy("pattern", "phrase").agg(
        count("*").alias("support"), F.sum("count").alias("filled")
    )
    supported_patterns = store(pattern_stats_df.filter(col("support") >= min_support))
    totals_df = supported_patterns.rows.join(
        _count_phrases(texts_df, supported_patterns), "phrase"
    ).select("pattern", "occurrences", "filled")
    # Add one to the denominator so rare patterns cannot reach full confidence. Overlapping seeds can fill the same
    # occurrence twice, so `filled` may exceed `occurrences`.
    share = col("count") / (greatest("occurrences", "filled") + 1)
    edges_with_totals_df = lookup_join(
        edges.rows, totals_df, "pattern", n_rows=edges.n_rows
    )
    return edges_with_totals_df.select("pattern", "instance", share.alias("share"))


def _bootstrap(
    graph: Stored, trusted_instances: Stored, min_support: int, min_confidence: float
) -> tuple[DataFrame, DataFrame | None]:
    """Score patterns and instances alternately until no new instances are found.

    Return the trusted patterns and the trusted ``(instance, kind, confidence)`` rows. The latter is None if nothing
    beyond the seeds was discovered.
    """
    hot_keys = HotKeys.find(graph.rows, "pattern", "instance", n_rows=graph.n_rows)
    n_seeds = trusted_instances.n_rows
    top_kind = F.max(struct("confidence", "kind"))["kind"].alias("kind")
    while True:
        patterns = store(
            hot_keys.join(graph.rows, trusted_instances.rows, "instance")
            .groupBy("pattern", "kind")
            .agg(
                F.sum(col("share") * col("confidence")).alias("confidence"),
                count("*").alias("support"),
            )
            .groupBy("pattern")
            .agg(
                top_kind,
                F.round(F.sum("confidence"), 9).alias("confidence"),
                F.sum("support").alias("n"),
            )
            .filter((col("n") >= min_support) & (col("confidence") >= min_confidence))
            .drop("n")
        )
        if not patterns.n_rows:
            return patterns.rows, None
        instance_scores_df = (
            hot_keys.join(graph.rows, patterns.rows, "pattern")
            .select(*trusted_instances.rows.columns)
            .union(trusted_instances.rows)
        )
        rescored_instances = store(
            instance_scores_df.groupBy("instance").agg(
                top_kind, F.max("confidence").alias("confidence")
            )
        )
        trusted_instances.discard()
        if rescored_instances.n_rows == trusted_instances.n_rows:
            return patterns.rows, (
                rescored_instances.rows if rescored_instances.n_rows > n_seeds else None
            )
        patterns.discard()
        trusted_instances = rescored_instances


def _count_phrases(texts_df: DataFrame, target_phrases: Stored) -> DataFrame:
    """Return corpus-wide ``(phrase, occurrences)`` counts for a superset of ``target_phrases``.

    A fixed-size Bloom filter drops nearly all other phrases before the shuffle.
    """
    if not target_phrases.n_rows:
        return target_phrases.rows.selectExpr("phrase", "0L AS occurrences")
    grouped_by_cell = target_phrases.rows.groupBy(
        expr(f"shiftright(phrase & {_BLOOM_FILTER_BITS - 1}, 6) AS cell")
    )
    cell_bitmasks = grouped_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(phrase & 63))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[cell_bitmasks["cell"].to_numpy()] = cell_bitmasks["bits"].to_numpy()
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_partition_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in Texts.of(batch["text"]).slices(_SLICE_BYTES):
                hashes, in_bounds = _hash_phrases(
                    batch_slice.lowered().words(WORD_BYTES)
                )
                in_filter = (
                    bloom_broadcast.value[(hashes & _BLOOM_FILTER_BITS - 1) >> 6]
                    >> (hashes & 63)
                    & 1
                    == 1
                )
                yield pa.record_batch(
                    list(np.unique(hashes[in_bounds & in_filter], return_counts=True)),
                    ["phrase", "n"],
                )

    partial_counts_df = texts_df.mapInArrow(
        count_partition_phrases, "phrase bigint, n bigint"
    )
    return partial_counts_df.groupBy("phrase").agg(F.sum("n").alias("occurrences"))


def _hash_phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and a mask of the n-grams that stay within a single text.

    Row ``k`` covers the n-grams of ``k + 1`` words starting at each word.
    """
    hashes = [words.spellings.hashes()]
    text_indices = offsets_to_segment_ids(words.offsets)
    for shift in range(1, _CONTEXT_WORDS):
        hashes.append(combine_hashes(hashes[-1], np.roll(hashes[0], -shift)))
    n_remaining_words = (
        words.offsets[text_indices + 1] - np.arange(len(text_indices)) - 1
    )
    return (
        np.stack(hashes).view(np.int64),
        n_remaining_words >= np.arange(_CONTEXT_WORDS)[:, None],
    )


def _detect_mentions(text: Column, seeds: Sequence[SeedRule]) -> Column:
    @arrow_udf(_MENTIONS_SCHEMA)
    def extract_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_mentions(batch_slice, seeds)
                for batch_slice in Texts.of(texts).slices(_SLICE_BYTES)
            ]
        )

    return extract_mentions_udf(text)


def _extract_mentions(texts: Texts, seeds: Sequence[SeedRule]) -> pa.ListArray:
    """Extract seed and candidate mentions from each text. ``instance`` is the hash of the lowercased identifier."""
    matches = [
        (text_index, start, end, kind, text[start:end].lower())
        for text_index, text in enumerate(texts.to_arrow().to_pylist())
        for kind, start, end in mentions(text, seeds)
    ]
    text_indices, starts, ends = (
        np.array([mention[:3] for mention in matches], np.int64).reshape(-1, 3).T
    )
    unique_indices, inverse_indices = np.unique(text_indices, return_inverse=True)
    matched_texts = texts.take(unique_indices)
    byte_spans = np.stack([starts, ends]) + matched_texts.offsets[inverse_indices]
    start, end = matched_texts.code_points(inverse_indices, byte_spans)
    mention_structs = struct_array(
        kind=pa.array([mention[3] for mention in matches], pa.string()),
        start=start,
        end=end,
        instance=Texts.of([mention[4] for mention in matches]).hashes().view(np.int64),
        contexts=_extract_contexts(
            matched_texts.lowered().words(WORD_BYTES), inverse_indices, *byte_spans
        ),
    )
    return list_array(np.bincount(text_indices, minlength=len(texts)), mention_structs)


def _extract_contexts(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Extract context patterns and phrase hashes from the one to three words before and after each mention."""
    hashes, _ = _hash_phrases(words)
    word_buffer = words.spellings.data.tobytes()
    byte_offsets = words.spellings.offsets
    patterns = []
    phrase_hashes = []
    counts = np.zeros(len(text_indices), np.int64)
    word_spans = zip(
        np.searchsorted(words.ends, starts, "right"),
        np.searchsorted(words.starts, ends),
        text_indices,
        strict=True,
    )
    for mention_index, (span_start, span_end, text_index) in enumerate(word_spans):
        for n_words in range(1, _CONTEXT_WORDS + 1):
            for phrase_start, pattern_format in (
                (span_start - n_words, b"%b _"),
                (span_end, b"_ %b"),
            ):
                if (
                    words.offsets[text_index]
                    <= phrase_start
                    <= words.offsets[text_index + 1] - n_words
                ):
                    phrase = b" ".join(
                        word_buffer[byte_offsets[i] : byte_offsets[i + 1]]
                        for i in range(phrase_start, phrase_start + n_words)
                    )
                    patterns.append((pattern_format % phrase).decode(errors="replace"))
                    phrase_hashes.append(hashes[n_words - 1, phrase_start])
                    counts[mention_index] += 1
    return list_array(
        counts,
        struct_array(
            pattern=pa.array(patterns, pa.string()),
            phrase=np.array(phrase_hashes, np.int64),
        ),
    )

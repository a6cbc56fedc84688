"""Secret scanning with a trigram inverted index, using only built-in functions.

Each trigram's posting list is split into blocks of 64 document ids, stored as one bitmap per block. No task
collects a full posting list, even for frequent trigrams, and a rule's Boolean query is a bitwise expression
per block. The rule's regex runs only on the candidate documents that match the query.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from callweave.functions.columns import unused_column_prefix
from callweave.llm.columns import (
    SPANS_SCHEMA,
    let,
    prefix_sums,
    sorted_by,
    text_or_empty,
    with_struct_fields,
)
from callweave.llm.secret_rules import RULES, SecretRule
from callweave.llm.trigram_queries import Query, regex_to_query, trigrams_of
from callweave.operators.skew import Lookup


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None, text: str = "text"
) -> DataFrame:
    """Build a ``(trigram, block, postings)`` inverted index over the UTF-8 byte trigrams of the lowercased text.

    A full index can be stored and reused with any rules. An index restricted to ``trigrams`` is much smaller.
    """
    block, bit = _posting_position()
    lowercased = documents.select(
        block.alias("block"),
        bit.alias("bit"),
        lower(text).cast("binary").alias("bytes"),
    )
    starts = when(F.length("bytes") >= 3, sequence(lit(1), F.length("bytes") - 2))
    occurrences = lowercased.withColumn("at", explode(starts)).select(
        substring("bytes", col("at"), 3).cast("string").alias("trigram"), "block", "bit"
    )
    if trigrams is not None:
        occurrences = occurrences.filter(col("trigram").isin(sorted(trigrams)))
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("postings"))


def find_candidate_blocks(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with one bitmap column of matching documents per named query."""

    def compile_query(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(col("postings")[query], lit(0))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b),
            map(compile_query, query.parts),
        )

    filtered_index = index.filter(
        col("trigram").isin(sorted(_collect_query_trigrams(queries)))
    )
    blocks = filtered_index.groupBy("block").agg(
        expr("map_from_entries(collect_list((trigram, postings))) AS postings")
    )
    bitmaps = with_struct_fields(
        blocks,
        struct(*(compile_query(query).alias(name) for name, query in queries.items())),
    )
    return bitmaps.select("block", *queries).filter(
        exists(array(*queries), lambda bits: bits != 0)
    )


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: the spans of each rule's leftmost non-overlapping matches, sorted by start, then rule order.

    Rules with no required trigram scan every text. If no stored ``index`` of the same documents is given, one
    is built for ``rules``. Candidates are broadcast if their measured size is small, and shuffle-joined otherwise.

    Null and empty texts have no secrets, and long texts are scanned in full. Rows with a duplicate or null
    ``doc_id`` share postings, which only adds candidates: each row still gets the spans of its own text.
    An existing ``secrets`` column is replaced.
    """
    prefix = unused_column_prefix(documents)
    rule_cols = [f"{prefix}rule_{i}" for i in range(len(rules))]
    queries = {
        name: query
        for name, rule in zip(rule_cols, rules, strict=True)
        if (query := regex_to_query(rule.pattern))
    }
    (block, bit), join_key = _posting_position(), f"{prefix}block"
    if queries:
        if index is None:
            index = build_index(documents, _collect_query_trigrams(queries), text)
        candidates = Lookup.of(
            find_candidate_blocks(index, queries).withColumnRenamed("block", join_key)
        )
        documents = candidates.join(
            documents.withColumn(join_key, block), join_key, "left"
        )

    def match_rule(name: str, rule: SecretRule) -> Column:
        is_candidate = col(name).bitwiseAND(bit) != 0 if name in queries else lit(True)
        return when(
            is_candidate, _find_match_spans(text_or_empty(text), rule)
        ).otherwise(array())

    spans = concat(array().cast(SPANS_SCHEMA), *map(match_rule, rule_cols, rules))
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    sorted_spans = sorted_by(
        spans, lambda span: [span.start, array_position(kinds, span.kind)]
    )
    return with_struct_fields(documents, struct(sorted_spans.alias("secrets"))).drop(
        join_key, *queries
    )


def _posting_position() -> tuple[Column, Column]:
    """Return a document's block id and its bitmask within that block's postings."""
    numeric_id = coalesce(col("doc_id").try_cast("bigint"), xxhash64("doc_id"))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), numeric_id.bitwiseAND(63).cast("int")
    )
    return shiftright(numeric_id, 6), bit


def _collect_query_trigrams(queries: Mapping[str, Query]) -> set[str]:
    return set().union(*map(trigrams_of, queries.values()))


def _find_match_spans(text: Column, rule: SecretRule) -> Column:
    """Return the spans that match the rule.

    Spark does not expose match offsets, so they are computed as prefix sums of match and gap lengths.
    """

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda s: F.length(s).cast("bigint"))

    def build_span(end: Column, length: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            (end - length).alias("start"),
            end.alias("end"),
        )

    def compute_spans(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(split(text, rule.pattern), 1, size(match_lengths))
        )
        spans = zip_with(
            prefix_sums(
                zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
            ),
            match_lengths,
            build_span,
        )
        if rule.min_length:
            group_lengths = get_lengths(
                regexp_extract_all(text, lit(rule.pattern), rule.group)
            )
            spans = array_compact(
                zip_with(
                    spans,
                    group_lengths,
                    lambda span, n: when(n >= rule.min_length, span),
                )
            )
        return when(size(match_lengths) > 0, spans).otherwise(array())

    return let(
        get_lengths(regexp_extract_all(text, lit(rule.pattern), 0)), compute_spans
    )

"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

All metrics are computed per row with built-in functions, so the plan is a scan with no shuffle and cannot be
skewed by a large source or duplicate group. The ratios follow Rae et al., "Scaling language
models: methods, analysis and insights from training Gopher", 2021.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from callweave.llm.columns import let, text_or_empty, window_starts, with_struct_fields
from callweave.llm.stop_words import STOP_WORDS

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPEAT_WIDTH = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class Threshold:
    """A rule requiring the metric ``count``, optionally divided by the metric ``per``, to lie within bounds.

    Bounds are inclusive. Null metrics and ratios with a zero denominator pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a document with these metrics violates the rule."""
        value = (
            try_divide(metrics[self.count], metrics[self.per])
            if self.per
            else metrics[self.count]
        )
        return ~value.between(self.at_least, self.at_most)


# Minimum requirements for any training text: not too short and not mostly repetition.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("capitals", "n_capitals", "word_chars", at_most=0.5),
    Threshold("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def apply_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    text: str = "text",
    language: str | None = None,
) -> DataFrame:
    """Add each document's text metrics, the names of its ``broken_rules``, and ``kept`` (true if all rules pass).

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are:

    - ``n_words``, ``n_stop_words`` and ``word_chars`` (code points in words)
    - ``n_symbols`` (characters among ``#*$%&|<>``) and ``n_capitals``
    - ``n_repeat_words`` (words covered by a word trigram that occurs more than once in the text)
    - ``n_lines``, ``n_bullet_lines``, ``n_ellipsis_lines`` and ``n_dup_lines`` (duplicates of an earlier line)

    Stop words from all listed languages are counted. If a ``language`` column is given, ``n_stop_words`` is null
    when the language is null or has no stop word list, so the stop word rule passes. A null or empty text has
    no words and fails as too short. Texts are never truncated, duplicate rows get the same result, and
    input columns that share a name with an output column are replaced.
    """
    has_stop_words = col(language).isin(*stop_words) if language else lit(True)
    stop_word_forms = sorted(
        {
            form
            for words in stop_words.values()
            for word in words
            for form in (word, word.title())
        }
    )

    def evaluate_rules(metrics: Column) -> Column:
        violations = array_compact(
            array(*(when(rule.is_broken(metrics), rule.name) for rule in thresholds))
        )
        return metrics.withField(
            "broken_rules", violations.cast("array<string>")
        ).withField("kept", size(violations) == 0)

    return with_struct_fields(
        documents,
        let(
            _compute_text_metrics(text_or_empty(text), stop_word_forms, has_stop_words),
            evaluate_rules,
        ),
    )


def _compute_text_metrics(
    text: Column, stop_words: Sequence[str], has_stop_words: Column
) -> Column:
    def build_metrics(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": when(
                has_stop_words,
                size(F.filter(words, lambda word: word.isin(*stop_words))),
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(r"[.…](?<=\.\.\.|…)\s*$"))
            ),
        }
        return struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    all_words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        struct(all_words.alias("words"), all_lines.alias("lines")), build_metrics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact match."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WIDTH)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    hashed = transform(window_starts(words, _REPEAT_WIDTH), pack_hash_and_start)
    candidates = _keep_duplicates(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    starts = _keep_duplicates(
        transform(candidates, resolve_phrase), lambda candidate: candidate.phrase
    )["start"]
    covered = flatten(
        transform(
            starts,
            lambda start: array(*(start + offset for offset in range(_REPEAT_WIDTH))),
        )
    )
    return size(array_distinct(covered))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)

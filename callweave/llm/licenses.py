"""Licence detection by the Dice coefficient of word bigrams.

Sets A and B have the coefficient 2|A∩B| / (|A| + |B|). To reach a threshold t they must share at least
t / (2 - t) of either, which bounds the size of one by that of the other. The bound first prunes the templates
that a document cannot hold anywhere, which for most documents is all of them, and then the passages that a
remaining template cannot match. The templates are part of the plan, so nothing is joined or shuffled.
"""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    concat_ws,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from callweave.llm.columns import (
    let,
    prefix_sums,
    sorted_by,
    text_or_empty,
    window_starts,
    with_struct_fields,
)
from callweave.llm.license_templates import TEMPLATES, Template

_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_SENTENCE_SEPARATOR = r"[\n\r]|[.!?;:]\s"
_BRITISH, _AMERICAN = "licenc", "licens"
_TEMPLATES_SCHEMA = """array<struct<
    license: string, words: array<string>, bigrams: array<string>, required: array<string>,
    min_dice: double, least: int, most: int, n_words: int, longest: int>>"""
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add ``licenses``, the ``(license, dice)`` that each document states, and the first as ``license`` and ``dice``.

    Case, punctuation, line wrapping and the spelling of "licence" do not matter. A template is compared with every
    run of lines or sentences that begins and ends mostly in its words, and with every run of as many words as it
    has, so a notice is found anywhere in a text or sentence of any length. Where matches overlap, the one that
    shares most bigrams, weighted by its coefficient, wins. Licences are listed in that order too, each once, with
    ties going to the first identifier.

    A text without a licence, such as a null or empty one, gets an empty list and nulls. Repeated rows get the same
    result, and input columns named like a result are replaced.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must lie above 0 and up to 1, not {min_dice}")
    described = [_compile_template(template, min_dice) for template in templates]
    whole_text = text_or_empty(text)

    def best_matches(candidates: Column) -> Column:
        sentences = F.filter(
            transform(split(whole_text, _SENTENCE_SEPARATOR), _words),
            lambda s: F.size(s) > 0,
        )
        matches = let(
            let(sentences, _build_text_layout),
            lambda laid: transform(candidates, lambda one: _best_match(laid, one)),
        )
        return when(F.size(candidates) > 0, array_compact(matches)).otherwise(array())

    def summary(found: Column) -> Column:
        first = get(found, 0)
        return struct(
            first.license.alias("license"),
            first.dice.alias("dice"),
            found.alias("licenses"),
        )

    ranked = sorted_by(
        let(_candidate_templates(whole_text, described), best_matches),
        lambda one: [-one.weight, one.license],
    )
    return with_struct_fields(
        documents,
        let(
            let(let(ranked, _suppress_overlapping_matches), _deduplicate_by_license),
            summary,
        ),
    )


def _compile_template(template: Template, min_dice: float) -> dict:
    """A template's words and bigrams, and the bounds on a matching passage: in distinct bigrams, and in words."""

    def words(text: str) -> list[str]:
        return regex.sub(
            _WORD_SEPARATOR, " ", text.lower().replace(_BRITISH, _AMERICAN)
        ).split()

    def bigrams(text: str) -> list[str]:
        return sorted({" ".join(pair) for pair in pairwise(words(text))})

    size = len(bigrams(template.text))
    share = min_dice / (2 - min_dice)
    if not size:
        raise ValueError(f"a template of {template.license} has fewer than two words")
    return {
        "license": template.license,
        "words": sorted(set(words(template.text))),
        "bigrams": bigrams(template.text),
        "required": bigrams(template.required),
        "min_dice": min_dice,
        "least": math.ceil(size * share - _EPSILON),
        "most": math.floor(size / share + _EPSILON),
        "n_words": len(words(template.text)),
        "longest": math.ceil(len(words(template.text)) / share),
    }


def _words(text: Column) -> Column:
    return array_remove(
        split(replace(lower(text), lit(_BRITISH), lit(_AMERICAN)), _WORD_SEPARATOR), ""
    )


def _bigrams(words: Column) -> Column:
    return transform(
        window_starts(words, 2),
        lambda at: concat_ws(" ", get(words, at), get(words, at + 1)),
    )


def _contains_all(bigrams: Column, required: Column) -> Column:
    return forall(required, lambda bigram: array_contains(bigrams, bigram))


def _candidate_templates(text: Column, templates: Sequence[dict]) -> Column:
    """The templates of which the whole text holds enough bigrams for any passage to match."""
    table = from_json(lit(json.dumps(templates)), _TEMPLATES_SCHEMA)
    in_any = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )

    def within_reach(held: Column) -> Column:
        return F.filter(
            table,
            lambda template: (F.size(held) >= template.least)
            & _contains_all(held, template.required)
            & (F.size(array_intersect(template.bigrams, held)) >= template.least),
        )

    return let(
        array_distinct(
            F.filter(let(_words(text), _bigrams), lambda pair: pair.isin(in_any))
        ),
        within_reach,
    )


def _build_text_layout(sentences: Column) -> Column:
    """A text's ``sentences``, its ``bigrams`` in order, and the ``offsets`` of the sentences among its words."""
    offsets = array_prepend(
        prefix_sums(transform(sentences, lambda words: F.size(words))), 0
    )
    bigrams = let(flatten(sentences), _bigrams)
    return struct(
        sentences.alias("sentences"), bigrams.alias("bigrams"), offsets.alias("offsets")
    )


def _best_match(layout: Column, template: Column) -> Column:
    """The passage that matches the template best, or null if none reaches its bound.

    It claims only the words from its first shared bigram to its last, and so does not displace a notice beside it.
    """

    def best(hits: Column) -> Column:
        def trimmed(match: Column) -> Column:
            shared = F.filter(hits, lambda at: at.between(match.first, match.last - 1))
            return match.withField("first", array_min(shared)).withField(
                "last", array_max(shared) + 1
            )

        found = greatest(
            _best_sentence_match(layout, template),
            _best_window_match(layout.bigrams, hits, template),
        )
        return let(found, trimmed)

    positions = window_starts(layout.bigrams, 1)
    return let(
        F.filter(
            positions, lambda at: array_contains(template.bigrams, layout.bigrams[at])
        ),
        best,
    )


def _match_passage(
    bigrams: Column, first: Column, last: Column, template: Column
) -> Column:
    """The match of the words from ``first`` to ``last``, or null if they do not reach the template's bound."""

    def score(held: Column) -> Column:
        shared = F.size(array_intersect(held, template.bigrams))
        dice = 2 * shared / (F.size(held) + F.size(template.bigrams))
        fits = F.size(held).between(template.least, template.most) & _contains_all(
            held, template.required
        )
        match = {
            "dice": dice,
            "weight": dice * shared,
            "license": template.license,
            "first": first,
            "last": last,
        }
        found = struct(*(value.alias(name) for name, value in match.items()))
        return when(fits & (dice >= template.min_dice), found)

    return let(array_distinct(F.slice(bigrams, first + 1, last - first)), score)


def _best_sentence_match(layout: Column, template: Column) -> Column:
    """The best match among the runs of whole sentences."""
    sentences = layout.sentences
    offsets = layout.offsets

    def resembles(at: Column) -> Column:
        words = array_distinct(sentences[at])
        return 2 * F.size(array_intersect(template.words, words)) >= F.size(words)

    def best(ends: Column) -> Column:
        def best_from(first: Column, at: Column) -> Column:
            stops = transform(
                F.slice(ends, at + 1, template.longest), lambda last: offsets[last + 1]
            )
            near = F.filter(
                stops, lambda stop: stop - offsets[first] <= template.longest
            )
            return array_max(
                transform(
                    near,
                    lambda to: _match_passage(
                        layout.bigrams, offsets[first], to - 1, template
                    ),
                )
            )

        return array_max(transform(ends, best_from))

    return let(F.filter(window_starts(sentences, 1), resembles), best)


def _best_window_match(bigrams: Column, hits: Column, template: Column) -> Column:
    """The best match among the runs of as many words as the template has.

    ``hits`` are the positions of the template's bigrams. Each run that holds enough of them is tried at its first.
    """
    width = template.n_words - 1

    def best_from(hit: Column, at: Column) -> Column:
        needed = get(hits, at + template.least - 1)
        earliest = greatest(lit(0), get(hits, at - 1) + 1, needed + 1 - width)
        latest = least(hit, F.size(bigrams) - width)
        matches = transform(
            sequence(earliest, latest),
            lambda on: _match_passage(bigrams, on, on + width, template),
        )
        return when(needed.isNotNull() & (earliest <= latest), array_max(matches))

    return array_max(transform(hits, best_from))


def _suppress_overlapping_matches(ranked: Column) -> Column:
    """The matches whose passage overlaps that of no better match."""

    def has_rival(match: Column, at: Column) -> Column:
        return exists(
            F.slice(ranked, 1, at),
            lambda rival: (rival.first <= match.last) & (match.first <= rival.last),
        )

    return F.filter(ranked, lambda match, at: ~has_rival(match, at))


def _deduplicate_by_license(ranked: Column) -> Column:
    firsts = F.filter(
        ranked,
        lambda match, at: array_position(ranked.license, match.license) == at + 1,
    )
    return transform(
        firsts,
        lambda match: struct(match.license.alias("license"), match.dice.alias("dice")),
    )

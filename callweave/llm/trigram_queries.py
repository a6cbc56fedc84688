"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. Trigrams are lowercase ASCII, so one index
serves both case-sensitive and case-insensitive patterns. Unsupported constructs add no constraints: a query may
produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as opcodes
from re import _parser as parser
from typing import Any, NamedTuple

# A subpattern that matches more strings than this is not selective enough for an index lookup.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 8


class BooleanQuery(NamedTuple):
    """Combines the subqueries in ``parts`` with AND if ``needs_all`` is true, otherwise with OR."""

    needs_all: bool
    parts: tuple["Query", ...]


Query = str | BooleanQuery


def regex_to_query(pattern: str) -> Query | None:
    """Return a query that every matching text satisfies, or None if the pattern has no required trigrams.

    Also returns None for syntax that Java and Python interpret differently, such as nested character classes.
    """
    if re.search(r"\[[^\]]*(\[|&&)|\\v", pattern):
        return None
    try:
        return _as_query(_analyze_sequence(parser.parse(pattern)))
    except re.error:
        return None


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


# Analysis result for a subpattern: the exact strings it matches if known, otherwise a query, or None if unconstrained.
_MatchInfo = set[str] | Query | None


def _combine(needs_all: bool, queries: Iterable[Query | None]) -> Query | None:
    distinct = list(dict.fromkeys(queries))
    parts = tuple(query for query in distinct if query is not None)
    if not parts or (not needs_all and None in distinct):
        return None
    return parts[0] if len(parts) == 1 else BooleanQuery(needs_all, parts)


def _as_query(known: _MatchInfo) -> Query | None:
    if not isinstance(known, set):
        return known
    alternatives = (
        _combine(True, (string[i : i + 3] for i in range(len(string) - 2)))
        for string in sorted(known)
    )
    return _combine(False, alternatives)


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _MatchInfo:
    return _concatenate(_analyze_node(opcode, argument) for opcode, argument in nodes)


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    constraints: list[_MatchInfo] = []
    exact_strings = {""}
    for part in parts:
        if not isinstance(part, set):
            constraints += [exact_strings, part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            constraints.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = {left + right for left in exact_strings for right in part}
    return (
        _combine(True, map(_as_query, [*constraints, exact_strings]))
        if constraints
        else exact_strings
    )


def _analyze_node(opcode: Any, argument: Any) -> _MatchInfo:
    match opcode:
        case opcodes.LITERAL:
            return _expand_char_class([(opcode, argument)])
        case opcodes.IN:
            return _expand_char_class(argument)
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT:
            return {""}
        case opcodes.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case opcodes.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _combine(False, map(_as_query, branches))
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT:
            min_count = argument[0]
            max_count = argument[1]
            body = _analyze_sequence(argument[2])
            if (min_count, max_count) == (0, 1) and isinstance(body, set):
                return body | {""}
            # Repetitions beyond the third add no new trigrams.
            repeats = _concatenate([body] * min(min_count, 3))
            return repeats if min_count == max_count <= 3 else _as_query(repeats)
    return None


def _expand_char_class(members: Iterable[tuple[Any, Any]]) -> set[str] | None:
    characters: set[str] = set()
    for opcode, argument in members:
        if opcode not in (opcodes.LITERAL, opcodes.RANGE):
            return None
        first, last = argument if opcode is opcodes.RANGE else (argument, argument)
        if last > 127:
            return None
        characters.update(chr(code).lower() for code in range(first, last + 1))
    return characters if len(characters) <= _MAX_CLASS_SIZE else None

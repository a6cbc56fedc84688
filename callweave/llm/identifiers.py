"""Detect identifiers in a text: PII confirmed by its format, and candidates that may be PII."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex


class SeedRule(NamedTuple):
    """A ``regex`` package pattern over UTF-8 bytes whose matches count as PII if they pass validation."""

    kind: str
    pattern: bytes
    is_valid: Callable[[bytes], bool] = bool


def _digits(match: bytes) -> list[int]:
    return [byte - ord("0") for byte in match if ord("0") <= byte <= ord("9")]


def _is_ip_address(match: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in match.split(b".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 8 <= len(_digits(match)) <= 15


# (*SKIP) and the lookbehind do not affect results. They avoid retrying a failed match at every position of a long run.
SEED_RULES = (
    SeedRule("email", rb"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    SeedRule("ip", rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}", _is_ip_address),
    SeedRule("card", rb"[0-9](?:[ -]?[0-9]++)++", _is_card),
    SeedRule("phone", rb"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# Matches digit groups, as in phone or account numbers, or tokens with internal punctuation. Plain words are skipped.
_CANDIDATE_RE = regex.compile(
    rb"[A-Za-z\x80-\xff]++(?:[.:/+-][A-Za-z\x80-\xff]++)*+(?![\w@]|[.:/+-]\w)(*SKIP)(*FAIL)"
    rb"|\+?\(?[0-9]{1,6}\)?(?:[ .-]\(?[0-9]{2,8}\)?){1,6}(?![\w@]|[.:/+-]\w)"
    rb"|@?[\w\x80-\xff]++(?:[.:/+@-][\w\x80-\xff]++)*+"
)
_CANDIDATE_PREFILTER_RE = regex.compile(rb"[0-9@_]")
_MIN_CANDIDATE_BYTES = 5


def mentions(
    text: bytes, rules: Sequence[SeedRule]
) -> Iterator[tuple[str | None, int, int]]:
    """Yield ``(kind, start, end)`` byte spans for valid rule matches, then for candidates that do not overlap them.

    Candidates have kind ``None``. Matches are leftmost and do not overlap within a kind. A rule does not rescan
    text that fails its validation.
    """
    matched_mask = bytearray(len(text))
    for kind, pattern, is_valid in rules:
        for match in regex.finditer(pattern, text):
            if is_valid(match[0]):
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span()
    for match in (
        _CANDIDATE_RE.finditer(text) if _CANDIDATE_PREFILTER_RE.search(text) else ()
    ):
        if (
            len(match[0]) >= _MIN_CANDIDATE_BYTES
            and matched_mask.find(1, *match.span()) < 0
        ):
            yield None, *match.span()

"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

import xxhash

from callweave.llm.secret_rules import BASE_RULES, RULES

Span = tuple[str, int, int]

WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256_hex(text: str) -> str:
    """Return the SHA-256 hex digest of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def joined(spans: Sequence[Span]) -> str:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def _is_card_number(digits: str) -> bool:
    luhn_terms = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(map(int, "".join(luhn_terms))) % 10 == 0


def find_pii_spans(text: str | None) -> list[Span]:
    """Find email addresses, IP addresses, card numbers and phone numbers, ordered by kind and start offset."""

    def to_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: _is_card_number(to_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(to_digits(match)) <= 15,
        ),
    }
    if not re.search("[0-9@]", text or ""):
        return []
    return [
        (kind, *m.span())
        for kind, (rule, valid) in rules.items()
        for m in re.finditer(rule, text)
        if valid(m[0])
    ]


def find_base_secrets(text: str | None) -> list[Span]:
    """Find credential assignments, access keys and hexadecimal strings, sorted by start offset."""
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def secrets(text: str | None) -> list[Span]:
    """Scan the full text with every secret rule and return the matches sorted by start offset."""
    extra_rules = RULES[len(BASE_RULES) :]
    spans = [
        (rule.kind, *m.span())
        for rule in extra_rules
        for m in re.finditer(rule.pattern, text or "", re.A)
    ]
    return sorted(find_base_secrets(text) + spans, key=lambda span: span[1])


def index_benchmark_ngrams(
    items: Sequence[tuple], n: int = 13
) -> dict[tuple[str, ...], set[str]]:
    """Map each word n-gram to the ids of the benchmark items that contain it."""
    ngram_index = {}
    for item_id, text in items:
        words = re.findall(_ALPHANUMERIC, _ascii_lower(text))
        for i in range(max(len(words) - n + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + n]), set()).update(
                [] if item_id is None else [str(item_id)]
            )
    return ngram_index


def measure_contamination(
    text: str | None, ngram_index: dict
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Return the word count, matched word count, matched item ids, and merged spans of the matched words."""
    tokens = list(re.finditer(_ALPHANUMERIC, _ascii_lower(text)))
    words = [token[0] for token in tokens]
    matched_indices = set()
    item_ids = set()
    for n in {len(ngram) for ngram in ngram_index}:
        for i in range(len(words) - n + 1):
            if (ngram := tuple(words[i : i + n])) in ngram_index:
                matched_indices.update(range(i, i + n))
                item_ids |= ngram_index[ngram]
    starts = [
        tokens[i].start()
        for i in sorted(matched_indices)
        if i - 1 not in matched_indices
    ]
    ends = [
        tokens[i].end() for i in sorted(matched_indices) if i + 1 not in matched_indices
    ]
    return (
        len(words),
        len(matched_indices),
        sorted(item_ids),
        list(zip(starts, ends, strict=True)),
    )


def simhash(text: str | None, n: int = 4) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text from shingles of ``n`` words."""
    words = re.findall(WORD, _ascii_lower(text))
    shingles = [
        " ".join(words[i : i + n])
        for i in range(max(len(words) - n + 1, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def cluster_by_hamming_distance(
    fingerprints: Sequence[int], max_distance: int = 4
) -> list[set[int]]:
    """Group fingerprints into connected components, linking pairs within Hamming distance ``max_distance``."""
    unvisited, clusters = set(fingerprints), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            cluster += neighbours
        clusters.append(set(cluster))
    return clusters

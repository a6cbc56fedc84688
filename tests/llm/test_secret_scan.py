"""Tests that the indexed secret scan matches a full scan. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from callweave.llm import queries
from callweave.llm.redaction import redact
from callweave.llm.secret_rules import RULES, SecretRule
from callweave.llm.secret_scan import build_index, find_candidate_blocks, scan_secrets
from callweave.llm.trigram_queries import Query, regex_to_query
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import write_corpus
from tests.sessions import create_stress_session

FRAGMENTS = [
    "PassWord = 'not-a-real-one'",
    '"apikey":"made/up+value=="',
    "token=password: swallowed-by-a-failed-match",
    "secret=elevenchars",
    "AKIA" + "X" * 13,
    "AKIA" + "X" * 14,
    "0123456789abcde",
    "0123456789abcdef",
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "Bearer " + "x" * 24,
    "postgres://user:invented@db.example.org",
    "ghp_" + "x" * 36,
    "glpat-" + "x" * 20,
    "AIza" + "x" * 35,
    "xoxb-" + "x" * 12,
    "sk_live_" + "x" * 16,
    "İ😀é",
]


def _satisfies(text: str, query: Query | None) -> bool:
    if query is None or isinstance(query, str):
        return query is None or query in text.lower()
    return (all if query.needs_all else any)(
        _satisfies(text, subquery) for subquery in query.parts
    )


@pytest.fixture
def leaky_rows(mixed_rows):
    rng = random.Random(0)
    texts = [
        rng.choice(["", " ", "\n"]).join(rng.choices(FRAGMENTS, k=rng.randint(1, 5)))
        for _ in range(200)
    ]
    return [
        *mixed_rows,
        *enumerate(texts),
        (None, FRAGMENTS[0]),
        (7, " ".join(FRAGMENTS) * 300),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_findings_match_brute_force(spark, leaky_rows, tmp_path, broadcasts):
    session = spark if broadcasts else create_stress_session(spark, hot_rows=40)
    result_df = queries.secret_findings(
        session, write_corpus(tmp_path, documents=leaky_rows)
    )
    expected = []
    for doc_id, text in leaky_rows:
        base_spans, spans = brute_force.find_base_secrets(text), brute_force.secrets(
            text
        )
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256_hex(brute_force.joined(base_spans)),
                brute_force.joined(spans),
            )
        )
    assert_same_rows(result_df.collect(), expected)
    assert all(any(f"{rule.kind}:" in row[-1] for row in expected) for rule in RULES)
    assert not any(node in get_physical_plan(result_df) for node in ("Python", "Arrow"))


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "abc", "bca", "[ab]", "[^a]", ".", r"\b", "(?=a)", "é"]
    ),
    lambda subpatterns: st.one_of(
        st.lists(subpatterns, min_size=2, max_size=4).map("".join),
        st.lists(subpatterns, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds(
            "(?:{}){}".format,
            subpatterns,
            st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}", "{0}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "C", "abc", "bca", " ", "é"]), max_size=8),
        max_size=30,
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    for text in map("".join, texts):
        assert _satisfies(text, regex_to_query(pattern)) or not re.search(pattern, text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [rule.kind for rule in RULES if regex_to_query(rule.pattern) is None] == [
        "hex"
    ]
    assert all(
        regex_to_query(pattern) is None
        for pattern in ("ab.cd", "abc|d", "(abc)*", r"abc\p{L}", "[a-c[x]]yz")
    )
    assert not _satisfies("a token_id", regex_to_query("token(s|ized)"))


def test_postings_are_intersected_per_document(documents):
    index = build_index(
        documents(
            [(0, "tok"), (1, "oken"), (2, "TOKEN"), (64, "ken oke tok"), (200, "none")]
        )
    )
    assert collect_sorted_rows(
        find_candidate_blocks(index, {"found": regex_to_query("token")})
    ) == [(0, 0b100), (1, 0b1)]


def test_prebuilt_index_determines_candidate_documents(documents):
    rules = [SecretRule("pin", r"pin-[0-9]+"), SecretRule("digits", "[0-9]{6}")]
    index = build_index(documents([(1, "pin-1")]))
    result_df = scan_secrets(documents([(1, "pin-1"), (2, "pin-123456")]), rules, index)
    assert collect_sorted_rows(result_df, "doc_id", "secrets") == [
        (1, (("pin", 0, 5),)),
        (2, (("digits", 4, 10),)),
    ]


def test_redaction_merges_spans_and_uses_code_point_offsets(frame):
    cases = [
        ("😀é-x﻿y", [(2, 4)], "😀é#﻿y"),
        ("abcdefgh", [(5, 6), (0, 3), (1, 2), (3, 4), (7, 8)], "#e#g#"),
        ("abc", [(0, 3)], "#"),
        ("abc", [], "abc"),
        (None, [], None),
    ]
    df = frame(
        "text string, spans array<struct<start: bigint, end: bigint>>, expected string",
        cases,
    )
    assert df.filter(
        ~redact(col("text"), col("spans"), "#").eqNullSafe(col("expected"))
    ).isEmpty()

"""Tests that PII seed rules match exactly and bootstrapping uses only reliable patterns. All identifiers are fake."""

import random

import pytest

from callweave.llm import queries
from callweave.llm.identifiers import SEED_RULES, mentions
from callweave.llm.personal_data import find_personal_data
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import generate_prose, write_corpus
from tests.sessions import create_stress_session

PII_FRAGMENTS = [
    *"a1@.. -+_(é😀",
    "a@b.c",
    "10.0.0.255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 (555) 555-0100",
]


def _generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(PII_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)
    ]


def test_seed_rules_match_brute_force():
    for text in _generate_random_texts(20_000):
        text = text.encode("ascii", "replace")
        assert [
            mention for mention in mentions(text, SEED_RULES) if mention[0]
        ] == brute_force.find_pii_spans(text.decode())


@pytest.mark.parametrize(
    "run", [b"a", b"1", b"1.", b"a.", b"a@", b"+1", b"1 ", b"a_", b"a-"]
)
def test_scans_repetitive_input_in_linear_time(run):
    assert ("email", 0, 5) in list(
        mentions(b"a@b.c " + run * 300_000 + b"@", SEED_RULES)
    )


def test_base_findings_match_brute_force(spark, mixed_rows, tmp_path):
    rows = [
        *mixed_rows,
        *enumerate(_generate_random_texts(300)),
        (None, "é a@b.c " * 3_000),
    ]
    actual = queries.personal_data_findings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = []
    for doc_id, text in rows:
        spans = brute_force.find_pii_spans(text)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in SEED_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256_hex(brute_force.joined(spans)),
                brute_force.joined(spans),
            )
        )
    assert_same_rows(
        [
            (*row[:-1], row.spans.partition("contextual_")[0].rstrip(","))
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_confidence_propagates_across_iterations_but_not_through_generic_patterns(
    spark, documents, broadcasts
):
    handles = [f"handle_{i}" for i in range(6)]
    sentences = [
        *(f"reach me at user{i}@example.org" for i in range(40)),
        *(f"reach me at {handle}" for handle in handles),
        *(f"mein Spitzname lautet {handle}" for handle in handles * 3),
        "mein Spitzname lautet @zoë_99",
        *(f"ring +1 555 555 01{i:02}" for i in range(12)),
        "ring (555) 555-0199",
        *(f"of the other{i}@example.org" for i in range(10)),
        *["of the year"] * 100,
        "of the model-3000",
    ]
    texts = [
        f"{generate_prose(i, 9)} {sentence} {generate_prose(-i, 8)}"
        for i, sentence in enumerate(sentences, 1)
    ]
    session = spark if broadcasts else create_stress_session(spark, hot_rows=30)
    findings = find_personal_data(documents(enumerate(texts), session))

    actual = {
        (texts[row.doc_id][start:end], kind)
        for row in findings.spans.collect()
        for kind, start, end in row.spans
    }
    expected = {(name, "contextual_email") for name in (*handles, "@zoë_99")}
    expected.add(("(555) 555-0199", "contextual_phone"))
    assert {pair for pair in actual if pair[1].startswith("contextual")} == expected
    confidence = {row.pattern: row.confidence for row in findings.patterns.collect()}
    assert 1 > confidence["reach me at _"] > confidence["spitzname lautet _"] > 0.5
    assert "of the _" not in confidence

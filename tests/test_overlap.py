"""Tests for overlap scores against a worked example and a set-based reference implementation."""

import random
from datetime import datetime
from itertools import combinations
from math import comb

import pytest

from callweave.operators import overlap
from callweave.operators.contacts import first_calls
from callweave.operators.surroundings import Surroundings
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import call_time
from tests.sessions import create_stress_session


def _day(day):
    return datetime(2017, 8, day)


def _build_inputs(frame, calls, cutoffs, registered):
    rows = [
        (caller, receiver, call_time(_day(day)) if day else None)
        for caller, receiver, day in calls
    ]
    return (
        first_calls(
            frame("phone string, receiverphone string, first_call_time bigint", rows)
        ),
        frame(
            "phone string, cutoff timestamp_ntz",
            [(phone, _day(day)) for phone, day in cutoffs],
        ),
        frame("phone string", [(phone,) for phone in registered]),
    )


class TestWorkedExample:
    """A and D share contact B, whose first call to F (on the 15th) is after D's cutoff but before A's."""

    CALLS = [
        *(("A", "B", 1), ("C", "A", 5), ("A", "E", 25), ("B", "C", 2), ("B", "D", 3)),
        *(("B", "F", 15), ("D", "F", 4), ("A", "G", 6), ("D", "D", 1), ("H", "B", 29)),
    ]
    CUTOFFS = [("A", 20), ("D", 10), ("H", 12)]

    def test_pooled_scores_include_later_call_and_omit_phones_without_contacts(
        self, frame
    ):
        scores_df = overlap.pooled_scores(
            *_build_inputs(frame, self.CALLS, self.CUTOFFS, "BD")
        )
        assert collect_sorted_rows(scores_df) == [("A", 3, 2, 2 / 3), ("D", 2, 2, 1.0)]

    def test_own_cutoff_scores_exclude_later_call_and_cover_all_subjects(self, frame):
        scores_df = overlap.compute_own_cutoff_scores(
            *_build_inputs(frame, self.CALLS, self.CUTOFFS, "ABDH")
        )
        assert collect_sorted_rows(scores_df, "phone", "score") == [
            ("A", 2 / 3),
            ("D", 0.5),
            ("H", 0.0),
        ]

    def test_evidence_selects_first_contact_on_tie(self, frame):
        evidence_df = overlap.get_score_evidence(
            *_build_inputs(frame, self.CALLS, self.CUTOFFS, "ABDH")
        )
        assert collect_sorted_rows(evidence_df) == [
            ("A", "B", ("B", "C"), 2 / 3),
            ("D", "B", ("B",), 0.5),
        ]


@pytest.mark.parametrize("seed", [0, 1])
def test_review_scores_match_set_based_reference_on_random_graph(frame, seed):
    rng = random.Random(seed)
    phones = ["", " 1", *map(str, range(150))]
    endpoints = [None, *phones[:25]]
    days = [None, *range(1, 12)]
    calls = [
        (rng.choice(endpoints), rng.choice(endpoints), rng.choice(days))
        for _ in range(220)
    ]
    calls += [(hub, phone, rng.choice(days)) for hub in phones[:3] for phone in phones]
    requests = {(rng.choice(phones[:40]), rng.randrange(1, 13)) for _ in range(45)}
    registered = set(rng.sample(phones[:30], 15))

    def get_contacts(phone, cutoff):
        pairs = [
            (caller, receiver)
            for caller, receiver, day in calls
            if day and day < cutoff and phone in (caller, receiver)
        ]
        return {endpoint for pair in pairs for endpoint in pair} - {phone, None}

    def compute_overlap_counts(phone, cutoff, contact_cutoffs):
        contacts = get_contacts(phone, cutoff)
        neighbourhoods = [
            {contact} | get_contacts(contact, contact_cutoffs.get(contact, cutoff))
            for contact in contacts & registered
        ]
        return len(contacts), max(
            (len(contacts & neighbourhood) for neighbourhood in neighbourhoods),
            default=0,
        )

    own_cutoff_counts = [
        (phone, _day(cutoff), *compute_overlap_counts(phone, cutoff, {}))
        for phone, cutoff in requests
    ]
    scores_df = overlap.compute_request_scores(
        *_build_inputs(frame, calls, [*requests, *requests], registered)
    )
    assert_same_rows(
        scores_df.collect(),
        [
            (phone, cutoff, n_contacts, n_shared / max(n_contacts, 1))
            for phone, cutoff, n_contacts, n_shared in own_cutoff_counts
        ],
    )

    subjects = sorted(dict(sorted(requests)).items(), key=lambda subject: subject[1])
    latest_cutoffs = {
        contact: cutoff
        for phone, cutoff in subjects
        for contact in get_contacts(phone, cutoff)
    }
    pooled_counts = [
        (phone, *compute_overlap_counts(phone, cutoff, latest_cutoffs))
        for phone, cutoff in subjects
    ]
    scores_df = overlap.pooled_scores(
        *_build_inputs(frame, calls, subjects, registered)
    )
    assert_same_rows(
        scores_df.collect(),
        [
            (phone, n_contacts, n_shared, n_shared / n_contacts)
            for phone, n_contacts, n_shared in pooled_counts
            if n_contacts
        ],
    )


@pytest.mark.parametrize("subject", ["000", "150", "299"])
def test_single_subject_in_clique_generates_wedges_only_for_own_triangles(
    frame, subject
):
    phones = [f"{number:03}" for number in range(300)]
    inputs = _build_inputs(
        frame, [(*pair, 1) for pair in combinations(phones, 2)], [(subject, 2)], phones
    )
    assert Surroundings.find(*inputs[:2]).wedges().count() == comb(299, 2)
    assert collect_sorted_rows(overlap.pooled_scores(*inputs)) == [
        (subject, 299, 299, 1.0)
    ]


def test_hubs_as_subject_and_contact_generate_one_wedge_per_triangle(spark, frame):
    session = create_stress_session(spark)
    receivers = [str(number) for number in range(2_000)]
    calls = [
        ("!a", "!b", 1),
        *((hub, phone, 1) for hub in ("!a", "!b") for phone in receivers),
    ]
    inputs = _build_inputs(
        lambda *args: frame(*args, session), calls, [("!a", 2), ("7", 2)], ["!b"]
    )
    surroundings = Surroundings.find(*inputs[:2])
    assert len(surroundings.network.hubs.slices) == 2
    assert collect_sorted_rows(surroundings.wedges(), "a") == [
        (phone,) for phone in sorted(receivers)
    ]
    assert collect_sorted_rows(overlap.pooled_scores(*inputs)) == [
        ("!a", 2_001, 2_001, 1.0),
        ("7", 2, 2, 1.0),
    ]

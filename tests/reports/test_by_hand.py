"""Test reports against naive pure-Python implementations of their definitions."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.reports.plain_tables import (
    LATEST_SNAPSHOT,
    ReferenceTables,
    get_earliest_times,
    number,
    time_of,
)
from tests.reports.results import covers_reports

FIRST_SNAPSHOT = "20170606"


@pytest.fixture(scope="package")
def plain(tables):
    return ReferenceTables(tables)


def _get_cutoffs(cohort):
    return {phone: cutoff for phone, (_, cutoff) in cohort.items()}


def _jaccard_similarity(contacts, other):
    n_common = len(contacts & other)
    return n_common / (len(contacts) + len(other) - n_common)


def _find_similar_pairs(contacts, among):
    """Return the pairs with at least five common contacts and a Jaccard similarity of at least 0.5."""
    pairs = combinations(
        sorted(phone for phone in among if len(contacts[phone]) >= 5), 2
    )
    return [
        (a, b)
        for a, b in pairs
        if len(contacts[a] & contacts[b]) >= 5
        and _jaccard_similarity(contacts[a], contacts[b]) >= 0.5
    ]


def _find_connected_neighbor_pairs(graph, vertex):
    return sorted(
        (u, w) for u in graph[vertex] for w in graph[u] & graph[vertex] if u < w
    )


@covers_reports("cohort_subjects")
def test_cohort_subjects(rows, plain):
    assert_same_rows(
        rows,
        [(phone, *attributes) for phone, attributes in plain.cohort("2017-08").items()],
    )


@covers_reports("member_labels")
def test_member_labels(rows, plain):
    assert_same_rows(rows, plain.labels().items())


@covers_reports("overlap_by_number")
def test_overlap_scores_use_normalized_phones(rows, plain):
    def normalize_phone(phone):
        return None if number(phone) is None else str(number(phone))

    scores = plain.scores(
        _get_cutoffs(plain.cohort("2017-08", normalize_phone)), key=normalize_phone
    )
    expected = [
        (phone, n_contacts, float(score))
        for phone, (n_contacts, score) in scores.items()
    ]
    assert_same_rows([(row.phone, row.n_contacts, row.score) for row in rows], expected)


@covers_reports("overlap_threshold_report")
def test_precision_and_recall_by_threshold(rows, plain):
    cohort, expected = plain.cohort("2017-08"), []
    scored = [
        (cohort[phone][0], score)
        for phone, (_, score) in plain.scores(_get_cutoffs(cohort)).items()
    ]
    for percent in range(0, 101, 10):
        rejected = [
            flagged for flagged, score in scored if score >= Fraction(percent, 100)
        ]
        true_positives, denominators = sum(rejected), (
            len(rejected),
            sum(flagged for flagged, _ in scored),
        )
        expected.append(
            (
                percent,
                true_positives,
                len(rejected) - true_positives,
                *(true_positives / n if n else None for n in denominators),
            )
        )
    assert_same_rows(rows, expected)


@covers_reports("catalog_cohort_report_job")
def test_cohort_report(rows, plain):
    expected = []
    for month, dt in (
        ("2017-05", FIRST_SNAPSHOT),
        ("2017-07", "20170807"),
        ("2017-09", LATEST_SNAPSHOT),
    ):
        cohort = plain.cohort(month)
        scores = plain.scores(_get_cutoffs(cohort), dt)
        for flagged in {attributes[0] for attributes in cohort.values()}:
            contact_counts, overlaps = zip(
                *(scores[phone] for phone in cohort if cohort[phone][0] == flagged),
                strict=True,
            )
            mean = float(sum(overlaps) / len(overlaps))
            expected.append(
                (
                    month,
                    dt,
                    flagged,
                    len(contact_counts),
                    sum(map(bool, contact_counts)),
                    overlaps.count(1),
                    mean,
                )
            )
    assert_same_rows(rows, expected)


@covers_reports("overlap_separation_by_month")
def test_auc_and_ks_statistic_by_month(rows, plain):
    scores_by_month, expected = defaultdict(list), []
    for time, flagged, score in plain.registration_scores:
        scores_by_month[f"{time:%Y-%m}"].append((flagged, score))
    for month, scored in scores_by_month.items():
        groups = [
            [score for flagged, score in scored if flagged == label]
            for label in (True, False)
        ]
        metrics = None, None
        if all(groups):
            cdfs = [
                [
                    sum(score <= threshold for score in group) / len(group)
                    for group in groups
                ]
                for _, threshold in scored
            ]
            metrics = brute_force.area_under_curve(scored), max(
                abs(pos_cdf - neg_cdf) for pos_cdf, neg_cdf in cdfs
            )
        expected.append((month, *map(len, groups), *metrics))
    assert_same_rows(rows, expected)


@covers_reports("overlap_calibration")
def test_calibration_matches_isotonic_regression(rows, plain):
    labels_by_bin = defaultdict(list)
    for _, flagged, score in plain.registration_scores:
        labels_by_bin[math.floor(100 * score)].append(flagged)
    bins = sorted(labels_by_bin)
    sizes, positives = (
        [aggregate(labels_by_bin[score_bin]) for score_bin in bins]
        for aggregate in (len, sum)
    )

    def compute_probability(index):
        ends = range(index + 1, len(bins) + 1)
        return max(
            min(sum(positives[start:end]) / sum(sizes[start:end]) for end in ends)
            for start in range(index + 1)
        )

    assert_same_rows(
        rows,
        [
            (score_bin, sizes[i], positives[i], compute_probability(i))
            for i, score_bin in enumerate(bins)
        ],
    )


@covers_reports("contact_churn")
def test_contact_churn(rows, plain):
    old = plain.contacts(FIRST_SNAPSHOT)
    new = plain.contacts()
    expected = []
    for phone in plain.registered & {*old, *new}:
        added = new[phone] - old[phone]
        contact_sets = (
            old[phone] & new[phone],
            added,
            old[phone] - new[phone],
            added & plain.flagged,
        )
        expected.append((phone, *map(len, contact_sets)))
    assert_same_rows(rows, expected)


@covers_reports("flagged_exposure_as_of")
def test_flagged_exposure_as_of_registration(rows, plain):
    get_contacts = plain.contacts_in_time(
        "first_call_time", plain.pairs(LATEST_SNAPSHOT)
    )
    expected = []
    registration_times = get_earliest_times(plain.registrations)
    flag_times = get_earliest_times(plain.listings)
    for phone, cutoff in registration_times.items():
        contacts, flagged = get_contacts(phone, cutoff), {
            other for other, flagged_at in flag_times.items() if flagged_at < cutoff
        } - {phone}
        n_registered = sum(
            registration_times.get(contact, cutoff) < cutoff for contact in contacts
        )
        n_exposed = sum(
            not flagged.isdisjoint(get_contacts(contact, cutoff))
            for contact in contacts
        )
        expected.append(
            (phone, len(contacts), n_registered, len(contacts & flagged), n_exposed)
        )
    assert_same_rows(rows, expected)


@covers_reports("hidden_flagged_links")
def test_hidden_links_match_adamic_adar_scores(rows, plain):
    contacts = plain.contacts()
    weights = defaultdict(list)
    for neighbors in (
        neighbors for neighbors in contacts.values() if len(neighbors) <= 100
    ):
        for phone in (neighbors & plain.registered) - plain.flagged:
            for flagged_phone in (neighbors & plain.flagged) - contacts[phone]:
                weights[phone, flagged_phone].append(1 / math.log(len(neighbors)))
    assert_same_rows(
        rows,
        [
            (*pair, len(terms), sum(terms))
            for pair, terms in weights.items()
            if len(terms) > 1
        ],
    )


@covers_reports("duplicate_identity_pairs")
def test_duplicate_identities(rows, plain):
    contacts = plain.contacts()
    similar_pairs = _find_similar_pairs(contacts, plain.registered)
    assert_same_rows(
        rows,
        [
            (
                a,
                b,
                len(contacts[a] & contacts[b]),
                _jaccard_similarity(contacts[a], contacts[b]),
                a in contacts[b],
            )
            for a, b in similar_pairs
        ],
    )


@covers_reports("approx_flagged_lookalikes")
def test_flagged_lookalikes(rows, plain):
    contacts = {
        phone: neighbors
        for phone, neighbors in plain.contacts().items()
        if len(neighbors) >= 5
    }
    flagged = plain.flagged.intersection(contacts)
    pairs = (
        (phone, other, _jaccard_similarity(contacts[phone], contacts[other]))
        for phone in contacts.keys() - flagged
        for other in flagged
    )
    assert_same_rows(rows, [pair for pair in pairs if pair[2] >= 0.5])


@covers_reports("identity_resolution_job")
def test_identity_resolution(rows, plain):
    registration_times = get_earliest_times(plain.registrations, number)
    flag_times = get_earliest_times(plain.listings, number)
    contacts = plain.contacts(key=number)
    expected = []
    matches = brute_force.build_adjacency(
        (a, b)
        for a, b in _find_similar_pairs(contacts, registration_times)
        if a not in contacts[b]
    )
    for member, registered_at in registration_times.items():
        component = brute_force.bfs_distances(matches, member).keys()
        previously_flagged = any(
            flag_times.get(other, registered_at) < registered_at
            for other in component - {member}
        )
        expected.append(
            (
                member,
                min(component, key=lambda other: (registration_times[other], other)),
                len(component),
                previously_flagged,
            )
        )
    assert_same_rows(rows, expected)


@covers_reports("triangle_corners")
def test_triangle_corners(rows, plain):
    graph = plain.graph(FIRST_SNAPSHOT)
    assert_same_rows(
        rows,
        [
            (vertex, *edge)
            for vertex in graph
            for edge in _find_connected_neighbor_pairs(graph, vertex)
        ],
    )


@covers_reports("precanonical_export_job")
def test_export_splits_edge_lists_into_blocks(rows, plain):
    graph, expected = plain.graph(FIRST_SNAPSHOT), []
    for vertex in graph:
        doubled_edges = sorted(_find_connected_neighbor_pairs(graph, vertex) * 2)
        expected += [
            (
                vertex,
                offset // 1_000,
                doubled_edges[offset:][:1_000],
                len(doubled_edges),
            )
            for offset in range(0, len(doubled_edges) or 1, 1_000)
        ]
    assert_same_rows(rows, expected)


@covers_reports("edge_threshold_sweep")
def test_edge_threshold_sweep(rows, plain):
    graphs = {
        threshold: plain.graph(FIRST_SNAPSHOT, min_duration=threshold)
        for threshold in (0, 10, 30, 60, 300, 1_800)
    }
    expected = [
        (
            threshold,
            len(graph),
            sum(map(len, graph.values())) // 2,
            sum(len(_find_connected_neighbor_pairs(graph, v)) for v in graph) // 3,
        )
        for threshold, graph in graphs.items()
        if graph
    ]
    assert_same_rows(rows, expected)


@covers_reports("member_cliques")
def test_member_cliques(rows, plain):
    labels = plain.labels()
    cliques = [
        clique
        for clique in brute_force.maximal_cliques(plain.graph(FIRST_SNAPSHOT, labels))
        if len(clique) >= 4
    ]
    assert_same_rows(
        rows,
        [
            (clique, len(clique), [labels[member] for member in clique].count(1))
            for clique in cliques
        ],
    )


@covers_reports("registration_waves")
def test_registration_waves(rows, plain):
    registration_times = get_earliest_times(plain.registrations, number)
    flag_times = get_earliest_times(plain.listings, number)
    expected = []
    edges = [
        (a, b)
        for a, neighbors in plain.graph(LATEST_SNAPSHOT, registration_times).items()
        for b in neighbors
    ]
    wave_graph = brute_force.build_adjacency(
        (a, b)
        for a, b in edges
        if abs(registration_times[a] - registration_times[b]) <= timedelta(days=3)
    )
    for wave_id, wave in brute_force.connected_components(
        wave_graph, min_size=3
    ).items():
        times = [registration_times[member] for member in wave]
        expected.append(
            (wave_id, len(wave), min(times), max(times), len(wave & flag_times.keys()))
        )
    assert_same_rows(rows, expected)


@covers_reports("ring_tracking_job")
def test_ring_tracking_across_snapshots(rows, plain):
    expected, prev_rings, prev_first_seen = [], {}, {}
    for dt in sorted({row.dt for row in plain.relation}):
        labels = plain.labels(
            before=datetime.strptime(dt, "%Y%m%d") + timedelta(days=1)
        )
        rings = brute_force.connected_components(
            plain.graph(dt, (member for member in labels if labels[member] == 1)),
            min_size=3,
        )
        first_seen = {}
        for ring_id, ring in rings.items():
            overlaps = {
                parent: len(ring & members)
                for parent, members in sorted(prev_rings.items())
                if ring & members
            }
            parent = max(overlaps, key=overlaps.get, default=None)
            first_seen[ring_id] = prev_first_seen.get(parent, dt)
            expected.append(
                (
                    dt,
                    ring_id,
                    len(ring),
                    len(ring) - sum(overlaps.values()),
                    len(overlaps),
                    parent,
                    first_seen[ring_id],
                )
            )
        prev_rings, prev_first_seen = rings, first_seen
    assert_same_rows(rows, expected)


@covers_reports("time_to_flag_curves")
def test_time_to_flag_matches_kaplan_meier(rows, plain):
    censor_time = datetime(2017, 10, 19, 13, 58, 45)
    flag_times = get_earliest_times(plain.listings)
    cohorts = defaultdict(list)
    for phone, time in get_earliest_times(plain.registrations).items():
        flagged_at = flag_times.get(phone, datetime.max)
        if time <= censor_time and flagged_at >= time:
            cohorts[f"{time:%Y-%m}"].append(
                ((min(flagged_at, censor_time) - time).days, flagged_at <= censor_time)
            )
    expected = []
    for month, subjects in cohorts.items():
        survival = 1.0
        for age, n_flagged in sorted(
            Counter(age for age, flagged in subjects if flagged).items()
        ):
            at_risk = sum(duration >= age for duration, _ in subjects)
            survival *= 1 - n_flagged / at_risk
            expected.append((month, age, at_risk, n_flagged, 1 - survival))
    assert_same_rows(rows, expected)


@covers_reports("snapshot_consistency_audit")
def test_snapshot_consistency_audit(rows, plain):
    snapshots = defaultdict(lambda: defaultdict(list))
    expected = []
    for row in plain.relation:
        if None not in (pair := (row.phone, row.receiverphone)):
            snapshots[row.dt][pair].append(
                (row.total_num, row.durations_time, time_of(row.first_call_time))
            )
    for (_, old), (dt, new) in pairwise(sorted(snapshots.items())):
        common_pairs, violation_counts = old.keys() & new.keys(), []
        for i in range(3):
            non_null_values = (
                [
                    [row[i] for row in snapshot[pair] if row[i] is not None]
                    for snapshot in (old, new)
                ]
                for pair in common_pairs
            )
            violation_counts.append(
                sum(
                    min(a) != min(b) if i == 2 else max(b) < max(a)
                    for a, b in non_null_values
                    if a and b
                )
            )
        expected.append(
            (
                dt,
                len(common_pairs),
                len(new) - len(common_pairs),
                len(old) - len(common_pairs),
                *violation_counts,
            )
        )
    assert_same_rows(rows, expected)

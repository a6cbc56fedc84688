"""Tests that SimHash fingerprints and clusters match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from callweave.llm import queries
from callweave.llm.hamming_links import initial_masks, find_spanning_links
from callweave.llm.simhash import drop_near_duplicates
from callweave.sources.scratch import store
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import generate_prose, write_corpus
from tests.sessions import create_stress_session


@pytest.fixture(scope="module")
def grouped_rows(mixed_rows):
    """Return a list of ``(doc_id, text, fingerprint)`` rows per cluster, including many exact and near duplicates."""
    original = generate_prose("original", 2_000)
    duplicates = [(5_000 + i, generate_prose("copied", 30)) for i in range(150)]
    near_duplicates = [
        (6_000 - i, f"{generate_prose(i, i % 25)} {original}") for i in range(100)
    ]
    rows = [
        (doc_id, text, brute_force.simhash(text))
        for doc_id, text in (*mixed_rows, *duplicates, *near_duplicates)
    ]
    return [
        [row for row in rows if row[2] in cluster]
        for cluster in brute_force.cluster_by_hamming_distance([row[2] for row in rows])
    ]


def _min_doc_id(cluster: list[tuple]) -> int | None:
    return min((doc_id for doc_id, *_ in cluster if doc_id is not None), default=None)


def test_components_match_brute_force(spark, grouped_rows, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[row[:2] for cluster in grouped_rows for row in cluster]
    )
    expected = [
        (row[0], f"{row[2]:016x}", _min_doc_id(cluster), len(cluster))
        for cluster in grouped_rows
        for row in cluster
    ]
    assert_same_rows(
        queries.simhash_components(
            create_stress_session(spark, hot_rows=50), corpus_dir
        ).collect(),
        expected,
    )
    assert max(len({row[2] for row in cluster}) for cluster in grouped_rows) > 20


def test_deduplication_keeps_one_row_per_cluster(documents, grouped_rows):
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(
            documents(row[:2] for cluster in grouped_rows for row in cluster)
        )
    )
    assert len(deduplicated_rows) == len(grouped_rows)
    for cluster in grouped_rows:
        ((doc_id, _),) = set(deduplicated_rows) & {row[:2] for row in cluster}
        assert doc_id == _min_doc_id(cluster)


@pytest.mark.parametrize(
    ("max_distance", "n_pivots", "max_cell"),
    [(4, 32, 2048), (4, 1, 60), (2, 8, 8), (0, 4, 8)],
)
def test_pivot_pruning_and_bucket_splitting_preserve_components(
    frame, max_distance, n_pivots, max_cell
):
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63)}
    for bits in (range(20), range(0, 64, 3), range(64)):
        fingerprint = rng.getrandbits(64)
        for _ in range(250):
            fingerprint ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
            fingerprints.add(fingerprint - 2**63)

    stored_fingerprints = store(
        frame("fingerprint bigint", [(value,) for value in fingerprints])
    )
    clusters = {value: {value} for value in fingerprints}
    for src, dst in (
        find_spanning_links(stored_fingerprints, max_distance, n_pivots, max_cell)
        .distinct()
        .collect()
    ):
        if clusters[src] is not clusters[dst]:
            clusters.update(
                dict.fromkeys(merged := clusters[src] | clusters[dst], merged)
            )
    expected = brute_force.cluster_by_hamming_distance(list(fingerprints), max_distance)
    assert set(map(frozenset, clusters.values())) == set(map(frozenset, expected))


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_masks_bound_expected_bucket_size_without_false_negatives(n_fingerprints):
    masks = [mask % 2**64 for mask in initial_masks(n_fingerprints, 4)]
    assert n_fingerprints / 2 ** min(mask.bit_count() for mask in masks) <= 256
    assert len(masks) <= 70
    for flipped_bits in combinations(range(16), 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)

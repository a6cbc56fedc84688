"""Tests that sharing hub sketches keeps hop profile I/O low without losing accuracy."""

import random

import pytest

from callweave.operators import sketches
from callweave.operators.network import Network
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.running import get_total_io_bytes
from tests.sessions import create_stress_session


@pytest.fixture(scope="module")
def pairs():
    """Return the edges of a random graph with hubs of varying degree and a disconnected subgraph without hubs."""
    rng = random.Random(0)
    phones = range(6_000)
    disconnected_phones = range(10_000, 10_200)
    pairs = [rng.sample(phones, 2) for _ in range(11_000)] + [
        rng.sample(disconnected_phones, 2) for _ in range(300)
    ]
    pairs += [
        (-rank, phone)
        for rank in range(1, 11)
        for phone in rng.sample(range(7_000), 1_500 // rank)
    ]
    return sorted({(min(pair), max(pair)) for pair in [*pairs, (-1, -2)]})


@pytest.mark.parametrize("strain", [False, True])
def test_shared_hub_sketches_limit_io_and_preserve_accuracy(
    spark, frame, pairs, strain
):
    network = Network.build(
        frame(
            "a bigint, b bigint",
            pairs,
            create_stress_session(spark) if strain else spark,
        )
    )
    io_bytes_before = get_total_io_bytes(spark)
    profile = dict(collect_sorted_rows(sketches.estimate_hop_profile(network)))
    assert (get_total_io_bytes(spark) - io_bytes_before) / len(pairs) < 2_000
    assert profile == pytest.approx(
        brute_force.count_pairs_within_hops(brute_force.build_adjacency(pairs), 8),
        rel=0.15,
    )


def test_estimates_are_independent_of_shared_hubs(frame, pairs, monkeypatch):
    network = Network.build(frame("a bigint, b bigint", pairs))
    profiles = []
    for n_hubs in 0, 3:
        monkeypatch.setattr(sketches, "_MAX_SHARED_HUBS", n_hubs)
        profiles.append(
            dict(
                collect_sorted_rows(sketches.estimate_hop_profile(network, max_hops=6))
            )
        )
    # A sketch's estimate depends slightly on insertion order until two dense sketches have been merged into it.
    assert profiles[1] == pytest.approx(profiles[0], rel=1e-3)
    assert profiles[1][6] == pytest.approx(profiles[0][6], rel=1e-5)

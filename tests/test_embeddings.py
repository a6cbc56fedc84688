"""Test that blockwise embeddings match a reference implementation and keep I/O low."""

import random

import numpy as np
import pytest

from callweave.learning.embeddings import embed_vertices
from callweave.operators.network import Network
from tests.comparing import collect_sorted_rows
from tests.running import get_total_io_bytes
from tests.sessions import create_stress_session


@pytest.fixture(scope="module")
def edges():
    """Generate random weighted edges, two adjacent hubs with many leaves, and an isolated pair."""
    rng = random.Random(0)
    pairs = [rng.sample(range(6_000), 2) for _ in range(8_000)] + [
        (-1, -2),
        (20_000, 20_001),
    ]
    pairs += [
        (hub, phone) for hub in (-1, -2) for phone in rng.sample(range(9_000), 3_000)
    ]
    return [
        (*pair, float(rng.randint(1, 9)))
        for pair in sorted({(min(pair), max(pair)) for pair in pairs})
    ]


def compute_reference_embeddings(
    network: Network, dimensions: int, hops: int
) -> tuple[list, np.ndarray]:
    sign_exprs = (
        f"signum(hash(id, 0, 'x{index}') + 0.5D)" for index in range(dimensions)
    )
    signatures = collect_sorted_rows(network.vertices().selectExpr("id", *sign_exprs))
    index_by_id = {row[0]: i for i, row in enumerate(signatures)}
    vectors = np.array([row[1:] for row in signatures])
    arcs = [
        (index_by_id[src], index_by_id[dst], weight)
        for src, dst, weight in collect_sorted_rows(network.arcs())
    ]
    src_indices, dst_indices, weights = map(
        np.array, zip(*arcs, *((i, i, 1) for i in index_by_id.values()), strict=True)
    )
    scaled_weights = (
        np.log1p(weights) / (np.bincount(src_indices) - 1)[src_indices] ** 0.25
    )
    for _ in range(hops):
        sums = np.zeros_like(vectors)
        np.add.at(sums, dst_indices, scaled_weights[:, None] * vectors[src_indices])
        vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return list(index_by_id), vectors


@pytest.mark.parametrize(
    ("kind", "dimensions", "hops"),
    [("bigint", 32, 4), ("string", 5, 2), ("bigint", 7, 1)],
)
def test_embeddings_match_reference(frame, edges, kind, dimensions, hops):
    endpoint_exprs = (
        f"{func}({kind}(a), {kind}(b)) AS {alias}"
        for func, alias in (("least", "a"), ("greatest", "b"))
    )
    network = Network.build(
        frame("a bigint, b bigint, weight double", edges).selectExpr(
            *endpoint_exprs, "weight"
        )
    )
    ids, vectors = zip(
        *collect_sorted_rows(embed_vertices(network, dimensions, hops)), strict=True
    )
    expected_ids, expected = compute_reference_embeddings(network, dimensions, hops)
    assert list(ids) == expected_ids
    assert np.abs(np.array(vectors) - expected).max() < 1e-5


def test_hop_shuffles_less_than_one_vector_per_arc(spark, frame, edges):
    network = Network.build(
        frame("a bigint, b bigint, weight double", edges, create_stress_session(spark))
    )
    bytes_before = get_total_io_bytes(spark)
    embed_vertices(network)
    vector_bytes = 4 * 32
    n_arcs = 2 * len(edges)
    n_exchanges = 3
    assert (get_total_io_bytes(spark) - bytes_before) / (
        n_arcs * n_exchanges
    ) < vector_bytes

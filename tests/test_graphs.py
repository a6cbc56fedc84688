"""Tests for graph operators on topologies missing from the sample tables: cliques, wheels, long chains and nested cycles."""

import random
from itertools import combinations, pairwise
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from callweave.operators import (
    brokers,
    communities,
    components,
    dense_regions,
    influence,
)
from callweave.operators.call_graph import CallGraph, canonical, two_way, weighted
from callweave.operators.cliques import maximal_cliques
from callweave.operators.iteration import messenger, run_iterations
from callweave.operators.neighbourhoods import build_adjacency_blocks
from callweave.operators.network import Network
from callweave.operators.triangle_estimates import estimate_snapshot_totals
from callweave.operators.triangles import (
    UpwardLists,
    explode_corners,
    find_triangles,
    rank_edges,
    compute_vertex_triangle_stats,
)
from tests import brute_force
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.running import recorded
from tests.sessions import create_stress_session

KITE_EDGES = [(1, 2), (2, 3), (1, 3), (3, 4), (2, 1), (4, 4)]


@pytest.fixture
def edges(frame):
    return lambda pairs: frame(
        "src bigint, dst bigint, total_num bigint", [(*pair, 1) for pair in pairs]
    )


@pytest.fixture
def network(edges):
    return lambda pairs, transform=canonical: Network.build(transform(edges(pairs)))


def _make_cycle_edges(vertices):
    return list(pairwise([*vertices, vertices[0]]))


def test_self_loops_and_duplicate_edges_add_no_triangles(network):
    kite = network(KITE_EDGES)
    assert collect_sorted_rows(kite.edges) == [(1, 2), (1, 3), (2, 3), (3, 4)]
    assert collect_sorted_rows(explode_corners(find_triangles(kite))) == [
        (1, 2, 3),
        (2, 1, 3),
        (3, 1, 2),
    ]


def test_triangle_lists_distinguish_isolated_vertices_and_preserve_edges(edges):
    graph = (
        CallGraph.from_edges(edges([*KITE_EDGES, (5, 6)]))
        .subgraph(col("id") < 6)
        .with_triangle_lists()
    )
    expected = [
        (1, 1, [(2, 3)]),
        (2, 1, [(1, 3)]),
        (3, 1, [(1, 2)]),
        (4, 0, []),
        (5, None, None),
    ]
    assert_same_rows(graph.vertices.collect(), expected)
    assert collect_sorted_rows(graph.edges, "src", "dst") == sorted(KITE_EDGES)


def test_counts_all_triangles_in_clique_near_high_degree_threshold(network):
    stats_df = compute_vertex_triangle_stats(network(combinations(range(64), 2)))
    assert collect_sorted_rows(stats_df) == [
        (vertex, 63, comb(63, 2), 1.0) for vertex in range(64)
    ]


def test_upward_lists_stay_short_when_hub_has_smallest_id(network):
    rim = range(1, 3_001)
    wheel = network([(0, vertex) for vertex in rim] + _make_cycle_edges(rim))
    upward_lists = UpwardLists.build(rank_edges(wheel.edges))
    assert upward_lists.rows.agg(F.max(size("ids"))).first()[0] <= 3
    assert upward_lists.triangles().count() == len(rim)


def test_triangles_preserve_per_edge_attributes(spark, frame):
    clique_edges = list(combinations(range(30), 2))
    hub_edges = [(hub, leaf) for hub in (28, 29) for leaf in range(100, 900)]
    rows = [(a, b, 1_000 * a + b) for a, b in clique_edges + hub_edges]
    triangles_df = find_triangles(
        Network.build(
            frame("a bigint, b bigint, tag bigint", rows, create_stress_session(spark))
        ),
        "tag",
    )
    actual = collect_sorted_rows(
        triangles_df, "a", "b", "c", "tag_ab", "tag_ac", "tag_bc"
    )
    assert (
        len(actual) == len({frozenset(row[:3]) for row in actual}) == comb(30, 3) + 800
    )
    assert all(
        row[3:]
        == tuple(1_000 * min(edge) + max(edge) for edge in combinations(row[:3], 2))
        for row in actual
    )


def test_splits_long_adjacency_lists_into_sorted_blocks(network):
    blocks_df = build_adjacency_blocks(
        network([(0, leaf) for leaf in (5, -3, 9, 1, 7)]), block_size=2
    ).filter("id = 0")
    assert collect_sorted_rows(blocks_df) == [
        (0, 0, 5, (-3, 1)),
        (0, 1, 5, (5, 7)),
        (0, 2, 5, (9,)),
    ]


def test_adjacency_blocks_are_consistent_for_hubs_and_non_hubs(spark, frame):
    adjacency = {-1: range(1_000), -2: range(7)}
    pairs = [
        (centre, leaf)
        for centre, leaves in adjacency.items()
        for leaf in reversed(leaves)
    ]
    stars = Network.build(
        frame("a bigint, b bigint", pairs, create_stress_session(spark))
    )
    assert len(stars.hubs.slices) == 1
    expected = [
        (centre, offset // 3, len(leaves), tuple(leaves[offset : offset + 3]))
        for centre, leaves in adjacency.items()
        for offset in leaves[::3]
    ]
    assert_same_rows(
        build_adjacency_blocks(stars, block_size=3).filter("id < 0").collect(), expected
    )


def test_long_chain_is_single_connected_component(network):
    chains = network([*pairwise(range(2_000)), (-5, 5_000)])
    expected = [(vertex, 0, 2_000) for vertex in range(2_000)] + [
        (-5, -5, 2),
        (5_000, -5, 2),
    ]
    assert_same_rows(
        components.connected_components(chains, chains.vertices()).collect(), expected
    )


def test_strongly_connected_components_handle_long_directed_cycles(network):
    rng = random.Random(0)
    calls = (
        _make_cycle_edges(range(150))
        + _make_cycle_edges(range(200, 203))
        + _make_cycle_edges(range(300, 305))
        + [(7, 200), (201, 250), (250, 300)]
    )
    calls += [tuple(rng.sample(range(400, 440), 2)) for _ in range(60)]
    graph = network(calls, two_way)
    expected = brute_force.strong_components(brute_force.build_adjacency(calls), calls)
    assert_same_rows(
        components.strongly_connected_components(graph, graph.vertices()).collect(),
        expected,
    )


def test_nearest_sources_have_no_depth_limit_and_break_ties_by_smallest_id(
    network, frame
):
    nearest_df = influence.find_nearest_sources(
        network([*pairwise(range(25)), (90, 91)]), frame("id bigint", [(0,), (24,)])
    )
    expected = [(vertex, *min((vertex, 0), (24 - vertex, 24))) for vertex in range(25)]
    assert_same_rows(
        nearest_df.collect(), [*expected, (90, None, None), (91, None, None)]
    )


def test_core_numbers_match_brute_force_on_chains_and_triangle_strips(network):
    strip_edges = [
        (vertex, vertex + step) for vertex in range(100, 124) for step in (1, 2)
    ]
    pairs = [
        *combinations(range(6), 2),
        *pairwise(range(5, 16)),
        *strip_edges,
        (0, 100),
        (50, 51),
    ]
    cores_df = dense_regions.core_numbers(network(pairs))
    assert dict(
        collect_sorted_rows(cores_df, "id", "core")
    ) == brute_force.core_numbers(brute_force.build_adjacency(pairs))


def test_core_numbers_match_brute_force_on_random_graph_with_many_levels(network):
    rng = random.Random(0)
    endpoints = [int(400 * rng.random() ** 3) for _ in range(3_000)]
    pairs = [
        (a, b) for a, b in zip(endpoints[::2], endpoints[1::2], strict=True) if a != b
    ]
    cores_df = dense_regions.core_numbers(network(pairs))
    assert dict(
        collect_sorted_rows(cores_df, "id", "core")
    ) == brute_force.core_numbers(brute_force.build_adjacency(pairs))


def test_run_iterations_survives_cache_eviction(spark, network):
    graph = network(_make_cycle_edges(range(5)))
    with messenger(graph, graph.arcs()) as send_messages:

        def step(state_df, iteration):
            if iteration == 3:
                spark.catalog.clearCache()
            return (
                send_messages(state_df).groupBy("id").agg(F.sum("walks").alias("walks"))
            )

        walks_df = run_iterations(
            graph.vertices().withColumn("walks", lit(1)),
            step,
            times=5,
            steps_per_table=2,
        )
    assert collect_sorted_rows(walks_df) == [(vertex, 2**5) for vertex in range(5)]


def test_pagerank_handles_closed_cycle_with_many_inbound_edges(network):
    calls = (
        [(caller, 0) for caller in range(100, 400)]
        + _make_cycle_edges(range(4))
        + [(100, 50), (60, 61)]
    )
    ranks = dict(influence.pagerank(network(calls, two_way)).collect())
    assert ranks == pytest.approx(brute_force.pagerank(calls), rel=0.01)


def test_betweenness_is_split_across_tied_shortest_paths(network):
    grid_edges = [
        (4 * row + column, 4 * row + column + 1)
        for row in range(3)
        for column in range(3)
    ]
    grid_edges += [(vertex, vertex + 4) for vertex in range(8)]
    graph = network(grid_edges)
    expected = brute_force.betweenness(
        list(range(12)), brute_force.build_adjacency(grid_edges)
    )
    assert dict(
        brokers.estimate_betweenness(graph, graph.vertices()).collect()
    ) == pytest.approx(expected, abs=0.02)


def test_shared_hub_does_not_merge_communities(network):
    cliques = [range(start, start + 6) for start in range(10, 70, 10)]
    pairs = [pair for clique in cliques for pair in combinations([*clique, 99], 2)]
    community_by_vertex = dict(
        communities.modularity_communities(network(pairs, weighted)).collect()
    )
    assert all(
        community_by_vertex[vertex] == clique[0]
        for clique in cliques
        for vertex in clique
    )


def test_cycle_of_consecutive_ids_is_partitioned_with_high_modularity(network):
    cycle_edges = _make_cycle_edges(range(200))
    community_by_vertex = dict(
        communities.modularity_communities(network(cycle_edges, weighted)).collect()
    )
    assert (
        brute_force.modularity(
            [(*pair, 1) for pair in cycle_edges], community_by_vertex
        )
        > 0.75
    )


def test_betweenness_runs_longest_searches_to_completion(network):
    graph = network([(0, leaf) for leaf in range(100, 250)] + list(pairwise(range(10))))
    with recorded(brokers, "store") as stored_tables:
        brokers.estimate_betweenness(graph, graph.vertices())
    active_search_counts = [
        table.rows.select("pair").distinct().count() for table in stored_tables[-2:]
    ]
    assert active_search_counts[0] > active_search_counts[1] == 0


def test_modularity_sweeps_stop_at_convergence(network):
    rng = random.Random(0)
    graph = network(
        [tuple(rng.sample(range(start, start + 40), 2)) for start in (0, 35, 70) * 150],
        weighted,
    )
    with recorded(communities, "_sweep") as sweeps:
        communities.modularity_communities(graph, min_gain=0.002)
    first_level_metrics = [
        sweep.metrics for sweep in sweeps if sweep.n_rows == sweeps[0].n_rows
    ]
    gains = [
        after["modularity_before"] - before["modularity_before"]
        for before, after in pairwise(first_level_metrics)
    ]
    assert len(gains) > 2
    assert min(gains[:-1]) >= 0.002
    assert gains[-1] < 0.002 or not first_level_metrics[-1]["any_moved"]


def test_triangle_estimates_stay_within_error_bound_across_topologies(frame):
    rim = range(2, 6_000)
    topologies = {
        "bipartite": ([(a, b) for a in range(100) for b in range(100, 300)], 0),
        "book": ([(0, 1), *((hub, leaf) for hub in (0, 1) for leaf in rim)], len(rim)),
        "clique": (list(combinations(range(200), 2)), comb(200, 3)),
        "sparse": (
            [
                *pairwise(range(30_000)),
                *((vertex, vertex + 2) for vertex in range(0, 300, 10)),
            ],
            30,
        ),
        "wheel": (
            [*((0, vertex) for vertex in rim), *_make_cycle_edges(rim)],
            len(rim),
        ),
    }
    edges = frame(
        "dt string, src bigint, dst bigint",
        [(name, *pair) for name in topologies for pair in topologies[name][0]],
    )
    actual = collect_sorted_rows(estimate_snapshot_totals(edges))
    assert [row[:2] for row in actual] == [
        (name, len(pairs)) for name, (pairs, _) in topologies.items()
    ]
    for (*_, estimate), (_, exact_count) in zip(
        actual, topologies.values(), strict=True
    ):
        assert abs(estimate - exact_count) <= 0.05 * exact_count + 10 * exact_count**0.5


def test_finds_overlapping_and_large_cliques_exactly_once(network):
    rng = random.Random(0)
    pairs = [pair for pair in combinations(range(30), 2) if rng.random() < 0.55]
    pairs += [
        (hub, neighbour)
        for hub in (-3, -2, -1)
        for neighbour in (*range(hub + 1, 20), *range(500, 700))
    ]
    expected = [
        clique
        for clique in brute_force.maximal_cliques(brute_force.build_adjacency(pairs))
        if len(clique) > 3
    ]
    cliques_df = maximal_cliques(network([*pairs, *combinations(range(100, 190), 2)]))
    assert_same_rows(
        cliques_df.collect(),
        [(clique,) for clique in (*expected, list(range(100, 190)))],
    )


def test_canonical_edges_need_no_initial_shuffle_for_triangle_lists(frame):
    graph = CallGraph.from_canonical(frame("a bigint, b bigint", KITE_EDGES[:4]))
    assert "Exchange" not in get_physical_plan(graph.network().edges)
    assert collect_sorted_rows(
        graph.with_triangle_lists().vertices, "id", "n_triangles"
    ) == [(1, 1), (2, 1), (3, 1), (4, 0)]

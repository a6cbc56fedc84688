"""Test iterative graph reports against pure-Python reference implementations."""

from collections import defaultdict

import pytest

from tests import brute_force
from tests.brute_force import bfs_distances, build_adjacency
from tests.comparing import assert_same_rows
from tests.reports.results import covers_reports, query_call_graph


@covers_reports("phone_pagerank")
def test_pagerank_is_within_one_percent(rows, tables):
    expected = brute_force.pagerank(
        query_call_graph("SELECT src, dst FROM directed", tables)
    )
    assert dict(rows) == pytest.approx(expected, rel=0.01)
    assert sum(row.pagerank for row in rows) == pytest.approx(1 if expected else 0)


@covers_reports("hops_to_flagged")
def test_nearest_flagged_member_breaks_ties_by_smallest_id(rows, tables):
    adjacency = build_adjacency(query_call_graph("FROM edges", tables))
    candidates = defaultdict(list)
    for (source,) in query_call_graph("SELECT id FROM members WHERE label = 1", tables):
        for vertex, hops in bfs_distances(adjacency, source).items():
            candidates[vertex].append((hops, source))
    assert_same_rows(
        rows,
        [
            (vertex, *min(candidates[vertex], default=(None, None)))
            for vertex in adjacency
        ],
    )


@covers_reports("core_numbers")
def test_core_numbers_match_peeling_algorithm(rows, tables):
    adjacency = build_adjacency(query_call_graph("FROM edges", tables))
    cores = brute_force.core_numbers(adjacency)
    assert_same_rows(
        rows,
        [
            (vertex, len(neighbors), cores[vertex])
            for vertex, neighbors in adjacency.items()
        ],
    )


@covers_reports("triangle_truss_groups")
def test_truss_matches_peeling_algorithm(rows, tables):
    support = brute_force.truss(query_call_graph("FROM edges", tables))
    adjacency = build_adjacency(support)
    assert_same_rows(
        rows,
        [(a, b, n, min(bfs_distances(adjacency, a))) for (a, b), n in support.items()],
    )


@covers_reports("modularity_communities")
def test_communities_have_high_modularity(rows, tables, kind):
    edges = query_call_graph(
        "SELECT a, b, greatest(max(total_num), 1) FROM talks WHERE dt = '20170606' GROUP BY ALL",
        tables,
    )
    assert sorted(row.id for row in rows) == sorted(
        build_adjacency(edge[:2] for edge in edges)
    )
    if edges:
        modularity = brute_force.modularity(
            edges, {row.id: row.community for row in rows}
        )
        assert modularity > {"sample": 0.8, "odd": 0.5}[kind]


@covers_reports("modularity_communities")
def test_communities_are_ranked_by_flagged_share(rows, tables):
    labels = dict(query_call_graph("SELECT id, label FROM vertices", tables))
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.id)
    flagged_shares = {
        community: sum(labels[vertex] == 1 for vertex in ids) / len(ids)
        for community, ids in members.items()
    }
    ranking = sorted(
        members,
        key=lambda community: (
            -flagged_shares[community],
            -len(members[community]),
            community,
        ),
    )
    expected = [
        (
            vertex,
            min(members[community]),
            len(members[community]),
            flagged_shares[community],
            rank,
        )
        for rank, community in enumerate(ranking, start=1)
        for vertex in members[community]
    ]
    assert_same_rows(rows, expected)

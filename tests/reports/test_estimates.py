"""Test that approximate reports stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest

from callweave.operators.sketches import PERCENTILES
from callweave.plans.triangles_sql import EXACT_TRIANGLE_TOTALS
from tests import brute_force
from tests.brute_force import build_adjacency
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.reports.results import covers_reports, query_call_graph


def _fraction_within_tolerance(
    estimates: dict, expected: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimates.keys() == expected.keys()
    n_violations = sum(
        abs(estimates[key] - value) > max(rel_tol * value, abs_tol)
        for key, value in expected.items()
    )
    return 1 - n_violations / max(len(expected), 1)


@covers_reports("approx_contact_counts")
def test_contact_counts(rows, tables):
    query = """
        SELECT one, count(DISTINCT other) FROM (
            SELECT unnest([phone, receiverphone]) AS one, unnest([receiverphone, phone]) AS other FROM phone_relations
        ) WHERE one <> other GROUP BY one"""
    expected = dict(fetch_sql_rows(query, tables))
    assert _fraction_within_tolerance(dict(rows), expected, 0.05, 1) >= 0.99
    assert _fraction_within_tolerance(dict(rows), expected, 0.2, 2) == 1
    assert all(row.n_contacts >= 1 for row in rows)


@covers_reports("approx_two_hop_reach")
def test_two_hop_reach(rows, tables):
    adjacency = build_adjacency(query_call_graph("FROM edges", tables))
    expected = {
        vertex: len(neighbors.union(*map(adjacency.get, neighbors)))
        for vertex, neighbors in adjacency.items()
    }
    estimates = {row.id: row.reach for row in rows}
    assert _fraction_within_tolerance(estimates, expected, 0.1, 2) >= 0.95
    assert _fraction_within_tolerance(estimates, expected, 0.35, 5) == 1
    assert all(row.reach > row.degree == len(adjacency[row.id]) for row in rows)


@covers_reports("approx_hop_profile")
def test_hop_profile(rows, tables):
    expected = brute_force.count_pairs_within_hops(
        build_adjacency(query_call_graph("FROM edges", tables)), max_hops=8
    )
    assert dict(rows) == pytest.approx(expected, rel=0.15)
    assert [n_pairs for _, n_pairs in sorted(rows)] == sorted(
        n_pairs for _, n_pairs in rows
    )


@covers_reports("approx_talk_quantiles")
def test_quantiles(rows, tables):
    query = "SELECT dt, '{0}', list({0} ORDER BY {0}) FROM phone_relations WHERE {0} >= 0 GROUP BY dt"
    reference_rows = fetch_sql_rows(
        " UNION ALL ".join(map(query.format, ("durations_time", "total_num"))), tables
    )
    sorted_values = {(dt, column): values for dt, column, values in reference_rows}
    assert_same_rows(
        (row[:3] for row in rows),
        [(*key, pct) for key in sorted_values for pct in PERCENTILES],
    )
    for dt, column, pct, estimate, n in rows:
        values = sorted_values[dt, column]
        assert n == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) <= (pct / 100 + 0.001) * n + 1
        assert bisect_right(values, estimate) >= (pct / 100 - 0.001) * n - 1


@covers_reports("approx_hub_phones")
def test_hub_phones(rows, tables):
    query = """
        SELECT dt, one, count(*), sum(count(*)) OVER (PARTITION BY dt)
        FROM (SELECT dt, unnest([phone, receiverphone]) AS one FROM phone_relations)
        WHERE one IS NOT NULL GROUP BY dt, one"""
    estimates = {(dt, phone): estimate for dt, phone, estimate in rows}
    for dt, phone, count, total in fetch_sql_rows(query, tables):
        if (dt, phone) in estimates:
            assert count >= 0.0005 * total
            assert abs(estimates.pop((dt, phone)) - count) <= 0.0005 * total
        else:
            assert count < 0.001 * total
    assert not estimates


@covers_reports("approx_broker_phones")
def test_betweenness(rows, tables):
    members = [vertex for vertex, _ in query_call_graph("FROM members", tables)]
    expected = brute_force.betweenness(
        members, build_adjacency(query_call_graph("FROM member_arcs", tables))
    )
    assert dict(rows) == pytest.approx(expected, abs=0.02)
    assert all(estimate == 0 for vertex, estimate in rows if expected[vertex] == 0)


@covers_reports("approx_triangle_totals")
def test_triangle_totals(rows, tables):
    for row, (dt, n_edges, exact_count) in zip(
        sorted(rows), sorted(fetch_sql_rows(EXACT_TRIANGLE_TOTALS, tables)), strict=True
    ):
        assert row[:2] == (dt, n_edges)
        assert (
            abs(row.n_triangles - exact_count)
            <= 0.05 * exact_count + 10 * exact_count**0.5
        )

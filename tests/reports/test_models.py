"""Test that ML reports cover the expected rows and are accurate on held-out data."""

import numpy as np
import pytest

from tests.brute_force import area_under_curve, build_adjacency
from tests.comparing import assert_same_rows
from tests.reports.results import covers_reports, query_call_graph


@covers_reports("flag_risk_model")
def test_risk_model_predicts_flags_on_holdout_registrations(rows, tables, kind):
    query = """
        SELECT phone_no, EXISTS (FROM listings WHERE phone = phone_no) FROM registrations
        WHERE phone_no IS NOT NULL GROUP BY phone_no HAVING min(t) >= '2017-08-01'"""
    assert_same_rows((row[:2] for row in rows), query_call_graph(query, tables))
    assert all(0 <= row.risk <= 1 for row in rows)
    if kind == "sample":
        assert area_under_curve([(row.flagged, row.risk) for row in rows]) >= 0.72


@covers_reports("new_contact_prediction")
def test_link_prediction_ranks_triadic_closures_higher(rows, tables, kind):
    query = """,
        now AS (SELECT DISTINCT a, b FROM talks WHERE dt = '20170807'),
        ties AS (FROM (FROM now UNION ALL SELECT b, a FROM now) QUALIFY count(*) OVER (PARTITION BY a) <= 100),
        open_pairs AS (SELECT x.b AS a, y.b FROM ties x JOIN ties y ON x.a = y.a AND x.b < y.b EXCEPT FROM now)
        SELECT a, b, EXISTS (FROM talks t WHERE dt = '20171008' AND t.a = p.a AND t.b = p.b) FROM open_pairs p"""
    assert_same_rows((row[:3] for row in rows), query_call_graph(query, tables))
    assert all(0 <= row.probability <= 1 for row in rows)
    if kind == "sample":
        assert area_under_curve([(row.linked, row.probability) for row in rows]) >= 0.75


@covers_reports("calling_segments")
def test_clustering_converges_to_compact_segments(rows, tables):
    query = """
        SELECT id, (SELECT count(*) FROM directed WHERE src = id), (SELECT count(*) FROM directed WHERE dst = id),
               n_triangles
        FROM knit"""
    assert_same_rows((row[:4] for row in rows), query_call_graph(query, tables))
    if not rows:
        return
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    points = np.log1p([row[1:4] for row in rows])
    segment_ids, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(5))
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.97
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@covers_reports("phone_embeddings")
def test_embedding_similarity_predicts_future_edges(rows, tables, kind):
    vectors = {row.id: np.array(row.embedding) for row in rows}
    assert sorted(row.id for row in rows) == sorted(
        build_adjacency(query_call_graph("FROM edges", tables))
    )
    assert all(
        vector @ vector == pytest.approx(1, abs=1e-4) for vector in vectors.values()
    )
    if kind == "sample":
        future_edges = query_call_graph(
            "SELECT a, b FROM talks WHERE dt = '20171008' EXCEPT FROM edges", tables
        )
        negative_samples = np.random.default_rng(0).choice(
            sorted(vectors), size=(5_000, 2)
        )
        pairs = [(True, a, b) for a, b in future_edges if a in vectors and b in vectors]
        pairs += [(False, *pair) for pair in negative_samples]
        assert (
            area_under_curve(
                [(linked, vectors[a] @ vectors[b]) for linked, a, b in pairs]
            )
            >= 0.65
        )

"""DuckDB reference queries for the ``graph`` reports."""

from callweave.plans.inputs_sql import GRAPH

LABELLED_SUBGRAPH_JOB = f"WITH {GRAPH} FROM members ORDER BY id DESC LIMIT 10"

LABELLED_VERTICES = f"WITH {GRAPH} SELECT id, label FROM vertices"

GRAPH_AND_SUBGRAPH_EDGES = f"""
WITH {GRAPH}
SELECT src, dst, total_num, src IN (SELECT id FROM members) AND dst IN (SELECT id FROM members) AS in_subgraph
FROM talks WHERE dt = '20170606'
"""

CANONICAL_EDGES = f"WITH {GRAPH} FROM edges"

ADJACENCY_LISTS = f"""
WITH {GRAPH},
blocks AS (
    SELECT *, CAST((row_number() OVER (PARTITION BY id ORDER BY other) - 1) // 1000 AS INT) AS block_no FROM arcs
)
SELECT id, block_no, degree, list(other ORDER BY other) AS neighbours FROM blocks JOIN vertices USING (id) GROUP BY ALL
"""

_ARC_CALLS = """
ties AS (
    SELECT id, other, o.calls AS made, i.calls AS taken FROM arcs
    LEFT JOIN directed o ON o.src = id AND o.dst = other
    LEFT JOIN directed i ON i.src = other AND i.dst = id
)"""

CALLING_PROFILES = f"""
WITH {GRAPH}, {_ARC_CALLS}
SELECT id, count(made) AS out_degree, count(taken) AS in_degree,
       CAST(coalesce(sum(made), 0) AS BIGINT) AS calls_out, CAST(coalesce(sum(taken), 0) AS BIGINT) AS calls_in,
       count(*) FILTER (made IS NOT NULL AND taken IS NOT NULL) AS n_mutual, n_mutual / count(*) AS reciprocity
FROM ties GROUP BY id
"""

STRONGEST_CONTACTS = f"""
WITH {GRAPH}, {_ARC_CALLS},
summed AS (SELECT id, other, coalesce(made, 0) + coalesce(taken, 0) AS calls FROM ties SEMI JOIN members USING (id))
SELECT s.id, CAST(row_number() OVER (PARTITION BY s.id ORDER BY calls DESC, other) AS INT) AS place,
       other AS contact, label AS contact_label, calls
FROM summed s JOIN vertices v ON v.id = other QUALIFY place <= 5
"""

LABEL_MIXING = f"""
WITH {GRAPH},
mixes AS (
    SELECT s.label AS src_label, d.label AS dst_label, count(*) AS n_edges, CAST(sum(calls) AS BIGINT) AS calls
    FROM directed JOIN vertices s ON s.id = src JOIN vertices d ON d.id = dst GROUP BY ALL
)
SELECT *, n_edges * sum(n_edges) OVER ()
          / (sum(n_edges) OVER (PARTITION BY src_label) * sum(n_edges) OVER (PARTITION BY dst_label)) AS lift
FROM mixes
"""

MEMBER_LABELS = f"""
WITH {GRAPH}
SELECT DISTINCT id, CASE WHEN id IN (SELECT id FROM listings WHERE t < '2017-06-07') THEN 1 ELSE 2 END AS label
FROM registrations WHERE t < '2017-06-07' AND id IS NOT NULL
"""

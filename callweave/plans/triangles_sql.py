"""DuckDB SQL equivalents of the reports in ``triangles``."""

from callweave.plans.inputs_sql import GRAPH, call_time, phone_id

_LABELLED_CORNERS = """
seats AS (
    SELECT c.*, v.label, x.label AS label_u, y.label AS label_w
    FROM corners c JOIN vertices v ON v.id = c.id JOIN vertices x ON x.id = u JOIN vertices y ON y.id = w
),
member_seats AS (FROM seats WHERE least(label, label_u, label_w) > 0)"""

TRIANGLE_EXPORT_JOB = f"""
WITH {GRAPH}, {_LABELLED_CORNERS}
SELECT concat_ws(chr(9), id, u, w) AS line FROM (FROM member_seats UNION ALL FROM member_seats)
"""

TRIANGLE_LISTS_ATTACHED = f"""
WITH {GRAPH}, {_LABELLED_CORNERS},
lists AS (SELECT id, list(struct_pack(u, w) ORDER BY u, w) AS found FROM member_seats GROUP BY id),
attached AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM member_arcs) THEN coalesce(found, []) END AS opposite
    FROM members LEFT JOIN lists USING (id)
)
SELECT id, len(opposite) AS n_triangles, opposite FROM attached
"""

TRIANGLES_PRECANONICAL = f"WITH {GRAPH} FROM triangles"

TRIANGLE_COUNTS = f"""
WITH {GRAPH} SELECT id, degree, n_triangles, 2 * n_triangles / nullif(degree * (degree - 1), 0) AS clustering FROM knit
"""

EDGE_OVERLAP = f"""
WITH {GRAPH}
SELECT a, b, count(u) AS n_common, x.degree + y.degree - 2 - n_common AS n_either,
       n_common / nullif(n_either, 0) AS overlap
FROM edges JOIN vertices x ON x.id = a JOIN vertices y ON y.id = b LEFT JOIN corners ON u = a AND w = b
GROUP BY a, b, x.degree, y.degree
"""

TRIANGLE_LABEL_CENSUS = f"""
WITH {GRAPH}, {_LABELLED_CORNERS},
mixes AS (
    SELECT CAST(label = 1 AS INT) + CAST(label_u = 1 AS INT) + CAST(label_w = 1 AS INT) AS n_flagged,
           CAST(label = 2 AS INT) + CAST(label_u = 2 AS INT) + CAST(label_w = 2 AS INT) AS n_clean
    FROM seats WHERE id < u
)
SELECT n_flagged, n_clean, 3 - n_flagged - n_clean AS n_outside, count(*) AS n_triangles,
       count(*) / (SELECT count(*) FROM triangles) AS share
FROM mixes GROUP BY n_flagged, n_clean
"""

FLAGGED_TRIANGLE_EXPOSURE = f"""
WITH {GRAPH}, {_LABELLED_CORNERS},
mates AS (SELECT id, u FROM seats WHERE label_u = 1 UNION SELECT id, w FROM seats WHERE label_w = 1)
SELECT id, count(*) AS n_triangles, count(*) FILTER ((label_u = 1) <> (label_w = 1)) AS n_one_flagged,
       count(*) FILTER (label_u = 1 AND label_w = 1) AS n_two_flagged, n_flagged_mates
FROM seats JOIN (SELECT id, count(*) AS n_flagged_mates FROM mates GROUP BY id) USING (id)
WHERE label = 2 GROUP BY ALL
"""

FLAGGED_EGO_NETWORKS = f"""
WITH {GRAPH},
around AS (FROM (FROM arcs UNION ALL SELECT id, id FROM members) WHERE id IN (SELECT id FROM members WHERE label = 1))
SELECT p.id AS ego, a, b, x.label AS label_a, y.label AS label_b
FROM around p JOIN edges ON a = p.other JOIN around q ON q.id = p.id AND q.other = b
JOIN vertices x ON x.id = a JOIN vertices y ON y.id = b
"""

DEGREE_CLUSTERING_PROFILE = f"""
WITH {GRAPH},
paired AS (SELECT *, nullif(degree * (degree - 1) // 2, 0) AS pairs FROM knit)
SELECT label, CAST(pow(2, floor(log2(degree))) AS BIGINT) AS degree_band, count(*) AS n_vertices,
       avg(n_triangles / pairs) AS mean_clustering, sum(n_triangles) / sum(pairs) AS transitivity
FROM paired GROUP BY ALL
"""

LATER_FLAG_RATE_BY_EXPOSURE = f"""
WITH {GRAPH}, {_LABELLED_CORNERS},
exposure AS (
    SELECT (SELECT count(*) FROM arcs n JOIN members f ON f.id = n.other WHERE n.id = m.id AND f.label = 1)
               AS flagged_neighbours,
           EXISTS (FROM seats s WHERE s.id = m.id AND label_u = 1 AND label_w = 1) AS in_flagged_triangle,
           EXISTS (FROM listings l WHERE l.id = m.id AND t >= '2017-06-07') AS later
    FROM members m WHERE label = 2
)
SELECT flagged_neighbours, in_flagged_triangle, count(*) AS n_members, count(*) FILTER (later) AS n_later_flagged,
       n_later_flagged / n_members AS rate
FROM exposure GROUP BY flagged_neighbours, in_flagged_triangle
"""

TRIANGLE_CLOSURE_BY_MONTH = f"""
WITH {GRAPH},
begun AS (
    SELECT a, b, min({call_time("first_call_time")}) AS since
    FROM talks WHERE dt = '20171008' GROUP BY a, b HAVING since IS NOT NULL
),
closures AS (
    SELECT greatest(x.since, y.since, z.since) AS closed,
           date_diff('second', least(x.since, y.since, z.since), closed) AS span
    FROM begun x JOIN begun y ON y.a = x.b JOIN begun z ON z.a = x.a AND z.b = y.b
)
SELECT strftime(closed, '%Y-%m') AS month, count(*) AS n_triangles, count(*) FILTER (span <= 2592000) AS n_fast,
       avg(span) / 86400 AS mean_span_days, CAST(sum(count(*)) OVER (ORDER BY month) AS BIGINT) AS n_total
FROM closures GROUP BY month
"""

EXACT_TRIANGLE_TOTALS = f"""
WITH {GRAPH},
daily AS (SELECT DISTINCT dt, a, b FROM talks),
closed AS (
    SELECT x.dt, count(*) AS n
    FROM daily x JOIN daily y ON y.dt = x.dt AND y.a = x.b JOIN daily z ON z.dt = x.dt AND z.a = x.a AND z.b = y.b
    GROUP BY x.dt
)
SELECT dt, count(*) AS n_edges, coalesce(max(n), 0) AS n_triangles FROM daily LEFT JOIN closed USING (dt) GROUP BY dt
"""

TRIANGLE_CORNERS = f"WITH {GRAPH} FROM corners"

EDGE_THRESHOLD_SWEEP = f"""
WITH ends AS (
    SELECT {phone_id("phone")} AS src, {phone_id("receiverphone")} AS dst, durations_time,
           unnest([0, 10, 30, 60, 300, 1800]) AS bound
    FROM phone_relations WHERE dt = '20170606'
),
kept AS (
    SELECT DISTINCT bound, least(src, dst) AS a, greatest(src, dst) AS b
    FROM ends WHERE src <> dst AND durations_time > bound
),
closed AS (
    SELECT x.bound, count(*) AS n FROM kept x
    JOIN kept y ON y.bound = x.bound AND y.a = x.b JOIN kept z ON z.bound = x.bound AND z.a = x.a AND z.b = y.b
    GROUP BY x.bound
)
SELECT bound AS min_duration, count(DISTINCT id) AS n_vertices, count(*) // 2 AS n_edges,
       coalesce(max(n), 0) AS n_triangles
FROM (SELECT bound, unnest([a, b]) AS id FROM kept) LEFT JOIN closed USING (bound) GROUP BY bound
"""

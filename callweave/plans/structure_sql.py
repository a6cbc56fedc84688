"""DuckDB SQL equivalents of the reports in ``structure`` that can be expressed in SQL."""

from callweave.plans.inputs_sql import CONTACTS, GRAPH


def _components_sql(vertices: str, arcs: str) -> str:
    return f"""
reached(id, component) AS (
    SELECT id, id FROM {vertices}
    UNION
    SELECT other, component FROM reached JOIN {arcs} USING (id) WHERE component < other
),
components AS (SELECT id, min(component) AS component FROM reached GROUP BY id)"""


def _unroll_ten_steps(template: str) -> str:
    return ",\n".join(
        f"step{n} AS MATERIALIZED ({template.format(previous=f'step{n - 1}')})"
        for n in range(1, 11)
    )


MEMBER_COMPONENTS = f"""
WITH RECURSIVE {GRAPH}, {_components_sql("members", "member_arcs")}
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM components
"""

STRONG_CALLING_COMPONENTS = f"""
WITH RECURSIVE {GRAPH},
kept AS (FROM directed WHERE src IN (SELECT id FROM members) AND dst IN (SELECT id FROM members)),
reached(origin, id) AS (SELECT id, id FROM members UNION SELECT origin, dst FROM reached JOIN kept ON src = id),
components AS (
    SELECT x.id, min(x.origin) AS component
    FROM reached x JOIN reached y ON y.origin = x.id AND y.id = x.origin GROUP BY x.id
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM components
"""

FLAGGED_RINGS = f"""
WITH RECURSIVE {GRAPH},
listed AS (SELECT id FROM members WHERE label = 1),
inside AS (FROM arcs WHERE id IN (FROM listed) AND other IN (FROM listed)), {_components_sql("listed", "inside")},
suspects AS (
    SELECT component FROM components JOIN arcs USING (id)
    WHERE other IN (SELECT id FROM members WHERE label = 2) GROUP BY component, other HAVING count(*) >= 2
)
SELECT component AS ring, count(DISTINCT id) AS n_members, count(*) // 2 AS n_edges,
       2 * n_edges / (n_members * (n_members - 1)) AS density,
       (SELECT count(*) FROM suspects s WHERE s.component = c.component) AS n_suspects
FROM components c JOIN inside USING (id) GROUP BY component HAVING n_members >= 3
"""

REGISTRATION_WAVES = f"""
WITH RECURSIVE {GRAPH},
joined AS (SELECT id, min(t) AS t FROM registrations WHERE id IS NOT NULL GROUP BY id),
ties AS (
    SELECT a, b FROM talks JOIN joined x ON x.id = a JOIN joined y ON y.id = b
    WHERE dt = '20171008' AND abs(date_diff('second', x.t, y.t)) <= 3 * 86400
),
close_arcs AS (SELECT a AS id, b AS other FROM ties UNION SELECT b, a FROM ties), {_components_sql("joined", "close_arcs")}
SELECT component AS wave, count(*) AS n_members, min(t) AS first_registered, max(t) AS last_registered,
       count(*) FILTER (id IN (SELECT id FROM listings WHERE t IS NOT NULL)) AS n_flagged
FROM components JOIN joined USING (id) GROUP BY component HAVING n_members >= 3
"""

_RISK_PROPAGATION_STEP = """
    SELECT v.id, v.label, CASE WHEN v.label = 1 THEN 1 ELSE 0.85 * sum(weight * p.risk) / sum(weight) END AS risk
    FROM vertices v JOIN weights w USING (id) JOIN {previous} p ON p.id = w.other GROUP BY v.id, v.label"""

FLAGGED_RISK_SPREAD = f"""
WITH {GRAPH},
weights AS (
    SELECT src AS id, dst AS other, CAST(greatest(max(calls), 1) AS DOUBLE) AS weight
    FROM (FROM directed UNION ALL SELECT dst, src, calls FROM directed) GROUP BY ALL
),
step0 AS (SELECT id, CAST(label = 1 AS DOUBLE) AS risk FROM vertices),
{_unroll_ten_steps(_RISK_PROPAGATION_STEP)}
FROM step10
"""

_LABEL_PROPAGATION_STEP = """
    SELECT id, first(community ORDER BY votes DESC, community) AS community
    FROM (SELECT other AS id, community, count(*) AS votes
          FROM voters JOIN {previous} USING (id) GROUP BY other, community)
    GROUP BY id"""

PROPAGATED_COMMUNITIES = f"""
WITH {GRAPH},
voters AS (FROM member_arcs UNION ALL SELECT id, id FROM members),
step0 AS (SELECT id, id AS community FROM members),
{_unroll_ten_steps(_LABEL_PROPAGATION_STEP)}
SELECT id, community, count(*) OVER same AS community_size, avg(CAST(label = 1 AS INT)) OVER same AS flagged_share
FROM step10 JOIN members USING (id) WINDOW same AS (PARTITION BY community)
"""

TIME_ORDERED_EXPOSURE = f"""
WITH RECURSIVE {CONTACTS},
exposures(phone, t, listed) AS (
    SELECT phone, t, true FROM listings WHERE phone IS NOT NULL AND t IS NOT NULL
    UNION
    SELECT contact, first_call, false FROM exposures JOIN mirrored USING (phone) WHERE first_call > t
)
SELECT phone, min(t) AS exposed_at, first(listed ORDER BY t, listed DESC) AS by_listing FROM exposures GROUP BY phone
"""

"""DuckDB reference queries for the ``models`` reports that can be expressed in SQL."""

from callweave.plans.inputs_sql import GRAPH
from callweave.plans.scores_sql import REGISTRATION_SCORES

# Isotonic regression by the max-min formula: fit(x) = max over low <= x of min over high >= x of mean(low..high).
OVERLAP_CALIBRATION = f"""
WITH {REGISTRATION_SCORES},
levels AS (
    SELECT CAST(100 * best_overlap // greatest(n_contacts, 1) AS INT) AS score_pct,
           count(*) AS n_subjects, count(*) FILTER (flagged) AS n_flagged
    FROM scores GROUP BY ALL
),
spans AS (
    SELECT lo.score_pct AS low, hi.score_pct AS high, sum(x.n_flagged) / sum(x.n_subjects) AS rate
    FROM levels x JOIN levels lo ON lo.score_pct <= x.score_pct JOIN levels hi ON x.score_pct <= hi.score_pct
    GROUP BY ALL
),
starts AS (
    SELECT levels.*, low, min(rate) AS rate FROM levels JOIN spans ON score_pct BETWEEN low AND high GROUP BY ALL
)
SELECT score_pct, n_subjects, n_flagged, max(rate) AS probability FROM starts GROUP BY ALL
"""

EGO_ANOMALY_SCORES = f"""
WITH {GRAPH},
egos AS (SELECT id, degree, degree + n_triangles AS ego_edges FROM knit WHERE degree >= 2),
fit AS (
    SELECT CASE WHEN min(degree) < max(degree) THEN regr_slope(ln(ego_edges), ln(degree)) ELSE 0 END AS s,
           avg(ln(ego_edges)) - s * avg(ln(degree)) AS c
    FROM egos
)
SELECT *, ego_edges / expected_edges AS ratio
FROM (SELECT *, exp((SELECT c FROM fit)) * pow(degree, (SELECT s FROM fit)) AS expected_edges FROM egos)
"""

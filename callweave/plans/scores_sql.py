"""DuckDB SQL equivalents of the reports in ``scores``."""

from callweave.plans.inputs_sql import COHORT_PHONES, CONTACTS, REVIEWS, phone_id

_REVIEW_SUBJECTS = (
    "subjects AS (SELECT phone, max(cutoff) AS cutoff FROM requests GROUP BY phone)"
)

_ALL_SUBJECTS = """
subjects AS (
    SELECT phone_no AS phone, EXISTS (FROM flagged_phones f WHERE f.phone = phone_no) AS flagged, min(t) AS cutoff
    FROM registrations WHERE phone_no IS NOT NULL AND t IS NOT NULL GROUP BY phone_no
)"""


def own_cutoff_overlaps_sql(network: str, subjects: str = "subjects") -> str:
    """Build the ``known`` (contacts), ``shared``, ``common`` (counts) and ``scores`` CTEs at each subject's cutoff."""
    return f"""
known AS (SELECT phone, cutoff, contact FROM {subjects} JOIN {network} USING (phone) WHERE since < cutoff),
shared AS (
    SELECT phone, cutoff, contact, contact AS other FROM known
    UNION ALL
    SELECT k.phone, k.cutoff, k.contact, o.contact
    FROM known k
    JOIN {network} n ON n.phone = k.contact AND n.since < k.cutoff
    JOIN known o ON o.phone = k.phone AND o.cutoff = k.cutoff AND o.contact = n.contact
),
common AS (SELECT phone, cutoff, contact, count(*) AS n_common FROM shared GROUP BY ALL),
scores AS (
    SELECT s.*, count(contact) AS n_contacts, coalesce(max(n_common), 0) AS best_overlap,
           coalesce(max(n_common) / count(contact), 0) AS score
    FROM {subjects} s LEFT JOIN common USING (phone, cutoff) GROUP BY ALL
)"""


_COHORT = f"{CONTACTS}, {COHORT_PHONES}, {own_cutoff_overlaps_sql('by_last_call')}"

REGISTRATION_SCORES = (
    f"{CONTACTS}, {_ALL_SUBJECTS}, {own_cutoff_overlaps_sql('by_last_call')}"
)

POOLED_OVERLAPS = f"""{CONTACTS}, {REVIEWS}, {_REVIEW_SUBJECTS}, {own_cutoff_overlaps_sql("by_first_call")},
pooled AS (
    SELECT contact, max(cutoff) AS pooled_cutoff FROM known WHERE contact IN (FROM established) GROUP BY contact
),
circles AS (
    SELECT contact, contact AS other, pooled_cutoff FROM pooled
    UNION ALL
    SELECT p.contact, n.contact, pooled_cutoff
    FROM pooled p JOIN by_first_call n ON n.phone = p.contact AND n.since < pooled_cutoff
),
pooled_common AS (
    SELECT k.phone, k.contact, count(*) AS n_common
    FROM known k JOIN circles c USING (contact) JOIN known o ON o.phone = k.phone AND o.contact = c.other
    GROUP BY ALL
),
pooled_scores AS (
    SELECT phone, count(*) AS n_contacts, coalesce(max(n_common), 0) AS best_overlap
    FROM known LEFT JOIN pooled_common USING (phone, contact) GROUP BY phone
)"""

SECOND_HOP_POOLED = f"WITH {POOLED_OVERLAPS} FROM circles"

OVERLAP_LEAKAGE_AUDIT = f"""
WITH {POOLED_OVERLAPS},
own AS (SELECT phone, max(n_common) AS best FROM common WHERE contact IN (FROM established) GROUP BY phone)
SELECT phone, n_contacts, coalesce(best, 0) AS own_overlap, best_overlap AS pooled_overlap,
       pooled_overlap > own_overlap AS leaked
FROM pooled_scores LEFT JOIN own USING (phone)
"""

OVERLAP_BY_CONTACT = f"""
WITH {POOLED_OVERLAPS}
SELECT phone, contact, coalesce(p.n_common, 0) AS n_common,
       CASE WHEN contact IN (FROM established) THEN c.n_common ELSE 0 END AS n_common_own
FROM common c LEFT JOIN pooled_common p USING (phone, contact)
"""

CONTACTS_AS_OF = f"""
WITH {CONTACTS}, {REVIEWS}
SELECT phone, cutoff, contact, since AS first_contact
FROM requests JOIN by_first_call USING (phone) WHERE since < cutoff
"""

OVERLAP_RUN_COUNTS = f"""
WITH {CONTACTS}, {REVIEWS}, {own_cutoff_overlaps_sql("by_first_call", "requests")}
SELECT (SELECT count(*) FROM requests) AS n_requests, (SELECT count(DISTINCT phone) FROM requests) AS n_phones,
       count(DISTINCT phone) AS n_scored, count(*) AS n_links,
       count(DISTINCT contact) FILTER (contact IN (FROM established)) AS n_registered_contacts
FROM known
"""

OVERLAP_OWN_CUTOFF_JOB = f"""
WITH {_COHORT}
SELECT phone, flagged, n_contacts, best_overlap, score, best_overlap // greatest(n_contacts, 1) AS score_int FROM scores
"""

SECOND_HOP_OWN_CUTOFF = f"""
WITH {_COHORT}
SELECT c.phone, c.contact, count(*) + 1 AS circle_size, n_common
FROM common c JOIN by_last_call n ON n.phone = c.contact AND n.since < c.cutoff GROUP BY ALL
"""

OVERLAP_EVIDENCE = f"""
WITH {_COHORT},
lists AS (SELECT phone, contact, list(other ORDER BY other) AS members FROM shared GROUP BY ALL)
SELECT phone, contact AS best_contact, members AS shared, score FROM lists JOIN scores USING (phone)
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY len(members) DESC, contact) = 1
"""

OVERLAP_THRESHOLD_REPORT = f"""
WITH {_COHORT}
SELECT CAST(pct AS INT) AS threshold_pct,
       count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (NOT flagged) AS n_clean,
       n_flagged / nullif(n_flagged + n_clean, 0) AS hit_rate,
       n_flagged / nullif((SELECT count(*) FROM scores WHERE flagged), 0) AS recall
FROM range(0, 101, 10) levels(pct) LEFT JOIN scores ON 100 * best_overlap >= pct * greatest(n_contacts, 1)
GROUP BY pct
"""

OVERLAP_WITHOUT_HUBS = f"""
WITH {CONTACTS}, {COHORT_PHONES},
personal AS (FROM by_last_call WHERE contact IN (SELECT phone FROM sizes WHERE size <= 100)),
{own_cutoff_overlaps_sql("personal")}
SELECT phone, n_contacts,
       (SELECT count(*) FROM by_last_call n WHERE n.phone = s.phone AND since < cutoff) - n_contacts AS n_hubs, score
FROM scores s
"""

OVERLAP_BY_NUMBER = f"""
WITH {CONTACTS},
subjects AS (
    SELECT id AS phone, EXISTS (FROM listings l WHERE l.id = c.id) AS flagged, max(t) AS cutoff
    FROM cohort c WHERE id IS NOT NULL GROUP BY id
),
numbers AS (
    SELECT one AS phone, two AS contact, min(last_call) AS since
    FROM (SELECT {phone_id("phone")} AS one, {phone_id("contact")} AS two, last_call FROM mirrored)
    WHERE one <> two AND (one IN (SELECT id FROM registrations) OR two IN (SELECT id FROM registrations))
    GROUP BY ALL
),
{own_cutoff_overlaps_sql("numbers")}
SELECT CAST(phone AS VARCHAR) AS phone, flagged, n_contacts, best_overlap, score FROM scores
"""

OVERLAP_SEPARATION_BY_MONTH = f"""
WITH {REGISTRATION_SCORES},
dated AS (SELECT strftime(cutoff, '%Y-%m') AS month, flagged, score FROM scores),
duels AS (
    SELECT month, avg((sign(f.score - c.score) + 1) / 2) AS auc
    FROM dated f JOIN dated c USING (month) WHERE f.flagged AND NOT c.flagged GROUP BY month
),
gaps AS (
    SELECT month, abs(avg(CAST(score <= bound AS INT)) FILTER (flagged)
                      - avg(CAST(score <= bound AS INT)) FILTER (NOT flagged)) AS gap
    FROM dated JOIN (SELECT DISTINCT month, score AS bound FROM dated) USING (month) GROUP BY month, bound
)
SELECT month, count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (NOT flagged) AS n_clean, auc, ks
FROM dated LEFT JOIN duels USING (month) JOIN (SELECT month, max(gap) AS ks FROM gaps GROUP BY month) USING (month)
GROUP BY ALL
"""

OVERLAP_SCORES = f"""
WITH {CONTACTS},
common AS (
    SELECT k.phone, count(*) AS n
    FROM contacts k
    JOIN contacts n ON n.phone = k.contact
    JOIN contacts o ON o.phone = k.phone AND o.contact = n.contact
    GROUP BY k.phone, k.contact
)
SELECT phone, size AS n_contacts, (1 + coalesce(max(n), 0)) / size AS score
FROM sizes LEFT JOIN common USING (phone) GROUP BY phone, size
"""

FLAGGED_EXPOSURE_AS_OF = f"""
WITH {CONTACTS}, {_ALL_SUBJECTS}, {own_cutoff_overlaps_sql("by_first_call")},
marked AS (
    SELECT phone, contact,
           EXISTS (FROM registrations r WHERE r.phone_no = k.contact AND r.t < k.cutoff) AS is_registered,
           EXISTS (FROM listings l WHERE l.phone = k.contact AND l.t < k.cutoff) AS is_flagged,
           EXISTS (FROM by_first_call n JOIN listings l ON l.phone = n.contact
                   WHERE n.phone = k.contact AND n.contact <> k.phone
                     AND n.since < k.cutoff AND l.t < k.cutoff) AS is_exposed
    FROM known k
)
SELECT phone, count(contact) AS n_contacts, count(*) FILTER (is_registered) AS n_registered,
       count(*) FILTER (is_flagged) AS n_flagged, count(*) FILTER (is_exposed) AS n_exposed
FROM subjects LEFT JOIN marked USING (phone) GROUP BY phone
"""

HIDDEN_FLAGGED_LINKS = f"""
WITH {CONTACTS},
ties AS (FROM contacts JOIN sizes USING (phone) WHERE size <= 100)
SELECT m.contact AS phone, f.contact AS flagged_phone, count(*) AS n_between, sum(1 / ln(m.size)) AS strength
FROM ties m JOIN ties f ON m.phone = f.phone
WHERE m.contact IN (SELECT phone_no FROM accounts) AND NOT EXISTS (FROM listings l WHERE l.phone = m.contact)
  AND f.contact IN (SELECT l.phone FROM listings l)
  AND NOT EXISTS (FROM contacts c WHERE c.phone = m.contact AND c.contact = f.contact)
GROUP BY m.contact, f.contact HAVING n_between >= 2
"""

_SIMILAR_PAIRS = """
similar_pairs AS (
    SELECT x.phone AS one, y.phone AS two, count(*) AS n_common, count(*) / (x.size + y.size - count(*)) AS jaccard
    FROM firsts x JOIN others y USING (contact) GROUP BY x.phone, y.phone, x.size, y.size HAVING jaccard >= 0.5
)"""

DUPLICATE_IDENTITY_PAIRS = f"""
WITH {CONTACTS},
firsts AS (FROM contacts JOIN sizes USING (phone) WHERE phone IN (SELECT phone_no FROM accounts)),
others AS (FROM firsts), {_SIMILAR_PAIRS}
SELECT one AS phone_a, two AS phone_b, n_common, jaccard,
       EXISTS (FROM contacts WHERE phone = one AND contact = two) AS in_contact
FROM similar_pairs WHERE one < two AND n_common >= 5
"""

FLAGGED_LOOKALIKES = f"""
WITH {CONTACTS},
firsts AS (FROM contacts JOIN sizes USING (phone) ANTI JOIN listings USING (phone) WHERE size >= 5),
others AS (FROM contacts JOIN sizes USING (phone) SEMI JOIN listings USING (phone) WHERE size >= 5), {_SIMILAR_PAIRS}
SELECT one AS phone, two AS flagged_phone, jaccard FROM similar_pairs
"""

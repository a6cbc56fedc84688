"""DuckDB SQL for the expected output of the table maintenance jobs."""

from callweave.plans.inputs_sql import ACCOUNTS, CALLS, CONTACTS, GRAPH, triangles_sql
from callweave.plans.scores_sql import REGISTRATION_SCORES

RELATION_SNAPSHOT_LOAD = f"""
WITH {CONTACTS}
SELECT phone, receiverphone, CAST(first_call AS VARCHAR) AS first_call, CAST(last_call AS VARCHAR) AS last_call,
       total_num, durations_time, dt
FROM latest WHERE first_call_time IS NOT NULL
"""

RELATION_ROLL_FORWARD = f"""
WITH {CONTACTS}, {CALLS},
stored AS (
    SELECT phone, receiverphone, min(first_call) AS first_old, max(last_call) AS last_old,
           max(total_num) AS n_old, max(durations_time) AS seconds_old
    FROM latest WHERE phone IS NOT NULL AND receiverphone IS NOT NULL GROUP BY ALL
),
fresh AS (
    SELECT phone, receiverphone, min(called_at) AS first_new, max(called_at) AS last_new,
           count(*) AS n_new, sum(greatest(talk_seconds, 0)) AS seconds_new
    FROM usable_calls WHERE called_at < '2017-10-20' GROUP BY ALL
)
SELECT phone, receiverphone,
       CAST(strftime(least(first_old, first_new), '%Y%m%d%H%M%S') AS BIGINT) AS first_call_time,
       CAST(strftime(greatest(last_old, last_new), '%Y%m%d%H%M%S') AS BIGINT) AS last_call_time,
       greatest(n_old, 0) + coalesce(n_new, 0) AS total_num,
       CAST(greatest(seconds_old, 0) + coalesce(seconds_new, 0) AS BIGINT) AS durations_time, '20171019' AS dt
FROM stored FULL JOIN fresh USING (phone, receiverphone)
"""

RELATION_HISTORY_MERGE = """
WITH snapshots AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS n, lead(dt) OVER (ORDER BY dt) AS next_dt
    FROM (SELECT DISTINCT dt FROM phone_relations)
),
states AS (
    SELECT phone, receiverphone, dt, max(total_num) AS total_num, max(durations_time) AS durations_time
    FROM phone_relations WHERE phone IS NOT NULL AND receiverphone IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY phone, receiverphone, total_num, durations_time ORDER BY n) AS run
    FROM states JOIN snapshots USING (dt)
)
SELECT phone, receiverphone, min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to, total_num, durations_time
FROM runs GROUP BY phone, receiverphone, total_num, durations_time, run
"""

FLAG_REGISTER_UPSERT = f"""
WITH {ACCOUNTS}
SELECT id, min(t) AS first_flagged, max(t) AS last_flagged, count(DISTINCT t) AS n_listings,
       CASE WHEN max(t) < '2017-06-07' THEN 'kept' WHEN min(t) < '2017-06-07' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM listings WHERE id IS NOT NULL AND t IS NOT NULL GROUP BY id
"""

TRIANGLE_COUNTS_REFRESH = f"""
WITH {GRAPH},
old_edges AS (SELECT DISTINCT a, b FROM talks WHERE dt = '20170807'),
new_edges AS (SELECT DISTINCT a, b FROM talks WHERE dt = '20171008'),
seats AS (
    SELECT unnest([a, b, c]) AS id, in_old, in_new
    FROM (SELECT *, true AS in_old FROM ({triangles_sql("old_edges")}))
    FULL JOIN (SELECT *, true AS in_new FROM ({triangles_sql("new_edges")})) USING (a, b, c)
)
SELECT id, count(in_old) AS n_before, count(*) - count(in_old) AS n_gained, count(*) - count(in_new) AS n_lost,
       count(in_new) AS n_after
FROM seats GROUP BY id
"""

OVERLAP_BACKFILL = f"""
WITH {REGISTRATION_SCORES} SELECT phone, strftime(cutoff, '%Y-%m') AS month, n_contacts, score FROM scores
"""

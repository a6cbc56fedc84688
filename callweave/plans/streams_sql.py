"""DuckDB SQL equivalents of the streaming jobs' final output, once all rows have been processed."""

from callweave.plans.inputs_sql import ACCOUNTS, CALLS, CONTACTS, GRAPH, phone_id

PAIR_TOTALS = f"""
WITH {CALLS}
SELECT phone, receiverphone, min(call_time) AS first_call_time, max(call_time) AS last_call_time,
       count(*) AS total_num, CAST(sum(greatest(talk_seconds, 0)) AS BIGINT) AS durations_time
FROM usable_calls GROUP BY ALL
"""

DIALLING_BURSTS = f"""
WITH {CALLS},
in_time AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, called_at) AS half_hour
    FROM contact_calls WHERE received_at <= called_at + INTERVAL 24 HOUR
)
SELECT phone, window_start, count(DISTINCT receiverphone) AS n_receivers, count(*) AS n_calls
FROM (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start FROM in_time)
GROUP BY ALL HAVING n_receivers >= 10
"""

FLAGGED_CALL_ALERTS = f"""
WITH {ACCOUNTS}, {CALLS}
FROM (
    SELECT call_id, phone AS member_phone, receiverphone AS flagged_phone, called_at, true AS outgoing
    FROM contact_calls
    UNION ALL SELECT call_id, receiverphone, phone, called_at, false FROM contact_calls
)
WHERE EXISTS (FROM listings WHERE phone = flagged_phone AND t < called_at)
  AND EXISTS (FROM registrations WHERE phone_no = member_phone AND t < called_at)
  AND NOT EXISTS (FROM listings WHERE phone = member_phone AND t < called_at)
"""

RETURNED_CALLS = f"""
WITH {CALLS}
SELECT c.call_id, c.phone, c.receiverphone, r.call_id AS return_call_id,
       date_diff('second', c.called_at, r.called_at) AS wait_seconds
FROM contact_calls c JOIN contact_calls r ON r.phone = c.receiverphone AND r.receiverphone = c.phone
WHERE c.talk_seconds = 0 AND wait_seconds BETWEEN 1 AND 3600
QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY r.called_at, r.call_id) = 1
"""

NEW_TRIANGLES = f"""
WITH {GRAPH},
heard AS (
    SELECT {phone_id("phone")} AS src, {phone_id("receiverphone")} AS dst
    FROM call_records WHERE talk_seconds > 10 AND src <> dst
),
grown AS (
    SELECT a, b, min(fresh) AS fresh FROM (
        SELECT a, b, 0 AS fresh FROM talks WHERE dt = '20171008'
        UNION ALL SELECT least(src, dst), greatest(src, dst), 1 FROM heard
    ) GROUP BY ALL
)
SELECT x.a, x.b, y.b AS c, x.fresh + y.fresh + z.fresh AS n_new_edges
FROM grown x JOIN grown y ON y.a = x.b JOIN grown z ON z.a = x.a AND z.b = y.b WHERE n_new_edges > 0
"""

OVERLAP_REFRESH = f"""
WITH {CONTACTS}, {CALLS},
known AS (
    FROM (FROM contacts
          UNION SELECT phone, receiverphone FROM contact_calls
          UNION SELECT receiverphone, phone FROM contact_calls)
    WHERE phone IN (SELECT phone_no FROM accounts)
),
circles AS (FROM known UNION SELECT phone, phone FROM known),
common AS (
    SELECT k.phone, k.contact, count(*) AS n_common
    FROM known k JOIN circles c ON c.phone = k.contact JOIN known o ON o.phone = k.phone AND o.contact = c.contact
    GROUP BY ALL
)
SELECT phone, count(*) AS n_contacts, coalesce(max(n_common), 0) AS best_overlap, best_overlap / n_contacts AS score
FROM known LEFT JOIN common USING (phone, contact) GROUP BY phone
"""

ACCOUNT_LABELS = f"""
WITH {ACCOUNTS}
SELECT id, CASE WHEN flagged_at IS NULL THEN 2 ELSE 1 END AS label, registered_at, flagged_at
FROM (SELECT id, min(t) AS registered_at FROM registrations GROUP BY id)
LEFT JOIN (SELECT id, min(t) AS flagged_at FROM listings GROUP BY id) USING (id)
WHERE id IS NOT NULL AND registered_at IS NOT NULL
"""

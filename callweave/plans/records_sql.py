"""DuckDB SQL equivalents of the reports in ``records``."""

from callweave.plans.inputs_sql import (
    ACCOUNTS,
    COHORT_PHONES,
    CONTACTS,
    call_time,
    phone_id,
    text_time,
)

INPUT_QUALITY_REPORT = f"""
WITH phones(table_name, column_name, value) AS (
    SELECT 'phone_relations', 'phone', phone FROM phone_relations
    UNION ALL SELECT 'phone_relations', 'receiverphone', receiverphone FROM phone_relations
    UNION ALL SELECT 'accounts', 'phone_no', phone_no FROM accounts
    UNION ALL SELECT 'flagged_phones', 'phone', phone FROM flagged_phones
),
checks(table_name, column_name, missing, usable, tidy) AS (
    SELECT table_name, column_name, value IS NULL, {phone_id("value")} IS NOT NULL,
           CAST({phone_id("value")} AS VARCHAR) = value FROM phones
    UNION ALL SELECT 'phone_relations', 'first_call_time', first_call_time IS NULL,
                     {call_time("first_call_time")} IS NOT NULL, true FROM phone_relations
    UNION ALL SELECT 'phone_relations', 'last_call_time', last_call_time IS NULL,
                     {call_time("last_call_time")} IS NOT NULL, true FROM phone_relations
    UNION ALL SELECT 'phone_relations', 'total_num', total_num IS NULL, total_num >= 0, true FROM phone_relations
    UNION ALL SELECT 'phone_relations', 'durations_time', durations_time IS NULL, durations_time >= 0, true
              FROM phone_relations
    UNION ALL SELECT 'accounts', 'created_at', created_at IS NULL, {text_time("created_at")} IS NOT NULL, true
              FROM accounts
    UNION ALL SELECT 'flagged_phones', 'createdate', createdate IS NULL, {text_time("createdate")} IS NOT NULL, true
              FROM flagged_phones
)
SELECT table_name, column_name,
       CASE WHEN missing THEN 'missing' WHEN NOT usable THEN 'invalid'
            WHEN tidy THEN 'valid' ELSE 'repairable' END AS state,
       count(*) AS n_rows
FROM checks GROUP BY ALL
"""

FLAGGED_COHORT = f"""
WITH {ACCOUNTS} SELECT created_at, uuid, phone_no FROM cohort JOIN flagged_phones ON phone = phone_no
"""

CLEAN_COHORT = (
    f"WITH {ACCOUNTS} SELECT created_at, uuid, phone_no FROM cohort WHERE NOT flagged"
)

COHORT_FIRST_500 = f"""
WITH {ACCOUNTS}
SELECT CASE WHEN flagged THEN 'flagged' ELSE 'clean' END AS cohort,
       CAST(row_number() OVER (PARTITION BY flagged ORDER BY created_at, phone_no, uuid NULLS LAST) AS INT) AS place,
       created_at, uuid, phone_no
FROM (SELECT DISTINCT * FROM cohort WHERE phone_no IS NOT NULL)
QUALIFY place <= 500
"""

COHORT_RELATION = f"""
WITH {ACCOUNTS}
SELECT phone, receiverphone, dt FROM phone_relations WHERE phone IN (SELECT phone_no FROM cohort WHERE flagged)
"""

SHARED_PHONE_ACCOUNTS = f"""
WITH {ACCOUNTS},
marked AS (
    SELECT *, EXISTS (FROM listings l WHERE l.id = r.id) AS id_listed,
           EXISTS (FROM listings l WHERE l.phone = r.phone_no) AS spelling_listed
    FROM registrations r WHERE id IS NOT NULL
)
SELECT id, count(DISTINCT uuid) AS n_accounts, count(DISTINCT phone_no) AS n_spellings,
       bool_or(id_listed) AS flagged, bool_or(id_listed AND NOT spelling_listed) AS evades
FROM marked GROUP BY id HAVING n_accounts >= 2 OR evades
"""

RELATION_TOUCHING_ACCOUNTS = """
FROM (
    SELECT phone, receiverphone, last_call_time,
           EXISTS (FROM accounts WHERE phone_no = phone) AS caller_registered,
           EXISTS (FROM accounts WHERE phone_no = receiverphone) AS receiver_registered
    FROM phone_relations WHERE dt = '20171008'
) WHERE caller_registered OR receiver_registered
"""

MIRRORED_CONTACTS = f"""
WITH {CONTACTS} SELECT phone, contact, first_call, outgoing FROM mirrored WHERE first_call IS NOT NULL
"""

CONTACT_CHURN = """
WITH ends AS (
    SELECT phone, receiverphone AS contact, dt FROM phone_relations
    UNION SELECT receiverphone, phone, dt FROM phone_relations
),
pairs AS (
    SELECT phone, contact, bool_or(dt = '20170606') AS in_old, bool_or(dt = '20171008') AS in_new
    FROM ends WHERE phone <> contact AND dt IN ('20170606', '20171008') GROUP BY ALL
)
SELECT phone, count(*) FILTER (in_old AND in_new) AS n_kept, count(*) FILTER (NOT in_old) AS n_gained,
       count(*) FILTER (NOT in_new) AS n_lost,
       count(*) FILTER (NOT in_old AND contact IN (SELECT f.phone FROM flagged_phones f)) AS n_gained_flagged
FROM pairs WHERE phone IN (SELECT phone_no FROM accounts) GROUP BY phone
"""

COHORT_SUBJECTS = f"WITH {ACCOUNTS}, {COHORT_PHONES} FROM subjects"

SNAPSHOT_CONSISTENCY_AUDIT = f"""
WITH days AS (SELECT dt, lead(dt) OVER (ORDER BY dt) AS next_dt FROM (SELECT DISTINCT dt FROM phone_relations)),
states AS (
    SELECT phone, receiverphone, dt, true AS present, max(total_num) AS calls, max(durations_time) AS talk,
           min({call_time("first_call_time")}) AS began
    FROM phone_relations WHERE phone IS NOT NULL AND receiverphone IS NOT NULL GROUP BY ALL
),
carried AS (SELECT states.* REPLACE (next_dt AS dt) FROM states JOIN days USING (dt))
SELECT dt, count(*) FILTER (o.present AND n.present) AS n_kept, count(*) - count(o.present) AS n_new,
       count(*) - count(n.present) AS n_vanished, count(*) FILTER (n.calls < o.calls) AS n_calls_fell,
       count(*) FILTER (n.talk < o.talk) AS n_talk_fell, count(*) FILTER (n.began <> o.began) AS n_first_call_moved
FROM carried o FULL JOIN states n USING (phone, receiverphone, dt)
WHERE dt IN (SELECT next_dt FROM days) GROUP BY ALL
"""

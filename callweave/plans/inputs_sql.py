"""DuckDB expressions and CTEs that derive the shared report inputs from the raw tables."""


def phone_id(column: str) -> str:
    """Return SQL that extracts a phone number's ASCII digits as a bigint."""
    return f"TRY_CAST(regexp_replace({column}, '[^0-9]', '', 'g') AS BIGINT)"


def text_time(column: str) -> str:
    """Return SQL that parses a timestamp string, yielding null if it is invalid."""
    pattern = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"


def call_time(column: str) -> str:
    """Return SQL that parses a numeric call time as a timestamp, yielding null if it is invalid."""
    string_expr = f"CAST({column} AS VARCHAR)"
    pattern = "[1-9][0-9]{7}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
    return f"CASE WHEN regexp_full_match({string_expr}, '{pattern}') THEN try_strptime({string_expr}, '%Y%m%d%H%M%S') END"


def triangles_sql(edge_table: str) -> str:
    """Return a query that lists the triangles ``a < b < c`` of a canonical edge table."""
    return f"""
    SELECT x.a, x.b, y.b AS c
    FROM {edge_table} x JOIN {edge_table} y ON y.a = x.b JOIN {edge_table} z ON z.a = x.a AND z.b = y.b"""


ACCOUNTS = f"""
registrations AS (SELECT *, {phone_id("phone_no")} AS id, {text_time("created_at")} AS t FROM accounts),
listings AS (SELECT *, {phone_id("phone")} AS id, {text_time("createdate")} AS t FROM flagged_phones),
cohort AS (
    SELECT *, EXISTS (FROM flagged_phones WHERE phone = phone_no) AS flagged
    FROM registrations WHERE t >= '2017-08-01' AND t < '2017-09-01'
),
established AS (SELECT DISTINCT phone_no FROM registrations WHERE t < '2017-08-01')"""

COHORT_PHONES = r"""
subjects AS (
    SELECT regexp_replace(phone_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone, flagged, t AS cutoff
    FROM cohort WHERE phone_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY flagged DESC, t DESC) = 1
)"""

CONTACTS = f"""{ACCOUNTS},
latest AS (
    SELECT *, {call_time("first_call_time")} AS first_call, {call_time("last_call_time")} AS last_call
    FROM phone_relations WHERE dt = '20171008'
),
mirrored AS (
    SELECT phone, receiverphone AS contact, first_call, last_call, true AS outgoing
    FROM latest WHERE phone <> receiverphone
    UNION ALL
    SELECT receiverphone, phone, first_call, last_call, false FROM latest WHERE phone <> receiverphone
),
contacts AS (SELECT DISTINCT phone, contact FROM mirrored),
sizes AS (SELECT phone, count(*) AS size FROM contacts GROUP BY phone),
by_first_call AS (SELECT phone, contact, min(first_call) AS since FROM mirrored GROUP BY ALL),
by_last_call AS (
    SELECT phone, contact, min(last_call) AS since FROM mirrored
    WHERE phone IN (SELECT phone_no FROM accounts) OR contact IN (SELECT phone_no FROM accounts)
    GROUP BY ALL
)"""

REVIEWS = f"""
fields AS (SELECT line, string_split(line, chr(9)) AS field FROM review_lines),
requests AS (
    SELECT DISTINCT field[5] AS phone, {text_time("field[2]")} AS cutoff
    FROM fields WHERE phone <> '' AND cutoff IS NOT NULL
)"""

CALLS = f"""
calls AS (SELECT DISTINCT *, {call_time("call_time")} AS called_at FROM call_records),
usable_calls AS (FROM calls WHERE called_at IS NOT NULL AND phone IS NOT NULL AND receiverphone IS NOT NULL),
contact_calls AS (FROM usable_calls WHERE phone <> receiverphone)"""

GRAPH = f"""{ACCOUNTS},
talks AS (
    SELECT *, {phone_id("phone")} AS src, {phone_id("receiverphone")} AS dst,
           least(src, dst) AS a, greatest(src, dst) AS b
    FROM phone_relations WHERE durations_time > 10 AND src <> dst
),
directed AS (SELECT src, dst, greatest(max(total_num), 0) AS calls FROM talks WHERE dt = '20170606' GROUP BY ALL),
edges AS (SELECT DISTINCT a, b FROM talks WHERE dt = '20170606'),
arcs AS (SELECT a AS id, b AS other FROM edges UNION ALL SELECT b, a FROM edges),
vertices AS (
    SELECT id, count(*) AS degree,
           CASE WHEN id IN (SELECT id FROM registrations WHERE t < '2017-06-07')
                THEN CASE WHEN id IN (SELECT id FROM listings WHERE t < '2017-06-07') THEN 1 ELSE 2 END
                ELSE 0 END AS label
    FROM arcs GROUP BY id
),
members AS (SELECT id, label FROM vertices WHERE label > 0),
member_arcs AS (FROM arcs WHERE id IN (SELECT id FROM members) AND other IN (SELECT id FROM members)),
triangles AS ({triangles_sql("edges")}),
corners AS (
    SELECT a AS id, b AS u, c AS w FROM triangles
    UNION ALL SELECT b, a, c FROM triangles
    UNION ALL SELECT c, a, b FROM triangles
),
knit AS (SELECT id, degree, label, count(u) AS n_triangles FROM vertices LEFT JOIN corners USING (id) GROUP BY ALL)"""

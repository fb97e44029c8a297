"""DuckDB SQL equivalents of :mod:`pagetide.plans.storage`."""

from pagetide.plans.defaults import BUFFER_RESTARTED_AT, BUFFER_SAVED_AT
from pagetide.plans.shared_sql import (
    EVENT_COLUMNS,
    EVENTS,
    IN_RANGE,
    REQUESTS,
    STORED_DATES,
    entries,
    parse_time_sql,
    snapshot_rows,
)


def _upsert_set_sql(table: str, key_cols: str) -> str:
    return f"""
SELECT {key_cols}, bool_and(is_new) AS is_new
FROM (SELECT {key_cols}, true AS is_new FROM {EVENTS} UNION ALL SELECT {key_cols}, false FROM {table})
GROUP BY ALL"""


UPSERT_DOMAIN_PAGES = _upsert_set_sql("stored_domain_pages", "domain, uri")
UPSERT_USER_PAGES = _upsert_set_sql("stored_user_pages", "user_id, uri")
UPSERT_PAGE_URIS = _upsert_set_sql("stored_page_uris", "page_id, uri")

UPSERT_USER_DATES = f"""
SELECT user_id, event_time, uri, coalesce(e.user_name, s.user_name) AS user_name,
    CASE WHEN s.uri IS NULL THEN 'inserted'
        WHEN e.uri IS NOT NULL AND e.user_name IS DISTINCT FROM s.user_name THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM {STORED_DATES} s FULL JOIN {entries(EVENTS)} e USING (user_id, event_time, uri)"""

STORED_PAGE_TITLES = """
SELECT domain, uri,
    CASE WHEN contains(uri, '/wiki/') AND regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
        THEN try(url_decode(encoded)) END AS page_title
FROM (SELECT *, uri[strpos(uri, '/wiki/') + 6:] AS encoded FROM stored_domain_pages)"""

EVENT_RANGE_SCAN = f"SELECT seq, {EVENT_COLUMNS} FROM {EVENTS} WHERE {IN_RANGE}"

COMPACT_EVENT_TABLE = f"""
SELECT event_hour, count(*) AS amount, count(DISTINCT uri) AS pages, min(seq) AS first_seq,
    max(seq) AS last_seq
FROM {EVENTS} GROUP BY ALL"""

CSV_SCAN = rf"""
WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM buffer_files
), fields AS (
    SELECT file_id, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS f
    FROM records
), typed AS (
    SELECT file_id, {parse_time_sql("f[1]")} AS event_time, f[2] AS domain, f[3] AS page_title,
        f[4] AS user_name, try_cast(f[5] AS BIGINT) AS user_id, f[6] = 'True' AS is_bot,
        {parse_time_sql("f[7]")} AS event_hour
    FROM fields
    WHERE len(f) = 7 AND NOT list_contains(f, '') AND f[6] IN ('True', 'False')
        AND regexp_full_match(f[5], '-?[0-9]+')
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL"""

BUFFER_RESTORE = f"""
SELECT * FROM (
    SELECT 'saved' AS origin, * EXCLUDE (file_id) FROM ({CSV_SCAN})
    UNION ALL
    SELECT 'new', event_time, domain, page_title, user_name, user_id, is_bot, event_hour
    FROM {EVENTS} WHERE arrived_at < TIMESTAMP '{BUFFER_RESTARTED_AT}'
) WHERE event_hour > TIMESTAMP '{BUFFER_RESTARTED_AT}' - INTERVAL 8 HOUR"""

_SAVED_AT = f"TIMESTAMP '{BUFFER_SAVED_AT}'"

_SAVED_BUFFER = f"""(
    SELECT *, {_SAVED_AT} AS as_of,
        row_number() OVER (ORDER BY event_time, page_title, user_id) AS seq
    FROM ({CSV_SCAN}) WHERE event_hour > {_SAVED_AT} - INTERVAL 8 HOUR
)"""

BUFFER_REPORTS = f"""
SELECT rid, response
FROM {snapshot_rows(f"(SELECT {_SAVED_AT} AS as_of)", _SAVED_BUFFER, _SAVED_BUFFER)}"""

KEYED_LOOKUP_STORE = f"""
WITH pairs AS (
    SELECT 2 AS query_number, user_id::VARCHAR AS lookup_key, uri FROM stored_user_pages
    UNION SELECT 3, domain, uri FROM stored_domain_pages
    UNION SELECT 4, page_id::VARCHAR, uri FROM stored_page_uris
    UNION SELECT 2, user_id::VARCHAR, uri FROM {EVENTS}
    UNION SELECT 3, domain, uri FROM page_creates
    UNION SELECT 4, page_id::VARCHAR, uri FROM page_creates
), asked AS (
    SELECT DISTINCT query_number, CASE query_number
        WHEN 2 THEN user_id::VARCHAR WHEN 3 THEN domain WHEN 4 THEN page_id::VARCHAR
    END AS lookup_key
    FROM {REQUESTS} WHERE lookup_key IS NOT NULL
)
SELECT DISTINCT query_number, lookup_key,
    if(query_number = 3, 0, count(pairs.uri) OVER (own ORDER BY pairs.uri)) AS place,
    if(query_number = 3, NULL, pairs.uri) AS uri, count(pairs.uri) OVER own AS page_count
FROM asked LEFT JOIN pairs USING (query_number, lookup_key)
WINDOW own AS (PARTITION BY query_number, lookup_key)"""

LOOKUP_REPAIR = f"""
WITH present AS (
    SELECT 'domain_pages' AS table_name, uri FROM stored_domain_pages
    UNION SELECT 'user_pages', uri FROM stored_user_pages
    UNION SELECT 'page_uris', uri FROM stored_page_uris
    UNION SELECT 'user_dates', uri FROM stored_user_dates
), gaps AS (
    SELECT unnest(['domain_pages', 'user_pages', 'page_uris', 'user_dates']) AS table_name, uri
    FROM present EXCEPT FROM present
), known AS (
    SELECT 'user_dates' AS table_name, user_id::VARCHAR AS lookup_key, uri, event_time, user_name
    FROM {entries(EVENTS)}
    UNION SELECT 'domain_pages', domain, uri, NULL, NULL FROM page_creates
    UNION SELECT 'page_uris', page_id::VARCHAR, uri, NULL, NULL FROM page_creates
    UNION SELECT 'user_pages', user_id::VARCHAR, uri, NULL, NULL FROM {EVENTS}
    UNION SELECT 'user_pages', user_id::VARCHAR, uri, NULL, NULL FROM stored_user_dates
    UNION SELECT 'domain_pages', split_part(uri, '/', 3), uri, NULL, NULL FROM gaps
        WHERE uri LIKE 'https://%/%' AND split_part(uri, '/', 3) != ''
)
SELECT table_name, lookup_key, uri, event_time, user_name, lookup_key IS NOT NULL AS repaired
FROM gaps LEFT JOIN known USING (table_name, uri)"""

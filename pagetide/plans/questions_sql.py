"""DuckDB reference queries for :mod:`pagetide.plans.questions`."""

from pagetide.plans.defaults import DOMAINS, PAGE_ID, USER_IDS
from pagetide.plans.shared_sql import (
    EVENTS,
    IN_RANGE,
    REQUESTS,
    STORED_DATES,
    entries,
    pages_per_user,
)

DISTINCT_DOMAINS = "SELECT DISTINCT domain FROM page_creates"

PAGES_BY_USER = f"""
SELECT user_id, uri, row_number() OVER (PARTITION BY user_id ORDER BY uri) AS place
FROM (SELECT DISTINCT user_id, uri FROM {EVENTS} WHERE user_id IN {USER_IDS})"""

DOMAIN_PAGE_COUNT = f"""
SELECT domain, count(DISTINCT uri) AS page_count
FROM unnest({list(DOMAINS)}) asked(domain) LEFT JOIN page_creates USING (domain) GROUP BY ALL"""

PAGE_BY_ID = f"""
SELECT uri, row_number() OVER (ORDER BY uri) AS place
FROM (SELECT DISTINCT uri FROM page_creates WHERE page_id = {PAGE_ID})"""

USER_ACTIVITY = pages_per_user(f"(FROM {EVENTS} WHERE {IN_RANGE})")

EXPORT_JSON = pages_per_user(EVENTS)

ANSWER_REQUESTS = f"""
SELECT request_id,
    CASE WHEN coalesce(query_number, 0) NOT BETWEEN 1 AND 6 THEN 'unknown_query'
        WHEN query_number = 2 AND user_id IS NULL OR query_number = 3 AND domain IS NULL
            OR query_number = 4 AND page_id IS NULL
            OR query_number = 5 AND (start_time IS NULL OR end_time IS NULL) THEN 'bad_parameter'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN CASE query_number
        WHEN 1 THEN (SELECT count(DISTINCT domain) FROM stored_domain_pages)
        WHEN 2 THEN (SELECT count(*) FROM stored_user_pages s WHERE s.user_id = r.user_id)
        WHEN 3 THEN (SELECT count(*) FROM stored_domain_pages s WHERE s.domain = r.domain)
        WHEN 4 THEN (SELECT count(*) FROM stored_page_uris s WHERE s.page_id = r.page_id)
        WHEN 5 THEN (
            SELECT count(DISTINCT s.user_id) FROM {STORED_DATES} s
            WHERE s.event_time BETWEEN r.start_time AND r.end_time
        )
        WHEN 6 THEN (SELECT count(DISTINCT rid) FROM report_snapshots)
    END END AS answer_size
FROM {REQUESTS} r"""

REQUESTED_USER_PAGES = f"""
SELECT DISTINCT user_id, uri, request_count
FROM {EVENTS} JOIN (
    SELECT user_id, count(*) AS request_count FROM {REQUESTS} WHERE query_number = 2 GROUP BY ALL
) USING (user_id)"""

REQUESTED_USER_ACTIVITY = f"""
SELECT start_time, end_time, user_id, first(user_name ORDER BY event_time, uri) AS user_name,
    count(*) AS page_count
FROM (SELECT DISTINCT start_time, end_time FROM {REQUESTS} WHERE query_number = 5)
JOIN {entries(EVENTS)} ON event_time BETWEEN start_time AND end_time GROUP BY ALL"""

DOMAIN_COUNT_AT_REQUEST = f"""
SELECT request_id, r.domain, received_at, count(DISTINCT uri) AS page_count
FROM {REQUESTS} r LEFT JOIN {EVENTS} e ON e.domain = r.domain AND arrived_at <= received_at
WHERE query_number = 3 AND r.domain IS NOT NULL GROUP BY ALL"""

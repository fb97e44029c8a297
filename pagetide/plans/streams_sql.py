"""DuckDB SQL that reproduces the final results of :mod:`pagetide.plans.streams`."""

from pagetide.plans.shared_sql import (
    EVENTS,
    FEED_EVENTS,
    SQL_TIME_FORMAT,
    REQUESTS,
    SNAPSHOTS,
    STORED_DATES,
    TOPIC_EVENTS,
    live_snapshot_rows,
    sliding_windows_sql,
    top_creators_sql,
)

_MAX_ARRIVAL_TIME = f"(SELECT max(arrived_at) FROM {EVENTS})"
_REPORTED_EVENTS = f"(FROM {sliding_windows_sql(EVENTS)} WHERE arrived_at < as_of AND as_of <= {_MAX_ARRIVAL_TIME})"
_HOURLY_SERIES_COLUMNS = "event_hour AS time_start, event_hour + INTERVAL 1 HOUR AS time_end, domain, count(*) AS amount"

STREAM_HOURLY_COUNTS = f"""
SELECT {_HOURLY_SERIES_COLUMNS} FROM {_REPORTED_EVENTS} WHERE as_of = event_hour + INTERVAL 2 HOUR GROUP BY ALL"""

STREAM_DAILY_REPLAY = f"""
WITH clocks AS (
    SELECT arrived_at::DATE AS load_day, max(max(event_time)) OVER (
        ORDER BY arrived_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock_before
    FROM {EVENTS} GROUP BY arrived_at::DATE
)
SELECT {_HOURLY_SERIES_COLUMNS} FROM {EVENTS} JOIN clocks ON load_day = arrived_at::DATE
WHERE coalesce(clock_before < event_hour + INTERVAL 2 HOUR, true)
    AND event_hour + INTERVAL 2 HOUR <= (SELECT max(event_time) FROM {EVENTS})
GROUP BY ALL"""

STREAM_BOT_COUNTS = f"""
SELECT as_of, domain, count(*) AS created_by_bots FROM {_REPORTED_EVENTS} WHERE is_bot GROUP BY ALL"""

STREAM_TOP_CREATORS = f"SELECT * FROM {top_creators_sql(_REPORTED_EVENTS, 'as_of')}"

STREAM_REPORT_REFRESH = f"SELECT * FROM {live_snapshot_rows(EVENTS)}"

STREAM_LATE_EVENTS = f"""
SELECT seq, event_hour, domain, uri, arrived_at, count(*)::INT AS windows_missed
FROM {sliding_windows_sql(EVENTS)} WHERE as_of <= arrived_at GROUP BY ALL"""

STREAM_STATE_EXPIRY = f"""
SELECT seq, event_time, domain, page_title, user_name, user_id, is_bot, event_hour
FROM {EVENTS} WHERE event_hour > date_trunc('hour', {_MAX_ARRIVAL_TIME}) - INTERVAL 8 HOUR"""

STREAM_DEDUP = f"""
SELECT user_id, event_time, uri, arg_max(user_name, seq) AS user_name, max(seq) AS last_seq,
    count(*) AS deliveries
FROM {EVENTS} GROUP BY ALL"""

STREAM_DOMAIN_PAGE_COUNTS = f"""
SELECT domain, count(DISTINCT uri) AS page_count, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM {EVENTS} GROUP BY ALL"""

STREAM_CREATOR_SESSIONS = f"""
WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS gap
    FROM {EVENTS}
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_name ORDER BY event_time) AS sitting
    FROM pauses
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS amount, count(*) FILTER (is_bot) AS bot_amount
FROM numbered GROUP BY user_name, sitting"""

STREAM_PAGE_REQUESTS = f"""
SELECT request_id, page_id, CASE WHEN page_id IS NOT NULL THEN coalesce(found, []) END AS uris
FROM {REQUESTS} LEFT JOIN (
    SELECT page_id, list(uri ORDER BY uri) AS found FROM stored_page_uris GROUP BY ALL
) USING (page_id)
WHERE query_number = 4"""

STREAM_FEED_TOPIC_MATCH = f"""
WITH sent AS {TOPIC_EVENTS}
SELECT line_id, f.uri, f.event_time, count(msg_offset) AS matches
FROM {FEED_EVENTS} f LEFT JOIN sent t ON t.uri = f.uri AND t.event_time = f.event_time
    AND msg_time BETWEEN received_at - INTERVAL 60 SECOND AND received_at + INTERVAL 60 SECOND
WHERE received_at < (SELECT max(msg_time) FROM sent) - INTERVAL 60 SECOND GROUP BY ALL"""

STREAM_ANSWER_REQUESTS = f"""
WITH requests AS (
    SELECT *, CASE query_number
        WHEN 1 THEN '' WHEN 2 THEN user_id::VARCHAR WHEN 3 THEN domain WHEN 4 THEN page_id::VARCHAR
        WHEN 5 THEN strftime(start_time, {SQL_TIME_FORMAT}) || '/' || strftime(end_time, {SQL_TIME_FORMAT})
        WHEN 6 THEN '' END AS argument
    FROM {REQUESTS}
), addresses AS (
    SELECT 2 AS query_number, user_id::VARCHAR AS argument, uri AS item FROM stored_user_pages
    UNION SELECT 4, page_id::VARCHAR, uri FROM stored_page_uris
), items AS (
    SELECT DISTINCT 1 AS query_number, '' AS argument, domain AS item FROM stored_domain_pages
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY query_number, argument ORDER BY item) AS place
    FROM addresses
    UNION ALL BY NAME
    SELECT 3 AS query_number, domain AS argument, domain AS item, count(DISTINCT uri) AS page_count
    FROM (SELECT DISTINCT domain FROM requests) LEFT JOIN stored_domain_pages USING (domain)
    GROUP BY domain
    UNION ALL BY NAME
    SELECT 5 AS query_number, argument, user_id::VARCHAR AS item, count(*) AS page_count,
        first(user_name ORDER BY event_time, uri) AS user_name
    FROM (SELECT DISTINCT argument, start_time, end_time FROM requests WHERE query_number = 5)
    JOIN (SELECT DISTINCT * FROM {STORED_DATES}) ON event_time BETWEEN start_time AND end_time
    GROUP BY argument, user_id
    UNION ALL BY NAME
    SELECT 6 AS query_number, '' AS argument, rid::VARCHAR AS item,
        first(response ORDER BY as_of DESC) AS response
    FROM {SNAPSHOTS} GROUP BY rid
)
SELECT query_number, argument, request_count, item, place, page_count, user_name, response
FROM (SELECT query_number, argument, count(*) AS request_count FROM requests GROUP BY ALL)
JOIN items USING (query_number, argument)"""

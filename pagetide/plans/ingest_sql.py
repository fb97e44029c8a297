"""DuckDB reference queries for :mod:`pagetide.plans.ingest`."""

from pagetide.plans.shared_sql import (
    DATA_LINES,
    DECODED_LINES,
    DECODED_RECORDS,
    EVENT_COLUMNS,
    EVENTS,
    FEED_EVENTS,
    STORED_DATES,
    TOPIC_EVENTS,
    entries,
    live_snapshot_rows,
    pages_per_user,
    well_formed,
)

FEED_TO_TOPIC = f"""
SELECT line_id, 'wiki' AS topic, payload AS message
FROM {DATA_LINES} WHERE {well_formed("payload")}"""

TOPIC_PUBLISH = f"""
SELECT seq, json_object(
    'meta', {{domain: domain, dt: strftime(event_time, '%Y-%m-%dT%H:%M:%SZ'), uri: uri}},
    'page_id', page_id,
    'page_title', page_title,
    'performer', CASE WHEN user_id = 0 THEN to_json({{user_text: user_name, user_is_bot: is_bot}})
        ELSE to_json({{user_text: user_name, user_id: user_id, user_is_bot: is_bot}}) END
)::VARCHAR AS message
FROM {EVENTS}"""

STREAM_INGEST = f"SELECT msg_partition, msg_offset, {EVENT_COLUMNS} FROM {TOPIC_EVENTS}"

TOPIC_REJECTS = f"""
SELECT msg_partition, msg_offset, status AS reason FROM {DECODED_RECORDS} WHERE status <> 'ok'"""

FANOUT_WRITE = f"""
WITH arrivals AS {TOPIC_EVENTS}
SELECT 'user_dates' AS table_name, user_id::VARCHAR AS lookup_key, uri, event_time,
    coalesce(e.user_name, s.user_name) AS user_name
FROM {STORED_DATES} s FULL JOIN {entries("arrivals")} e USING (user_id, event_time, uri)
UNION ALL
SELECT 'domain_pages', domain, uri, NULL, NULL
FROM (SELECT domain, uri FROM arrivals UNION FROM stored_domain_pages)
UNION ALL
SELECT 'user_pages', user_id::VARCHAR, uri, NULL, NULL
FROM (SELECT user_id, uri FROM arrivals UNION FROM stored_user_pages)
UNION ALL
SELECT 'page_uris', page_id::VARCHAR, uri, NULL, NULL
FROM (SELECT page_id, uri FROM arrivals UNION FROM stored_page_uris)"""

CONSUMER_RUN = f"""
WITH consumed AS {TOPIC_EVENTS}, clock AS (
    SELECT date_trunc('hour', max(arrived_at)) FROM consumed
)
SELECT table_name AS item, count(uri) AS row_count, NULL::VARCHAR AS response
FROM unnest(['domain_pages', 'user_pages', 'page_uris', 'user_dates']) t(table_name)
LEFT JOIN ({FANOUT_WRITE}) USING (table_name) GROUP BY table_name
UNION ALL
SELECT 'rejects', count(*), NULL FROM ({TOPIC_REJECTS})
UNION ALL
SELECT 'buffer', count(*), NULL FROM consumed WHERE event_hour > (FROM clock) - INTERVAL 8 HOUR
UNION ALL
SELECT 'report_' || rid, 1, response
FROM {live_snapshot_rows("consumed")} WHERE as_of = (FROM clock)"""

FEED_BACKFILL = f"""
SELECT line_id, status, {EVENT_COLUMNS} FROM {FEED_EVENTS}
UNION ALL BY NAME
SELECT line_id, status FROM {DECODED_LINES} WHERE status <> 'ok'"""

TOPIC_REPLAY_MERGE = f"""
SELECT {EVENT_COLUMNS}, msg_partition, msg_offset
FROM {TOPIC_EVENTS} ANTI JOIN {EVENTS} USING (user_id, event_time, uri)
QUALIFY seq = max(seq) OVER (PARTITION BY user_id, event_time, uri)"""

FEED_TO_ANSWERS = pages_per_user(FEED_EVENTS)

"""DuckDB SQL equivalents of :mod:`pagetide.plans.steps`, excluding the nested reports."""

from pagetide.plans.defaults import DOMAINS
from pagetide.plans.ingest_sql import STREAM_INGEST, TOPIC_PUBLISH
from pagetide.plans.shared_sql import (
    DATA_LINES,
    DECODED_LINES,
    EVENT_COLUMNS,
    EVENTS,
    AS_OF_HOUR,
    IN_RANGE,
    SQL_TIME_FORMAT,
    MESSAGES,
    TOPIC_EVENTS,
    well_formed,
)

_SELECT_EVENTS = f"SELECT seq, {EVENT_COLUMNS} FROM {EVENTS}"

_WELL_TYPED_LINES = f"""(
    FROM {DECODED_LINES}
    WHERE status <> 'malformed_json' AND user_id IS NOT NULL
        AND (page_id IS NULL) = ((doc ->> '$.page_id') IS NULL)
        AND (is_bot IS NULL) = ((doc ->> '$.performer.user_is_bot') IS NULL)
        AND coalesce(json_type(doc, '$.meta'), 'NULL') IN ('OBJECT', 'NULL')
        AND coalesce(json_type(doc, '$.performer'), 'NULL') IN ('OBJECT', 'NULL')
)"""

FILTER_DATA_LINES = f"SELECT * EXCLUDE (payload) FROM {DATA_LINES}"

STRIP_DATA_PREFIX = f"SELECT line_id, payload FROM {DATA_LINES}"

SSE_DECODE = f"""
SELECT line_id, received_at, payload FROM {DATA_LINES} WHERE {well_formed("payload")}"""

PARSE_JSON = f"""
SELECT line_id, domain, dt, uri, page_id, page_title, user_name AS user_text,
    try_cast(doc ->> '$.performer.user_id' AS BIGINT) AS user_id, is_bot AS user_is_bot
FROM {_WELL_TYPED_LINES}"""

PARSE_EVENT_TIME = f"SELECT line_id, dt, event_time FROM {_WELL_TYPED_LINES}"

TOPIC_SUBSCRIBE = f"SELECT * EXCLUDE (payload), payload AS message FROM {MESSAGES}"

NORMALIZE_EVENTS = STREAM_INGEST

ENCODE_JSON = TOPIC_PUBLISH

APPEND_EVENTS = f"""
SELECT {EVENT_COLUMNS} FROM {EVENTS} UNION ALL SELECT {EVENT_COLUMNS} FROM {TOPIC_EVENTS}"""

DEFAULT_USER_ID = f"SELECT seq, user_name, user_id FROM {EVENTS}"

BOT_FLAG = (
    "SELECT seq, is_bot, if(is_bot, 'True', 'False') AS flag_text FROM page_creates"
)

FLOOR_TO_HOUR = f"SELECT seq, event_time, event_hour FROM {EVENTS}"

FORMAT_TIME = f"""
SELECT seq, strftime(event_time, {SQL_TIME_FORMAT}) AS event_time, strftime(event_hour, {SQL_TIME_FORMAT}) AS event_hour
FROM {EVENTS}"""

PROJECT_RENAME = f"""
SELECT event_time AS "time", domain, page_title, user_name, user_id, is_bot,
    event_hour AS "interval"
FROM {EVENTS}"""

TABLE_SCAN = "SELECT * FROM stored_user_pages"

FILTER_BY_KEY = f"{_SELECT_EVENTS} WHERE domain IN {DOMAINS}"

FILTER_TIME_RANGE = f"{_SELECT_EVENTS} WHERE {IN_RANGE}"

FILTER_HOUR = f"{_SELECT_EVENTS} WHERE event_hour = {AS_OF_HOUR} - INTERVAL 2 HOUR"

FILTER_BOTS = f"{_SELECT_EVENTS} WHERE is_bot"

RETAIN_RECENT = f"{_SELECT_EVENTS} WHERE event_hour > {AS_OF_HOUR} - INTERVAL 8 HOUR"

COUNT_BY_KEY = "SELECT user_name, count(*) AS amount FROM page_creates GROUP BY ALL"

FIRST_IN_GROUP = (
    f"SELECT user_name, arg_min(user_id, seq) AS user_id FROM {EVENTS} GROUP BY ALL"
)

TOP_K_NAMES = f"{COUNT_BY_KEY} ORDER BY amount DESC, user_name LIMIT 20"

ORDERED_TITLES = f"""
SELECT user_name, page, list(page_title ORDER BY seq) AS titles
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_name ORDER BY seq) + 999) // 1000 AS page
    FROM {EVENTS}
) GROUP BY ALL"""

SORTED_URIS = f"""
SELECT user_id, uri, row_number() OVER (PARTITION BY user_id ORDER BY uri) AS place
FROM (SELECT DISTINCT user_id, uri FROM {EVENTS})"""

REPORT_BOUNDS = f"""
SELECT DISTINCT date_trunc('hour', arrived_at) AS as_of, as_of - INTERVAL 7 HOUR AS time_start,
    as_of - INTERVAL 1 HOUR AS time_end
FROM {EVENTS}"""

DOMAIN_COUNT_MAPS = f"""
SELECT event_hour, list(map([domain], [amount]) ORDER BY domain) AS statistics
FROM (SELECT event_hour, domain, count(*) AS amount FROM {EVENTS} GROUP BY ALL) GROUP BY ALL"""

"""DuckDB subqueries shared by the ``*_sql`` modules."""

from pagetide.plans.defaults import AS_OF, RANGE_END, RANGE_START

AS_OF_HOUR = f"TIMESTAMP '{AS_OF}'"
SQL_TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"
IN_RANGE = f"event_time BETWEEN TIMESTAMP '{RANGE_START}' AND TIMESTAMP '{RANGE_END}'"
IN_WINDOW = f"event_hour BETWEEN {AS_OF_HOUR} - INTERVAL 7 HOUR AND {AS_OF_HOUR} - INTERVAL 2 HOUR"
EVENT_COLUMNS = "event_time, event_hour, domain, page_id, page_title, uri, user_name, user_id, is_bot"


def utc(column: str) -> str:
    """Return SQL converting a column to a naive UTC timestamp, in any session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def parse_time_sql(expr: str) -> str:
    """Return SQL that strictly parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, null if invalid."""
    parsed = f"try_strptime({expr}, {SQL_TIME_FORMAT})"
    return f"CASE WHEN strftime({parsed}, {SQL_TIME_FORMAT}) = {expr} THEN {parsed} END"


def parse_requested_id_sql(expr: str) -> str:
    """Return SQL that parses a request's id parameter as BIGINT, null if malformed."""
    is_valid_id = f"regexp_full_match({expr}, ' *-?[0-9]{{1,18}} *')"
    return f"CASE WHEN {is_valid_id} THEN try_cast(trim({expr}) AS BIGINT) END"


def well_formed(expr: str) -> str:
    """Return a SQL predicate for strictly valid JSON.

    DuckDB accepts trailing commas and non-finite numbers, so these are rejected explicitly.
    """
    outside_strings = rf"""regexp_replace({expr}, '"(\\.|[^"\\])*"', '""', 'g')"""
    has_lenient_syntax = rf"regexp_matches({outside_strings}, ',\s*[}}\]]|(?i)nan|inf')"
    return f"coalesce(json_valid({expr}) AND NOT {has_lenient_syntax}, false)"


def decoded(messages: str) -> str:
    """Return a subquery that parses each ``payload`` into event columns and a validation status."""
    return rf"""(
    WITH parsed AS (
        SELECT *, CASE WHEN {well_formed("payload")} THEN payload END::JSON AS doc FROM {messages}
    ), fields AS (
        SELECT *, doc ->> '$.meta.domain' AS domain, doc ->> '$.meta.uri' AS uri,
            doc ->> '$.meta.dt' AS dt, doc ->> '$.page_title' AS page_title,
            doc ->> '$.performer.user_text' AS user_name,
            CASE WHEN json_type(doc, '$.page_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.page_id' AS BIGINT) END AS page_id,
            CASE WHEN json_type(doc, '$.performer.user_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.performer.user_id' AS BIGINT)
                WHEN (doc ->> '$.performer.user_id') IS NULL THEN 0 END AS user_id,
            CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
                THEN (doc ->> '$.performer.user_is_bot') = 'true' END AS is_bot
        FROM parsed
    ), timed AS (
        SELECT *, CASE WHEN regexp_full_match(dt, '.{{10}}T.{{8}}(\.[0-9]+)?Z')
            THEN {parse_time_sql("replace(dt[:19], 'T', ' ')")} END AS event_time
        FROM fields
    )
    SELECT *, date_trunc('hour', event_time) AS event_hour,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
            WHEN domain IS NULL OR uri IS NULL OR dt IS NULL OR page_title IS NULL
                OR user_name IS NULL OR page_id IS NULL OR user_id IS NULL OR is_bot IS NULL
                THEN 'missing_field'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            ELSE 'ok' END AS status
    FROM timed
)"""


def entries(events: str) -> str:
    """Return a subquery that deduplicates events, keeping the latest delivery's user name."""
    return f"""(
    SELECT user_id, event_time, uri, arg_max(user_name, seq) AS user_name FROM {events} GROUP BY ALL
)"""


def pages_per_user(events: str) -> str:
    """Return a query for the earliest user name and distinct event count per user id."""
    return f"""
SELECT user_id, first(user_name ORDER BY event_time, uri) AS user_name, count(*) AS page_count
FROM {entries(events)} GROUP BY user_id"""


def sliding_windows_sql(events: str) -> str:
    """Return a subquery assigning each event to its six sliding windows, keyed by ``as_of``."""
    return f"(SELECT e.*, event_hour + to_hours(n) AS as_of FROM {events} e, range(2, 8) r(n))"


def top_creators_sql(events: str, partition_by: str) -> str:
    """Return a subquery for the top 20 user names by event count per ``partition_by`` group."""
    return f"""(
    SELECT {partition_by},
        row_number() OVER (PARTITION BY {partition_by} ORDER BY count(*) DESC, user_name)::INT AS place,
        user_name, arg_min(user_id, seq) AS user_id, count(*) AS amount,
        list(page_title ORDER BY seq) AS titles
    FROM {events} GROUP BY {partition_by}, user_name QUALIFY place <= 20
)"""


def snapshot_rows(refreshes: str, hourly_events: str, windowed_events: str) -> str:
    """Return a subquery that builds the three JSON reports for each refresh.

    Report 1 aggregates ``hourly_events``; reports 2 and 3 aggregate ``windowed_events``.
    """
    window_bounds = f"""'time_start', strftime(as_of - INTERVAL 7 HOUR, {SQL_TIME_FORMAT}),
        'time_end', strftime(as_of - INTERVAL 1 HOUR, {SQL_TIME_FORMAT})"""
    return f"""(
    WITH refreshes AS {refreshes}, slots AS (
        SELECT as_of, as_of - to_hours(n) AS event_hour FROM refreshes, range(2, 8) r(n)
    ), hourly AS (
        SELECT event_hour, list(json_object(domain, n) ORDER BY domain) AS items
        FROM (SELECT event_hour, domain, count(*) AS n FROM {hourly_events} GROUP BY ALL) GROUP BY ALL
    ), bots AS (
        SELECT as_of, list({{domain: domain, created_by_bots: n}} ORDER BY domain) AS items
        FROM (SELECT as_of, domain, count(*) AS n FROM {windowed_events} WHERE is_bot GROUP BY ALL)
        GROUP BY ALL
    ), creators AS (
        SELECT as_of, list(
            {{user_name: user_name, user_id: user_id, amount: amount, titles: titles}}
            ORDER BY place
        ) AS items
        FROM {top_creators_sql(windowed_events, "as_of")} GROUP BY ALL
    )
    SELECT as_of, 1 AS rid, to_json(list(json_object(
        'time_start', strftime(event_hour, {SQL_TIME_FORMAT}),
        'time_end', strftime(event_hour + INTERVAL 1 HOUR, {SQL_TIME_FORMAT}),
        'statistics', coalesce(items, [])
    ) ORDER BY event_hour))::VARCHAR AS response
    FROM slots LEFT JOIN hourly USING (event_hour) GROUP BY as_of
    UNION ALL
    SELECT as_of, 2, json_object({window_bounds}, 'statistics', coalesce(items, []))::VARCHAR
    FROM refreshes LEFT JOIN bots USING (as_of)
    UNION ALL
    SELECT as_of, 3, json_object({window_bounds}, 'statistics', coalesce(items, []))::VARCHAR
    FROM refreshes LEFT JOIN creators USING (as_of)
)"""


def live_snapshot_rows(events: str) -> str:
    """Return a subquery that builds the reports for each arrival hour, excluding late events."""
    return snapshot_rows(
        f"(SELECT DISTINCT date_trunc('hour', arrived_at) AS as_of FROM {events})",
        f"(FROM {events} WHERE arrived_at < event_hour + INTERVAL 2 HOUR)",
        f"(FROM {sliding_windows_sql(events)} WHERE arrived_at < as_of)",
    )


EVENTS = f"""(
    SELECT * REPLACE ({utc("arrived_at")} AS arrived_at, {utc("event_time")} AS event_time,
        coalesce(user_id, 0) AS user_id), date_trunc('hour', {utc("event_time")}) AS event_hour
    FROM page_creates
)"""

SNAPSHOTS = f"(SELECT {utc('as_of')} AS as_of, rid, response FROM report_snapshots)"

STORED_DATES = f"""(
    SELECT DISTINCT * REPLACE ({utc("event_time")} AS event_time) FROM stored_user_dates
)"""

REQUESTS = f"""(
    SELECT request_id, {utc("received_at")} AS received_at, query_number, params.domain AS domain,
        {parse_requested_id_sql("params.user_id")} AS user_id, {parse_requested_id_sql("params.page_id")} AS page_id,
        {parse_time_sql("params.start_time")} AS start_time,
        {parse_time_sql("params.end_time")} AS end_time
    FROM api_requests
)"""

DATA_LINES = f"""(
    SELECT * REPLACE ({utc("received_at")} AS received_at), ltrim(line_text[6:], ' ') AS payload
    FROM feed_lines WHERE starts_with(line_text, 'data:')
)"""

MESSAGES = f"""(
    SELECT msg_partition, msg_offset, {utc("msg_time")} AS msg_time,
        try(decode(msg_value)) AS payload
    FROM topic_records
)"""

DECODED_LINES = decoded(DATA_LINES)
DECODED_RECORDS = decoded(f"(SELECT DISTINCT * FROM {MESSAGES})")

FEED_EVENTS = f"(SELECT *, line_id AS seq FROM {DECODED_LINES} WHERE status = 'ok')"

TOPIC_EVENTS = f"""(
    SELECT *, msg_time AS arrived_at,
        row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS seq
    FROM {DECODED_RECORDS} WHERE status = 'ok'
)"""

"""DuckDB reference queries for :mod:`pagetide.plans.reports`."""

from pagetide.plans.shared_sql import (
    EVENTS,
    AS_OF_HOUR,
    IN_WINDOW,
    SQL_TIME_FORMAT,
    SNAPSHOTS,
    parse_time_sql,
    sliding_windows_sql,
    snapshot_rows,
    top_creators_sql,
    well_formed,
)

_WINDOW_EVENTS = f"(SELECT *, {AS_OF_HOUR} AS as_of FROM {EVENTS} WHERE {IN_WINDOW})"

_EVENTS_IN_BOTH_WINDOWS = f"""(
    SELECT e.*, include_last_hour, strftime({AS_OF_HOUR} - INTERVAL 7 HOUR, {SQL_TIME_FORMAT}) AS time_start,
        strftime(window_end, {SQL_TIME_FORMAT}) AS time_end
    FROM {EVENTS} e,
        (VALUES (false, {AS_OF_HOUR} - INTERVAL 1 HOUR), (true, {AS_OF_HOUR})) v(include_last_hour, window_end)
    WHERE event_time >= {AS_OF_HOUR} - INTERVAL 7 HOUR AND event_time < window_end
)"""

HOURLY_DOMAIN_COUNTS = f"""
SELECT strftime(event_hour, {SQL_TIME_FORMAT}) AS time_start,
    strftime(event_hour + INTERVAL 1 HOUR, {SQL_TIME_FORMAT}) AS time_end, domain, count(*) AS amount
FROM {_WINDOW_EVENTS} GROUP BY ALL"""

LAST_SIX_HOURS = f"""
WITH slots AS (
    SELECT n::INT AS place, strftime({AS_OF_HOUR} - to_hours(8 - n), {SQL_TIME_FORMAT}) AS time_start,
        strftime({AS_OF_HOUR} - to_hours(7 - n), {SQL_TIME_FORMAT}) AS time_end
    FROM range(1, 7) r(n)
), filled AS (
    SELECT time_start, list(map([domain], [amount]) ORDER BY domain) AS items
    FROM ({HOURLY_DOMAIN_COUNTS}) GROUP BY ALL
)
SELECT slots.*, coalesce(items, []) AS statistics FROM slots LEFT JOIN filled USING (time_start)"""

BOT_PAGES_BY_DOMAIN = f"""
SELECT include_last_hour, time_start, time_end, domain, count(*) AS created_by_bots
FROM {_EVENTS_IN_BOTH_WINDOWS} WHERE is_bot GROUP BY ALL"""

TOP_CREATORS = f"""
SELECT * FROM {top_creators_sql(_EVENTS_IN_BOTH_WINDOWS, "include_last_hour, time_start, time_end")}"""

TOP_CREATOR_EVENTS = f"""
SELECT seq, place, user_name, e.user_id, event_time, domain, page_title, uri
FROM {_WINDOW_EVENTS} e JOIN {top_creators_sql(_WINDOW_EVENTS, "as_of")} USING (user_name)"""

TOP_CREATOR_PAGES = f"""
SELECT place, user_name, page, titles[page * 1000 - 999:page * 1000] AS titles
FROM {top_creators_sql(_WINDOW_EVENTS, "as_of")}, generate_series(1, (amount + 999) // 1000) p(page)"""

PUBLISH_REPORTS = f"""
SELECT * FROM {snapshot_rows(f"(SELECT {AS_OF_HOUR} AS as_of)", _WINDOW_EVENTS, _WINDOW_EVENTS)}"""

_ALL_REFRESH_HOURS = f"""(
    SELECT unnest(
        generate_series(date_trunc('hour', min(arrived_at)), max(arrived_at), INTERVAL 1 HOUR)
    ) AS as_of
    FROM {EVENTS}
)"""

FILL_MISSED_REFRESHES = f"""
SELECT * FROM {snapshot_rows(_ALL_REFRESH_HOURS, EVENTS, sliding_windows_sql(EVENTS))}
ANTI JOIN {SNAPSHOTS} USING (as_of, rid)
UNION ALL FROM {SNAPSHOTS}"""

LATEST_REPORTS = f"""
SELECT rid, as_of, response FROM {SNAPSHOTS} QUALIFY as_of = max(as_of) OVER (PARTITION BY rid)"""

SNAPSHOT_HOURLY_SERIES = f"""
WITH responses AS (
    SELECT as_of, CASE WHEN {well_formed("response")} THEN response END -> '$[*]' AS entries
    FROM {SNAPSHOTS} WHERE rid = 1
), entries AS (
    SELECT as_of, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM responses
), checked AS (
    SELECT as_of, place, entry -> '$.statistics[*]' AS items,
        {parse_time_sql("(entry ->> '$.time_start')")} AS time_start,
        time_start IS NOT NULL AND {parse_time_sql("(entry ->> '$.time_end')")} IS NOT NULL
            AND json_type(entry, '$.statistics') = 'ARRAY'
            AND len([
                item FOR item IN items
                IF json_type(item, '$.*') NOT IN (['BIGINT'], ['UBIGINT']) OR item IS NULL
            ]) = 0 AS is_whole
    FROM entries
), usable AS (
    FROM checked QUALIFY bool_and(coalesce(is_whole, false)) OVER (PARTITION BY as_of)
), latest AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY time_start ORDER BY as_of DESC, place DESC) = 1
)
SELECT time_start, json_keys(item)[1] AS domain,
    sum((item ->> '$.*')[1]::BIGINT)::BIGINT AS amount, as_of
FROM (SELECT time_start, as_of, unnest(items) AS item FROM latest) GROUP BY ALL"""

BACKFILL_HOURLY_COUNTS = f"""
SELECT event_hour AS time_start, event_hour + INTERVAL 1 HOUR AS time_end, domain,
    count(*) AS amount
FROM {EVENTS} GROUP BY ALL"""

BACKFILL_BOT_COUNTS = f"""
SELECT as_of, domain, count(*) AS created_by_bots
FROM {sliding_windows_sql(EVENTS)} WHERE is_bot GROUP BY ALL"""

BACKFILL_TOP_CREATORS = (
    f"SELECT * FROM {top_creators_sql(sliding_windows_sql(EVENTS), 'as_of')}"
)

"""DuckDB reference queries for :mod:`pagetide.plans.audits`."""

from pagetide.plans.shared_sql import EVENTS, SNAPSHOTS, utc, well_formed

LOOKUP_CONSISTENCY_AUDIT = """
SELECT uri, count(*) FILTER (t = 1) AS domain_pages, count(*) FILTER (t = 2) AS user_pages,
    count(*) FILTER (t = 3) AS page_uris, count(*) FILTER (t = 4) AS user_dates
FROM (
    SELECT uri, 1 AS t FROM stored_domain_pages UNION ALL SELECT uri, 2 FROM stored_user_pages
    UNION ALL SELECT uri, 3 FROM stored_page_uris UNION ALL SELECT uri, 4 FROM stored_user_dates
) GROUP BY uri HAVING count(DISTINCT t) < 4"""

REPORT_COUNT_DRIFT = f"""
SELECT event_hour, domain, count(*) AS amount,
    count(*) FILTER (arrived_at < event_hour + INTERVAL 2 HOUR) AS frozen_amount,
    amount - frozen_amount AS late_amount,
    count(DISTINCT (user_id, event_time, uri)) AS distinct_events,
    amount - distinct_events AS redelivered
FROM {EVENTS} GROUP BY event_hour, domain"""

TOPIC_PARTITION_AUDIT = """
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS record_count, count(*) - record_count AS repeated_rows,
    count(*) FILTER (step > 1) AS gaps,
    last_offset - first_offset + 1 - record_count AS missing_offsets,
    greatest(max(step) - 1, 0) AS longest_gap
FROM (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
    FROM topic_records
) GROUP BY msg_partition"""

FEED_CONNECTION_AUDIT = f"""
SELECT connection_id, {utc("min(received_at)")} AS opened_at,
    {utc("max(received_at)")} AS closed_at, count(*) AS line_count,
    count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_bad) AS bad_payloads,
    arg_max(is_bad, line_id) AS broke_off
FROM (
    SELECT *, starts_with(line_text, 'data:') AS is_data,
        is_data AND NOT {well_formed("line_text[6:]")} AS is_bad
    FROM feed_lines
) GROUP BY ALL"""

MISSED_REFRESHES = f"""
WITH published AS (
    SELECT rid, date_trunc('hour', as_of) AS slot FROM {SNAPSHOTS}
), missed AS (
    SELECT rid, unnest(
        generate_series(min(slot), (SELECT max(slot) FROM published), INTERVAL 1 HOUR)
    ) AS slot
    FROM published GROUP BY rid
    EXCEPT FROM published
), runs AS (
    SELECT *, slot - to_hours(row_number() OVER (PARTITION BY rid ORDER BY slot)) AS run FROM missed
)
SELECT rid, min(slot) AS first_missed, max(slot) AS last_missed, count(*) AS hours_missed
FROM runs GROUP BY rid, run"""

SHARED_USER_IDS = f"""
SELECT user_id, count(DISTINCT user_name) AS name_count, count(DISTINCT domain) AS domain_count,
    count(DISTINCT uri) AS page_count, first(user_name ORDER BY uses DESC, user_name) AS main_name
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, user_name) AS uses FROM {EVENTS})
GROUP BY user_id HAVING name_count > 1 OR domain_count > 1"""

SHARED_PAGE_IDS = """
SELECT page_id, count(DISTINCT uri) AS uri_count, count(DISTINCT domain) AS domain_count,
    max(site_uris) > 1 AS retitled, last(uri ORDER BY event_time, seq) AS latest_uri
FROM (
    SELECT *, count(DISTINCT uri) OVER (PARTITION BY page_id, domain) AS site_uris FROM page_creates
) GROUP BY page_id HAVING uri_count > 1"""

USER_NAME_HISTORY = f"""
WITH entries AS (
    SELECT domain, user_id, event_time, uri, arg_max(user_name, seq) AS user_name
    FROM {EVENTS} WHERE user_id <> 0 GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY domain, user_id ORDER BY event_time, uri) AS place,
        place - row_number() OVER (
            PARTITION BY domain, user_id, user_name ORDER BY event_time, uri
        ) AS island
    FROM entries
)
SELECT domain, user_id, (row_number() OVER runs)::INT AS name_number, user_name,
    min(event_time) AS valid_from, lead(min(event_time)) OVER runs AS valid_to,
    count(*) AS page_count
FROM islands GROUP BY domain, user_id, user_name, island
WINDOW runs AS (PARTITION BY domain, user_id ORDER BY min(place))"""

RECREATED_PAGES = f"""
SELECT domain, uri, count(DISTINCT (event_time, user_id)) AS creations,
    count(DISTINCT user_id) AS creator_count, min(event_time) AS first_created,
    max(event_time) AS last_created
FROM {EVENTS} GROUP BY ALL HAVING creations > 1"""

CREATOR_IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT user_name, domain, user_id, count(*) AS amount
    FROM page_creates WHERE user_id <> 0 GROUP BY ALL
), reach AS (
    SELECT DISTINCT user_name, user_name AS relative FROM uses
    UNION
    SELECT reach.user_name, b.user_name
    FROM reach JOIN uses a ON a.user_name = relative JOIN uses b USING (domain, user_id)
), members AS (
    SELECT user_name, min(relative) AS group_name FROM reach GROUP BY ALL
), totals AS (
    SELECT group_name, count(DISTINCT user_name) AS name_count,
        count(DISTINCT (domain, user_id)) AS account_count, sum(amount)::BIGINT AS amount
    FROM uses JOIN members USING (user_name) GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_name)"""

PAGE_LINEAGE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT domain, uri, page_id FROM page_creates
), reach AS (
    SELECT DISTINCT domain, uri, uri AS relative FROM links
    UNION
    SELECT reach.domain, reach.uri, b.uri
    FROM reach JOIN links a ON a.domain = reach.domain AND a.uri = relative
    JOIN links b ON b.domain = a.domain AND b.page_id = a.page_id
)
SELECT reach.domain, reach.uri, last(e.uri ORDER BY event_time, seq) AS latest_uri,
    count(DISTINCT e.uri) AS uri_count, count(DISTINCT page_id) AS id_count
FROM reach JOIN page_creates e ON e.domain = reach.domain AND e.uri = relative
GROUP BY ALL HAVING uri_count > 1"""

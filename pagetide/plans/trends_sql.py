"""DuckDB SQL equivalents of :mod:`pagetide.plans.trends`, excluding the iterative domain rank."""

from pagetide.plans.shared_sql import EVENTS, sliding_windows_sql, top_creators_sql

_HUMAN_EVENTS = f"(FROM {EVENTS} WHERE NOT is_bot AND user_id <> 0)"

ACTIVITY_ROLLUP = f"""
SELECT ['day_domain', 'day', 'domain', 'total'][grouping(event_day, domain) + 1] AS grain,
    event_day, domain, count(*) AS amount, count(*) FILTER (is_bot) AS created_by_bots,
    count(*) FILTER (user_id = 0) AS anonymous_amount, count(DISTINCT uri) AS page_count,
    count(DISTINCT user_name) AS creator_count
FROM (SELECT *, event_time::DATE AS event_day FROM {EVENTS})
GROUP BY CUBE (event_day, domain) HAVING amount > 0"""

DOMAIN_PAGE_GROWTH = f"""
WITH fresh AS (
    SELECT domain, uri, min(event_hour) AS event_hour
    FROM {EVENTS} ANTI JOIN stored_domain_pages USING (domain, uri) GROUP BY ALL
), hourly AS (
    SELECT domain, event_hour, count(*) AS new_pages FROM fresh GROUP BY ALL
)
SELECT *, (sum(new_pages) OVER (PARTITION BY domain ORDER BY event_hour))::BIGINT
    + (SELECT count(DISTINCT uri) FROM stored_domain_pages s WHERE s.domain = hourly.domain)
    AS total_pages
FROM hourly"""

TOP_CREATORS_PER_DOMAIN = """
SELECT domain,
    row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, user_name)::INT AS place,
    user_name, count(*) AS amount, count(*) FILTER (is_bot) AS bot_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY domain) AS domain_share
FROM page_creates GROUP BY domain, user_name QUALIFY place <= 20"""

TOP_CREATOR_STREAKS = f"""
SELECT user_name, min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(*) AS streak_hours,
    min(place) AS best_place
FROM (
    SELECT *, as_of - to_hours(row_number() OVER (PARTITION BY user_name ORDER BY as_of)) AS streak
    FROM {top_creators_sql(sliding_windows_sql(EVENTS), "as_of")}
) GROUP BY user_name, streak"""

CREATOR_RETENTION = f"""
WITH cohorts AS (
    SELECT user_name, min(event_time)::DATE AS cohort_day,
        count(*) OVER (PARTITION BY min(event_time)::DATE) AS cohort_size
    FROM {_HUMAN_EVENTS} GROUP BY user_name
)
SELECT cohort_day, (event_time::DATE - cohort_day)::INT AS days_later,
    count(DISTINCT user_name) AS active_creators, cohort_size,
    active_creators / cohort_size AS retention
FROM {_HUMAN_EVENTS} JOIN cohorts USING (user_name) GROUP BY cohort_day, days_later, cohort_size"""

CREATION_BURSTS = f"""
WITH hourly AS (
    SELECT domain, event_hour, sum(n)::BIGINT AS amount,
        first(user_name ORDER BY n DESC, user_name) AS top_name, max(n) AS top_amount
    FROM (SELECT domain, event_hour, user_name, count(*) AS n FROM {EVENTS} GROUP BY ALL)
    GROUP BY ALL
), compared AS (
    SELECT h.*, coalesce(sum(p.amount), 0)::BIGINT AS previous_amount
    FROM hourly h LEFT JOIN hourly p ON p.domain = h.domain
        AND p.event_hour >= h.event_hour - INTERVAL 24 HOUR AND p.event_hour < h.event_hour
    GROUP BY ALL
)
SELECT domain, event_hour, amount, previous_amount, top_name, top_amount
FROM compared WHERE amount >= 5 AND 6 * amount > previous_amount"""

DOMAIN_CREATOR_OVERLAP = f"""
WITH presence AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS creators
    FROM (SELECT DISTINCT domain, user_name FROM {_HUMAN_EVENTS})
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_creators,
    count(*) / (max(a.creators) + max(b.creators) - count(*)) AS jaccard
FROM presence a JOIN presence b ON a.user_name = b.user_name AND a.domain < b.domain
GROUP BY ALL"""

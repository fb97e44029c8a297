"""Test audit, trend and streaming plans against pure-Python references on edge-case data."""

from collections import Counter, defaultdict, namedtuple
from itertools import combinations, groupby, pairwise
from operator import attrgetter
from types import SimpleNamespace

import pytest

from pagetide.plans import steps
from pagetide.plans.catalog import all_plans
from tests.comparing import assert_same_rows
from tests.odd_tables import HOUR, MINUTE
from tests.side_by_side import started

Event = namedtuple(
    "Event", "seq arrived time domain page_id title uri name user is_bot hour"
)

REFERENCE_IMPLEMENTATIONS = {}


def definition(rows_of):
    REFERENCE_IMPLEMENTATIONS[rows_of.__name__] = rows_of
    return rows_of


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def group_by_fields(events, *fields):
    groups = defaultdict(list)
    for event in events:
        groups[attrgetter(*fields)(event)].append(event)
    return groups.items()


def distinct(events, *fields):
    return len(group_by_fields(events, *fields))


def count_bot_events(events):
    return sum(event.is_bot for event in events)


def filter_human_events(events):
    return [event for event in events if event.user and not event.is_bot]


def top_twenty_creators(events):
    """Return (rank, user name, events) for the top 20 user names by event count."""
    ranking = sorted(
        group_by_fields(events, "name"), key=lambda group: (-len(group[1]), group[0])
    )
    return [(rank, *group) for rank, group in enumerate(ranking[:20], 1)]


def group_consecutive_hours(hours):
    """Split sorted hours into runs of consecutive hours (gaps and islands)."""
    runs = groupby(enumerate(hours), lambda entry: entry[1] - entry[0] * HOUR)
    return [[hour for _, hour in run] for _, run in runs]


def get_report_windows(data, live):
    """Return each report hour with the events in its window, ordered by ``seq``."""
    events_by_window = defaultdict(list)
    for event in sorted(data.events):
        for as_of in (event.hour + delay * HOUR for delay in range(2, 8)):
            if not live or event.arrived < as_of <= data.clock:
                events_by_window[as_of].append(event)
    return events_by_window.items()


@definition
def lookup_consistency_audit(data):
    tables = data.stored_domain_pages, data.stored_user_pages, data.stored_page_uris
    uri_counts = [Counter(row[1] for row in table) for table in tables]
    uri_counts.append(Counter(row[2] for row in data.stored_user_dates))
    for uri in set().union(*uri_counts):
        if not all(uri in counts for counts in uri_counts):
            yield uri, *(counts[uri] for counts in uri_counts)


@definition
def report_count_drift(data):
    for (hour, domain), group in group_by_fields(data.events, "hour", "domain"):
        num_on_time = sum(event.arrived < hour + 2 * HOUR for event in group)
        num_distinct = distinct(group, "user", "time", "uri")
        yield hour, domain, len(group), num_on_time, len(
            group
        ) - num_on_time, num_distinct, len(group) - num_distinct


@definition
def topic_partition_audit(data):
    for partition in {row[1] for row in data.topic_records}:
        raw_offsets = [row[0] for row in data.topic_records if row[1] == partition]
        offsets = sorted(set(raw_offsets))
        gaps = [
            current - previous - 1
            for previous, current in pairwise(offsets)
            if current > previous + 1
        ]
        counts = (
            len(offsets),
            len(raw_offsets) - len(offsets),
            len(gaps),
            sum(gaps),
            max(gaps, default=0),
        )
        yield partition, offsets[0], offsets[-1], *counts


@definition
def missed_refreshes(data):
    latest_hour = max(truncate_to_hour(row[0]) for row in data.report_snapshots)
    for report_id in {row[1] for row in data.report_snapshots}:
        published = {
            truncate_to_hour(row[0])
            for row in data.report_snapshots
            if row[1] == report_id
        }
        expected = {
            latest_hour - offset * HOUR
            for offset in range((latest_hour - min(published)) // HOUR)
        }
        yield from (
            (report_id, run[0], run[-1], len(run))
            for run in group_consecutive_hours(sorted(expected - published))
        )


@definition
def shared_user_ids(data):
    for user_id, group in group_by_fields(data.events, "user"):
        num_names, num_domains, num_pages = (
            distinct(group, field) for field in ("name", "domain", "uri")
        )
        if num_names > 1 or num_domains > 1:
            yield user_id, num_names, num_domains, num_pages, top_twenty_creators(
                group
            )[0][1]


@definition
def shared_page_ids(data):
    for page_id, group in group_by_fields(data.events, "page_id"):
        num_uris = distinct(group, "uri")
        num_domains = distinct(group, "domain")
        if num_uris > 1:
            latest = max(group, key=attrgetter("time", "seq"))
            yield page_id, num_uris, num_domains, distinct(
                group, "domain", "uri"
            ) > num_domains, latest.uri


@definition
def user_name_history(data):
    for account_key, group in group_by_fields(
        [event for event in data.events if event.user], "domain", "user"
    ):
        deduplicated = [
            max(deliveries)
            for _, deliveries in sorted(group_by_fields(group, "time", "uri"))
        ]
        runs = [list(run) for _, run in groupby(deduplicated, attrgetter("name"))]
        end_times = [*(run[0].time for run in runs[1:]), None]
        for version, (run, valid_to) in enumerate(zip(runs, end_times), 1):
            yield *account_key, version, run[0].name, run[0].time, valid_to, len(run)


@definition
def recreated_pages(data):
    for page_key, group in group_by_fields(data.events, "domain", "uri"):
        if (num_creations := distinct(group, "time", "user")) > 1:
            event_times = [event.time for event in group]
            yield *page_key, num_creations, distinct(group, "user"), min(
                event_times
            ), max(event_times)


@definition
def activity_rollup(data):
    groups = defaultdict(list)
    for event in data.events:
        day, domain = event.time.date(), event.domain
        grains = {
            "day_domain": (day, domain),
            "day": (day, None),
            "domain": (None, domain),
        }
        for grain, key in (grains | {"total": (None, None)}).items():
            groups[grain, *key].append(event)
    for key, group in groups.items():
        num_anonymous = sum(not event.user for event in group)
        yield *key, len(group), count_bot_events(group), num_anonymous, distinct(
            group, "uri"
        ), distinct(group, "name")


@definition
def domain_page_growth(data):
    stored_pages = set(data.stored_domain_pages)
    totals = Counter(domain for domain, _ in stored_pages)
    page_groups = group_by_fields(data.events, "domain", "uri")
    new_page_counts = Counter(
        (page[0], min(e.hour for e in group))
        for page, group in page_groups
        if page not in stored_pages
    )
    for (domain, hour), count in sorted(new_page_counts.items()):
        totals[domain] += count
        yield domain, hour, count, totals[domain]


@definition
def top_creators_per_domain(data):
    for domain, events in group_by_fields(data.events, "domain"):
        for rank, name, group in top_twenty_creators(events):
            yield domain, rank, name, len(group), count_bot_events(group), len(
                group
            ) / len(events)


@definition
def top_creator_streaks(data):
    ranks_by_name = defaultdict(dict)
    for as_of, events in get_report_windows(data, live=False):
        for rank, name, _ in top_twenty_creators(events):
            ranks_by_name[name][as_of] = rank
    for name, hourly_ranks in ranks_by_name.items():
        for run in group_consecutive_hours(sorted(hourly_ranks)):
            yield name, run[0], run[-1], len(run), min(map(hourly_ranks.get, run))


@definition
def creator_retention(data):
    active_counts = Counter()
    for _, group in group_by_fields(filter_human_events(data.events), "name"):
        days = {event.time.date() for event in group}
        active_counts.update((min(days), (day - min(days)).days) for day in days)
    for (cohort, day_offset), count in active_counts.items():
        yield cohort, day_offset, count, active_counts[
            cohort, 0
        ], count / active_counts[cohort, 0]


@definition
def creation_bursts(data):
    for (domain, hour), group in group_by_fields(data.events, "domain", "hour"):
        prior_24h_count = sum(
            e.domain == domain and hour - 24 * HOUR <= e.time < hour
            for e in data.events
        )
        if len(group) >= 5 and len(group) > 4 * prior_24h_count / 24:
            _, name, top_creator_events = top_twenty_creators(group)[0]
            yield domain, hour, len(group), prior_24h_count, name, len(
                top_creator_events
            )


@definition
def domain_creator_overlap(data):
    domain_groups = group_by_fields(filter_human_events(data.events), "domain")
    creators = {
        domain: {event.name for event in group} for domain, group in domain_groups
    }
    for domain_a, domain_b in combinations(sorted(creators), 2):
        if num_shared := len(creators[domain_a] & creators[domain_b]):
            yield domain_a, domain_b, num_shared, num_shared / len(
                creators[domain_a] | creators[domain_b]
            )


@definition
def stream_hourly_counts(data):
    on_time_events = [
        e for e in data.events if e.arrived < e.hour + 2 * HOUR <= data.clock
    ]
    for (hour, domain), group in group_by_fields(on_time_events, "hour", "domain"):
        yield hour, hour + HOUR, domain, len(group)


@definition
def stream_bot_counts(data):
    for as_of, events in get_report_windows(data, live=True):
        counts = Counter(event.domain for event in events if event.is_bot)
        yield from ((as_of, *domain_count) for domain_count in counts.items())


@definition
def stream_top_creators(data):
    for as_of, events in get_report_windows(data, live=True):
        for rank, name, group in top_twenty_creators(events):
            yield as_of, rank, name, group[0].user, len(group), [
                event.title for event in group
            ]


@definition
def stream_late_events(data):
    for event in data.events:
        if num_missed_reports := sum(
            event.hour + delay * HOUR <= event.arrived for delay in range(2, 8)
        ):
            yield event.seq, event.hour, event.domain, event.uri, event.arrived, num_missed_reports


@definition
def stream_state_expiry(data):
    unexpired_events = [
        event
        for event in data.events
        if event.hour > truncate_to_hour(data.clock) - 8 * HOUR
    ]
    return map(
        attrgetter("seq", "time", "domain", "title", "name", "user", "is_bot", "hour"),
        unexpired_events,
    )


@definition
def stream_dedup(data):
    for key, group in group_by_fields(data.events, "user", "time", "uri"):
        yield *key, max(group).name, max(group).seq, len(group)


@definition
def stream_domain_page_counts(data):
    for domain, group in group_by_fields(data.events, "domain"):
        arrival_times = [event.arrived for event in group]
        yield domain, distinct(group, "uri"), min(arrival_times), max(arrival_times)


@definition
def stream_creator_sessions(data):
    for name, group in group_by_fields(data.events, "name"):
        sessions = []
        for event in sorted(group, key=attrgetter("time")):
            if not sessions or event.time - sessions[-1][-1].time > 30 * MINUTE:
                sessions.append([])
            sessions[-1].append(event)
        yield from (
            (
                name,
                session[0].time,
                session[-1].time,
                len(session),
                count_bot_events(session),
            )
            for session in sessions
        )


@pytest.fixture(scope="module")
def definition_outcome(request, spark, odd_rows, odd_data):
    history = odd_rows["page_creates"]
    events = [
        Event(*row[:8], row[8] or 0, row[9], truncate_to_hour(row[2]))
        for row in history
    ]
    data = SimpleNamespace(
        **odd_rows, events=events, clock=max(event.arrived for event in events)
    )

    def check_plan(name):
        expected = list(REFERENCE_IMPLEMENTATIONS[name](data))
        assert expected
        assert_same_rows(all_plans()[name](spark.newSession(), str(odd_data)), expected)

    with started(request, check_plan) as await_result:
        yield await_result


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_reference_implementation(definition_outcome, name):
    definition_outcome(name=name)


def test_table_scan_pushes_down_key_filter(spark, odd_rows, odd_data, capsys):
    result_df = steps.table_scan(spark, str(odd_data), "007")
    assert_same_rows(
        result_df, [row for row in odd_rows["stored_user_pages"] if row[0] == 7]
    )
    result_df.explain("formatted")
    assert "EqualTo(user_id,7)" in capsys.readouterr().out

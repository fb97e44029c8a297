"""Test reports and queries against hand-computed results for ten events."""

import json

import pytest

from pagetide.operators import questions, reports, snapshots
from pagetide.operators.reports import ReportWindow
from pagetide.sources.dataset import Dataset
from tests.comparing import as_tuples, assert_same_rows
from tests.odd_tables import at, write_tables

NOON = "2024-01-01 12:34:56"

# Synthetic events in arrival order: event time, domain, page ID, title, user name, user ID, bot flag.
DELIVERIES = [
    ("04:59:59", "en", 1, "Old", "alice", 7, False),
    ("05:00:00", "en", 2, "A", "alice", 7, False),
    ("05:30:00", "de", 2, "B", "alice", 9, False),
    ("06:10:00", "en", 3, "C", "TidyBot", 20, True),
    ("06:10:00", "en", 3, "C", "TidyBot", 20, True),
    ("08:00:00", "de", 4, "D", "192.0.2.9", None, False),
    ("08:05:00", "en", 5, "E", "192.0.2.1", None, False),
    ("10:59:59", "fr", 6, "F", "O'Néil", 7, False),
    ("11:00:00", "de", 7, "G", "TidyBot", 21, True),
    ("08:00:00", "de", 4, "D", "192.0.2.5", None, False),
]


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    rows = [
        (
            seq,
            at("01 11:30"),
            at(f"01 {time}"),
            domain,
            page_id,
            title,
            f"{domain}/{title}",
            *user_fields,
        )
        for seq, (time, domain, page_id, title, *user_fields) in enumerate(DELIVERIES)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("example"), {"page_creates": rows})
    return Dataset(spark, str(data_dir)).events()


def test_hourly_counts_cover_six_hours_and_count_redeliveries(events):
    counts_df = reports.hourly_domain_counts(events, ReportWindow(NOON))
    assert sorted(
        (start[11:13], domain, count)
        for start, _, domain, count in as_tuples(counts_df)
    ) == [
        ("05", "de", 1),
        ("05", "en", 1),
        ("06", "en", 2),
        ("08", "de", 2),
        ("08", "en", 1),
        ("10", "fr", 1),
    ]


@pytest.mark.parametrize(
    ("include_last_hour", "expected"),
    [(False, [("en", 2)]), (True, [("de", 1), ("en", 2)])],
)
def test_bot_pages_by_domain(events, include_last_hour, expected):
    report_df = reports.bot_pages_by_domain(
        events, ReportWindow(NOON, include_last_hour)
    )
    assert_same_rows(report_df.select("domain", "created_by_bots"), expected)


def test_top_creators_group_by_name_and_break_ties_by_name(events):
    report_df = reports.top_creators(events, ReportWindow(NOON), k=4)
    assert_same_rows(
        report_df.select("place", "user_name", "user_id", "amount", "titles"),
        [
            (1, "TidyBot", 20, 2, ["C", "C"]),
            (2, "alice", 7, 2, ["A", "B"]),
            (3, "192.0.2.1", 0, 1, ["E"]),
            (4, "192.0.2.5", 0, 1, ["D"]),
        ],
    )


def test_nested_reports_include_empty_hours_and_match_snapshot_json(events):
    nested = (
        snapshots.nested_reports(events, NOON)
        .drop("as_of")
        .first()
        .asDict(recursive=True)
    )
    assert [hour["statistics"] for hour in nested["hourly_counts"]] == [
        [{"de": 1}, {"en": 1}],
        [{"en": 2}],
        [],
        [{"de": 2}, {"en": 1}],
        [],
        [{"fr": 1}],
    ]
    responses = [
        row.response
        for row in snapshots.snapshot_at(events, NOON).sort("rid").collect()
    ]
    assert list(map(json.loads, responses)) == list(nested.values())
    assert responses[1] == (
        '{"time_start":"2024-01-01 05:00:00","time_end":"2024-01-01 11:00:00",'
        '"statistics":[{"domain":"en","created_by_bots":2}]}'
    )


def test_queries_deduplicate_redelivered_events(events):
    assert_same_rows(questions.distinct_domains(events), [("de",), ("en",), ("fr",)])
    assert_same_rows(
        questions.pages_by_user(events, "7"),
        [(7, "en/A", 1), (7, "en/Old", 2), (7, "fr/F", 3)],
    )
    assert_same_rows(questions.page_by_id(events, 2), [("de/B", 1), ("en/A", 2)])
    assert_same_rows(
        questions.user_activity(events, "2024-01-01 05:00:00", "2024-01-01 11:00:00"),
        [
            (0, "192.0.2.5", 2),
            (7, "alice", 2),
            (9, "alice", 1),
            (20, "TidyBot", 1),
            (21, "TidyBot", 1),
        ],
    )


def test_domain_is_treated_as_string_literal(events):
    counts_df = questions.domain_page_count(events, "en", "en' OR '1'='1", "%")
    assert_same_rows(counts_df, [("en", 4), ("en' OR '1'='1", 0), ("%", 0)])


@pytest.mark.parametrize("bad_id", ["7 OR 1=1", "", "7.0", 7.5, True, None, 2**63])
def test_rejects_invalid_ids(events, bad_id):
    for query_fn in (questions.pages_by_user, questions.page_by_id):
        with pytest.raises(ValueError):
            query_fn(events, bad_id)


@pytest.mark.parametrize(
    "bad_time",
    ["2024-01-01", "2024-1-1 5:00:00", "2024-02-30 00:00:00", "yesterday", None],
)
def test_rejects_invalid_or_incomplete_timestamps(events, bad_time):
    with pytest.raises(ValueError):
        questions.user_activity(events, NOON, bad_time)
    with pytest.raises(ValueError):
        ReportWindow(bad_time)

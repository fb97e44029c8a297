"""Tests for physical plan properties that affect performance at scale."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from pagetide.jobs import reporting
from pagetide.operators import ordering, questions, snapshots
from pagetide.operators.events import count_by
from pagetide.operators.joins import join_summary
from pagetide.operators.requests import compute_answers
from pagetide.plans.catalog import all_plans
from pagetide.sources.dataset import Dataset
from pagetide.sources.report_tables import snapshot_table
from pagetide.workspace import materialize
from tests.comparing import assert_matches_sql, get_plan_sql
from tests.odd_tables import at, write_tables


@pytest.fixture
def physical_plan(spark, odd_data, capsys):
    def explain(name):
        all_plans()[name](spark, str(odd_data)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("hourly_domain_counts", "GreaterThanOrEqual(event_time"),
        ("bot_pages_by_domain", "EqualTo(is_bot,true)"),
        ("top_creators", "LessThan(event_time"),
        ("user_activity", "LessThanOrEqual(event_time"),
        ("retain_recent", "GreaterThanOrEqual(event_time,2024-01-30 17:00"),
        ("domain_page_count", "In(domain"),
        ("sse_decode", "StringStartsWith(line_text,data:)"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(physical_plan, name, pushed):
    scans = [
        line
        for line in physical_plan(name).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert scans and all(pushed in scan for scan in scans)


def pushed_filters(plan_text, table_name="page_creates"):
    """Extract the pushed filters for each scan of a table from formatted explain output."""
    return re.findall(rf"Location: .*{table_name}.*\nPushedFilters: (.*)", plan_text)


@pytest.fixture
def staged_plans(monkeypatch):
    """Return a function that patches a module to print the plan of each DataFrame it materializes."""

    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    return lambda module: monkeypatch.setattr(
        module, "materialize", explain_and_materialize
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("pages_by_user", "In(user_id"), ("page_by_id", "EqualTo(page_id,101)")],
)
def test_hot_key_lookup_uses_single_filtered_scan(
    physical_plan, staged_plans, monkeypatch, name, pushed
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 8)
    staged_plans(questions)
    plan_text = physical_plan(name)
    (filters,) = pushed_filters(plan_text)
    assert pushed in filters and plan_text.count("page_creates") == 1
    assert "BroadcastHashJoin" in plan_text, "the id should have been cut into blocks"


def test_buffer_restore_scans_only_unexpired_history(physical_plan):
    (filters,) = pushed_filters(physical_plan("buffer_restore"))
    assert "GreaterThanOrEqual(event_time,2024-01-23 20:00" in filters


def test_disjoint_time_ranges_are_pushed_down(spark, odd_rows, tmp_path, capsys):
    ranges = [
        ("2024-01-24 00:00:00", "2024-01-24 01:00:00"),
        ("2024-01-28 00:00:00",) * 2,
    ]
    request_params = [
        dict(zip(("start_time", "end_time"), bounds)) for bounds in ranges
    ]
    requests = [
        (request_id, at("30 00:00"), 5, params)
        for request_id, params in enumerate(request_params)
    ]
    data_dir = write_tables(tmp_path, odd_rows | {"api_requests": requests})
    result_df = all_plans()["requested_user_activity"](spark, str(data_dir))
    result_df.explain("formatted")
    dataset = Dataset(spark, str(data_dir))
    sources = dataset.stored_lookups(), dataset.table("report_snapshots")
    compute_answers(dataset.table("api_requests"), *sources).explain("formatted")
    plan_text = capsys.readouterr().out
    for table_name, (start, end) in product(
        ["page_creates", "stored_user_dates"], ranges
    ):
        (filters,) = pushed_filters(plan_text, table_name)
        assert f"GreaterThanOrEqual(event_time,{start}" in filters
        assert f"LessThanOrEqual(event_time,{end}" in filters
    assert_matches_sql(result_df, get_plan_sql("requested_user_activity"), data_dir)


def test_missed_refresh_plan_size_does_not_grow_with_history(
    spark, odd_data, tmp_path, staged_plans, capsys
):
    def run_backfill(events_df, table_name):
        table = snapshot_table(spark, f"{tmp_path}/{table_name}")
        reporting.fill_missed_refreshes(events_df, table)
        return len(capsys.readouterr().out), table.read().count()

    staged_plans(reporting)
    events_df = Dataset(spark, str(odd_data)).events()
    outlier_df = events_df.limit(1).withColumn(
        "arrived_at", lit(at("31 00:00").replace(year=2022))
    )
    (base_size, _), (long_size, row_count) = run_backfill(
        events_df, "usual"
    ), run_backfill(events_df.union(outlier_df), "long")
    assert row_count == 3 * (2 * 365 * 24 + 1) and long_size < 2 * base_size


def test_reports_1_and_2_share_one_scan(spark, odd_data, settings, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    events_df = Dataset(spark, str(odd_data)).events()
    hour = at("31 00:00")
    live_df = snapshots.snapshots_at(
        events_df, snapshots.create_refreshes_df(spark, [hour]), live=True
    )
    for reports_df in (snapshots.snapshot_at(events_df, hour), live_df):
        reports_df.explain("formatted")
        read_schemas = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
        assert (
            len(read_schemas) == 3
            and sum("domain" in schema for schema in read_schemas) == 1
        )


def test_hourly_report_scan_is_pruned_to_two_columns(physical_plan):
    assert "struct<event_time:timestamp,domain:string>" in physical_plan(
        "hourly_domain_counts"
    )


def test_top_creators_limit_is_applied_before_shuffle(physical_plan):
    assert "row_number(), 20, Partial" in physical_plan("top_creators_per_domain")


def test_message_is_parsed_only_once(physical_plan):
    assert physical_plan("normalize_events").count('{"sealed_items":[') == 1


def test_join_summary_triggers_skew_join_optimization(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id)"
    )
    joined_df = join_summary(skewed_df, count_by(skewed_df, "key"), ["key"])
    assert len(joined_df.collect()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out

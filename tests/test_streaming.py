"""Micro-batch boundaries, restarts and replayed batches must not change streaming results."""

import itertools
import time
from contextlib import ExitStack
from datetime import timedelta
from functools import partial
from unittest import mock

import pytest

from pagetide.functions.arguments import require_hour
from pagetide.functions.times import get_time_range
from pagetide.jobs import answering
from pagetide.operators.events import from_history
from pagetide.operators.requests import ANSWER_SCHEMA, normalize_answers
from pagetide.plans import ingest, streams
from pagetide.plans.catalog import all_plans
from pagetide.schemas import API_REQUESTS, PAGE_CREATES
from pagetide.sources.dataset import Dataset, stream_parquet
from pagetide.sources.exports import read_json_export
from pagetide.sources.store import Store
from pagetide.streaming import consumer, refresh, requests, windows
from pagetide.streaming.runner import Progress
from tests.comparing import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    get_plan_sql,
    run_sql,
)
from tests.failures import stopping_at_write
from tests.odd_tables import at, write_rows, write_tables
from tests.side_by_side import started

# Index of the arrival-time column in each streaming source table.
ARRIVAL_COLUMN_INDEXES = {
    "page_creates": 1,
    "topic_records": 2,
    "feed_lines": 2,
    "api_requests": 1,
}
LOAD_CUTOFFS = [at("27 23:00"), at("30 20:30")]
WORK_FOLDER_SETTING = "tests.workFolder"

ARRIVAL_ORDER_PLANS = [
    "feed_to_topic",
    "stream_ingest",
    "feed_to_answers",
    "stream_hourly_counts",
    "stream_bot_counts",
    "stream_top_creators",
    "stream_report_refresh",
    "stream_late_events",
    "stream_page_requests",
    "stream_answer_requests",
]
ORDER_INDEPENDENT_PLANS = [
    "consumer_run",
    "stream_state_expiry",
    "stream_dedup",
    "stream_domain_page_counts",
    "stream_creator_sessions",
    "stream_feed_topic_match",
]


class IncrementalSource:
    """A data directory whose streaming tables are written in three loads, split by arrival time."""

    def __init__(self, folder, tables):
        self.folder, self.tables = folder, tables
        write_tables(
            folder,
            {
                name: rows
                for name, rows in tables.items()
                if name not in ARRIVAL_COLUMN_INDEXES
            },
        )

    def deliver(self, load_id):
        for name, arrival_index in ARRIVAL_COLUMN_INDEXES.items():
            tagged_rows = [
                (sum(row[arrival_index] >= cutoff for cutoff in LOAD_CUTOFFS), row)
                for row in self.tables[name]
            ]
            rows = [row for row_load_id, row in tagged_rows if row_load_id == load_id]
            if name == "topic_records":
                rows += [
                    row for row_load_id, row in tagged_rows if row_load_id < load_id
                ][::5]
            write_rows(
                self.folder / f"{name}.parquet" / f"{load_id}.parquet", name, rows
            )


@pytest.fixture(scope="module", autouse=True)
def resuming_plans():
    """Patch plans to use the session's configured work directory so each run resumes the last."""
    with ExitStack() as stack:
        for module in (ingest, streams):
            patch = mock.patch.object(
                module, "new_target", lambda s, _: s.conf.get(WORK_FOLDER_SETTING)
            )
            stack.enter_context(patch)
        yield


@pytest.fixture
def workspace(tmp_path, settings):
    settings({WORK_FOLDER_SETTING: str(tmp_path / "work")})
    return tmp_path / "work"


@pytest.fixture
def arrivals(tmp_path, odd_rows, workspace):
    return IncrementalSource(tmp_path / "data", odd_rows)


def undo_last_commits(workspace):
    """Delete each stream's latest commit to simulate a crash between a batch's writes and its commit."""
    commit_dirs = list(workspace.glob("**/checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture(scope="module")
def loads_outcome(request, spark, odd_rows, tmp_path_factory, resuming_plans):
    def run_incrementally(name, order):
        base_dir = tmp_path_factory.mktemp(name)
        session = spark.newSession()
        session.conf.set(WORK_FOLDER_SETTING, str(base_dir / "work"))
        source = IncrementalSource(base_dir / "data", odd_rows)
        for run_index, load_id in enumerate(order):
            source.deliver(load_id)
            result_df = all_plans()[name](session, str(source.folder))
            if run_index == 1:
                undo_last_commits(base_dir / "work")
        assert_matches_sql(result_df, get_plan_sql(name), source.folder)

    with started(request, run_incrementally) as get_result:
        yield get_result


@pytest.mark.parametrize(
    ("name", "order"),
    [
        *((name, (0, 1, 2)) for name in ARRIVAL_ORDER_PLANS + ORDER_INDEPENDENT_PLANS),
        *((name, (2, 0, 1)) for name in ORDER_INDEPENDENT_PLANS),
    ],
    ids=str,
)
def test_incremental_loads_with_replay_match_batch_result(loads_outcome, name, order):
    loads_outcome(name=name, order=order)


def run_with_injected_failure(spark, plan_name, source, table_name):
    """Run a plan after each load, failing the second run just before it writes ``table_name``."""
    run_plan = partial(all_plans()[plan_name], spark, str(source.folder))
    source.deliver(0)
    run_plan()
    source.deliver(1)
    with stopping_at_write(table_name):
        run_plan()
    source.deliver(2)
    assert_matches_sql(run_plan(), get_plan_sql(plan_name), source.folder)


def test_failure_between_buffering_and_publishing_loses_no_refresh(spark, arrivals):
    run_with_injected_failure(spark, "stream_report_refresh", arrivals, "output")


def test_fanout_recovers_all_outputs_after_failure_between_writes(
    spark, arrivals, workspace
):
    run_with_injected_failure(spark, "fanout_write", arrivals, "user_pages")
    store = Store(spark, str(workspace))
    outputs = {
        "stream_ingest": store.written_buffer(),
        "topic_rejects": store.rejected_records(),
    }
    for name, table in outputs.items():
        assert (
            table.read().count()
            == run_sql(get_plan_sql(name), arrivals.folder).num_rows
        )


def read_state_keys(spark, checkpoint_path, **options):
    return spark.read.load(str(checkpoint_path), "statestore", **options).select(
        "key.*"
    )


def test_running_stream_evicts_expired_hours_from_buffer(spark, arrivals, workspace):
    for load_id in range(3):
        arrivals.deliver(load_id)
    history_path = f"{arrivals.folder}/page_creates.parquet"
    source_df = stream_parquet(
        spark, history_path, PAGE_CREATES, {"maxFilesPerTrigger": 1}
    )
    config = Progress(f"{workspace}/progress")
    refresh.keep_buffer(from_history(source_df), f"{workspace}/buffer", config)

    assert (
        get_time_range(
            read_state_keys(spark, config.checkpoint, batchId=2), "event_hour"
        )[0]
        > LOAD_CUTOFFS[0]
    )
    assert get_time_range(read_state_keys(spark, config.checkpoint), "event_hour")[
        0
    ] == at("30 17:00")


@pytest.mark.parametrize("name", ["stream_state_expiry", "consumer_run"])
def test_state_from_previous_runs_expires(spark, arrivals, workspace, name):
    for load_id in range(3):
        arrivals.deliver(load_id)
        all_plans()[name](spark, str(arrivals.folder))
        state_df = read_state_keys(spark, workspace / "progress/checkpoint")
        oldest_hour = get_time_range(state_df, "event_hour")[0]
        latest_arrival = get_time_range(state_df, "arrived_at")[1]
        assert oldest_hour > require_hour(latest_arrival) - timedelta(hours=8)


def test_old_buffer_state_files_are_cleaned_up_across_runs(
    spark, odd_rows, tmp_path, workspace
):
    history = sorted(odd_rows["page_creates"], key=lambda row: row[1])
    state_files = []
    (workspace / "output").mkdir(parents=True)
    (workspace / "output/notes.txt").write_text("keep me")
    for run_index in range(7):
        rows = history[100 * run_index : 100 * (run_index + 1)]
        write_rows(
            tmp_path / f"page_creates.parquet/{run_index}.parquet", "page_creates", rows
        )
        buffer_df = streams.stream_state_expiry(spark, str(tmp_path))
        state_files.append(set(workspace.glob("progress/checkpoint/state/**/*.sst")))
    assert_matches_sql(buffer_df, get_plan_sql("stream_state_expiry"), tmp_path)
    deadline = time.monotonic() + 90
    while any(file.exists() for file in state_files[2]) and time.monotonic() < deadline:
        time.sleep(0.5)
    assert state_files[2] and not any(file.exists() for file in state_files[2])
    assert (workspace / "output/notes.txt").read_text() == "keep me"


def test_streaming_answers_match_batch_job(spark, data_root, tmp_path, workspace):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    output_path = f"{tmp_path}/answers"
    sources = dataset.stored_lookups(), dataset.table("report_snapshots")
    answering.answer_requests(dataset.table("api_requests"), *sources, output_path)
    streamed_df = streams.stream_answer_requests(spark, dataset.folder).drop(
        "request_count"
    )
    assert streamed_df.select("query_number").distinct().count() == 6
    assert_same_rows(
        streamed_df,
        normalize_answers(read_json_export(spark, output_path, ANSWER_SCHEMA)),
    )


@pytest.mark.parametrize("name", ["stream_hourly_counts", "stream_bot_counts"])
def test_state_is_evicted_for_closed_windows(spark, odd_data, workspace, name):
    all_plans()[name](spark, str(odd_data))
    earliest, _ = get_time_range(
        read_state_keys(spark, workspace / "progress/checkpoint"), "as_of"
    )
    assert earliest > at("31 00:00")


def test_topic_replay_does_not_grow_lookup_tables(spark, odd_data, tmp_path):
    dataset = Dataset(spark, str(odd_data))
    store = Store(spark, str(tmp_path))

    def consume_and_count(run_index):
        config = Progress(f"{tmp_path}/progress-{run_index}")
        consumer.fan_out(
            dataset.stream("topic_records"), store, config, dataset.stored_lookups()
        )
        return [table.files.read().count() for table in store.lookups().values()]

    assert all(
        0 < after <= before
        for before, after in zip(consume_and_count(0), consume_and_count(1))
    )


def test_redelivery_rewrites_only_one_bucket_of_one_hour(
    spark, arrivals, odd_rows, workspace
):
    def run_and_list_files():
        streams.stream_dedup(spark, str(arrivals.folder))
        return set(workspace.glob("output/*/*.parquet"))

    arrivals.deliver(0)
    files_before = run_and_list_files()
    first_event = min(odd_rows["page_creates"], key=lambda row: row[1])
    redelivery_path = arrivals.folder / "page_creates.parquet/again.parquet"
    write_rows(redelivery_path, "page_creates", [(10**6, *first_event[1:])])
    (bucket,) = {file.parent.name for file in files_before ^ run_and_list_files()}
    assert f"={first_event[2]:%Y-%m-%d-%H}_" in bucket


def test_later_requests_see_newly_added_rows(spark, odd_data, tmp_path):
    events_df = Dataset(spark, str(odd_data)).events()
    store = Store(spark, f"{tmp_path}/store")
    domain_events_df = events_df.filter("domain = 'a.example'")
    output_path = f"{tmp_path}/served"

    def submit_requests(request_id):
        rows = [(request_id, at("30 12:00"), 3, {"domain": "a.example"})]
        rows.append((-request_id, at("30 12:00"), 9, None))
        write_rows(tmp_path / f"requests/{request_id}.parquet", "api_requests", rows)
        requests_df = stream_parquet(spark, f"{tmp_path}/requests", API_REQUESTS)
        requests.serve_requests(
            requests_df, store, output_path, Progress(f"{tmp_path}/progress")
        )
        answers_df = requests.read_latest_answers(spark, output_path)
        return as_tuples(answers_df.select("request_count", "page_count"))

    assert submit_requests(1) == [(1, 0)]
    store.lookups()["domain_pages"].put(domain_events_df)
    assert submit_requests(2) == [
        (2, domain_events_df.select("uri").distinct().count())
    ]
    assert_same_rows(
        requests.request_log_table(spark, output_path)
        .read()
        .select("request_id", "status", "argument"),
        [(n, "ok", "a.example") for n in (1, 2)]
        + [(n, "unknown_query", None) for n in (-1, -2)],
    )


def test_interrupted_daily_replay_resumes_pending_load(spark, odd_data, workspace):
    original_count_hours = windows.count_hours_by_event_time
    run_counter = itertools.count()

    def fail_on_third_run(*args):
        if next(run_counter) == 2:
            raise InterruptedError
        original_count_hours(*args)

    with mock.patch.object(windows, "count_hours_by_event_time", fail_on_third_run):
        with pytest.raises(InterruptedError):
            streams.stream_daily_replay(spark, str(odd_data))
        result_df = streams.stream_daily_replay(spark, str(odd_data))
    assert_matches_sql(result_df, get_plan_sql("stream_daily_replay"), odd_data)

"""Test hourly reports on a backlog of files with overlapping time ranges."""

import itertools
from datetime import timedelta
from unittest import mock

import pytest

from pagetide.operators.events import from_history
from pagetide.schemas import PAGE_CREATES
from pagetide.sources import report_tables
from pagetide.sources.dataset import Dataset, stream_parquet
from pagetide.streaming import refresh, windows
from pagetide.streaming.backlog import missed_events_table
from pagetide.streaming.runner import Progress
from tests.comparing import assert_matches_sql, assert_same_rows, get_plan_sql
from tests.odd_tables import at, write_rows
from tests.side_by_side import started

REPORTS = {
    "stream_hourly_counts": (
        windows.count_hours,
        report_tables.hourly_counts_table,
        30_000,
    ),
    "stream_bot_counts": (windows.count_bots, report_tables.bot_counts_table, 40_000),
    "stream_top_creators": (
        refresh.report_top_creators,
        report_tables.top_creators_table,
        90_000,
    ),
    "stream_report_refresh": (
        refresh.refresh_reports,
        report_tables.snapshot_table,
        90_000,
    ),
}


def write_round_robin_files(data_dir, history):
    for part in range(3):
        path = data_dir / f"page_creates.parquet/{part}.parquet"
        write_rows(path, "page_creates", history[part::3])


def run_file_by_file(spark, report_name, data_dir):
    job, table_factory, batch_bytes = REPORTS[report_name]
    history_path = f"{data_dir}/page_creates.parquet"
    source_df = stream_parquet(
        spark, history_path, PAGE_CREATES, {"maxFilesPerTrigger": 1}
    )
    job(
        from_history(source_df),
        f"{data_dir}/report",
        Progress(f"{data_dir}/progress", None, batch_bytes),
    )
    return table_factory(spark, f"{data_dir}/report").read()


@pytest.fixture(scope="module")
def backlog_outcome(request, spark, odd_rows, tmp_path_factory):
    def check_report(name):
        data_dir = tmp_path_factory.mktemp(name)
        session = spark.newSession()
        write_round_robin_files(data_dir, odd_rows["page_creates"])
        assert_matches_sql(
            run_file_by_file(session, name, data_dir), get_plan_sql(name), data_dir
        )
        assert len(list(data_dir.glob("progress/checkpoint/sources/0/[0-9]*"))) >= 3
        assert missed_events_table(session, f"{data_dir}/report").read().isEmpty()
        assert not list(data_dir.glob("progress/backlog/batch-*"))

    with started(request, check_report) as await_result:
        yield await_result


@pytest.mark.parametrize("name", REPORTS)
def test_interleaved_micro_batches_match_single_batch_result(backlog_outcome, name):
    backlog_outcome(name=name)


def test_interrupted_backlog_resumes_without_data_loss(spark, odd_rows, tmp_path):
    run_stream = windows.run_stream
    call_counter = itertools.count()
    name = "stream_hourly_counts"

    def interrupt_second_call(*args):
        if next(call_counter) == 1:
            raise InterruptedError
        run_stream(*args)

    write_round_robin_files(tmp_path, odd_rows["page_creates"])
    with mock.patch.object(windows, "run_stream", interrupt_second_call):
        with pytest.raises(InterruptedError):
            run_file_by_file(spark, name, tmp_path)
        assert_matches_sql(
            run_file_by_file(spark, name, tmp_path), get_plan_sql(name), tmp_path
        )


@pytest.mark.parametrize("name", ["stream_hourly_counts", "stream_top_creators"])
def test_long_running_report_processes_backlog_then_new_files(
    spark, odd_rows, tmp_path, name
):
    history, (job, table_factory, _) = odd_rows["page_creates"], REPORTS[name]
    write_round_robin_files(
        tmp_path, [row for row in history if row[1] < at("28 00:00")]
    )

    def ingest_remaining_rows(query):
        remaining_rows = [row for row in history if row[1] >= at("28 00:00")]
        write_rows(tmp_path / "rest.parquet", "page_creates", remaining_rows)
        (tmp_path / "rest.parquet").rename(
            tmp_path / "page_creates.parquet/rest.parquet"
        )
        # The first call may return after a file listing that started before the new file existed.
        query.processAllAvailable()
        query.processAllAvailable()

    config = Progress(
        f"{tmp_path}/progress", every="1 second", wait=ingest_remaining_rows
    )
    job(Dataset(spark, str(tmp_path)).event_stream(), f"{tmp_path}/report", config)
    assert not spark.streams.active
    assert_matches_sql(
        table_factory(spark, f"{tmp_path}/report").read(), get_plan_sql(name), tmp_path
    )


def test_late_event_is_written_to_missed_events_table(spark, tmp_path):
    def process_events(*events):
        rows = [
            (
                seq,
                at(event_time) + timedelta(minutes=delay),
                at(event_time),
                "a",
                1,
                "T",
                "/T",
                "Ann",
                1,
                False,
            )
            for seq, event_time, delay in events
        ]
        write_rows(
            tmp_path / f"page_creates.parquet/{rows[0][0]}.parquet",
            "page_creates",
            rows,
        )
        return run_file_by_file(spark, "stream_hourly_counts", tmp_path).drop(
            "time_end", "domain"
        )

    process_events((1, "01 05:00", 0), (2, "01 09:00", 0))
    late_event = (3, "01 05:30", 0)
    on_time_event = (4, "01 08:30", 0)
    past_cutoff_event = (5, "01 00:00", 480)
    report_df = process_events(
        late_event, on_time_event, past_cutoff_event, (6, "01 10:00", 0)
    )

    assert_same_rows(report_df, [(at("01 05:00"), 1), (at("01 08:00"), 1)])
    assert_same_rows(
        missed_events_table(spark, f"{tmp_path}/report").read().select("seq.offset"),
        [(3,)],
    )

"""Maintain the report buffer and refresh reports as the arrival clock advances.

The clock is the maximum ``arrived_at`` seen so far, so a replay publishes the same output as a live
run. Row order within a micro-batch does not matter, and a batch may span any number of hours. A
backlog is sorted into arrival order first. If a batch still contains events from before the current
hour, e.g. from a lagging partition, the current snapshot is corrected but older ones are unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.functions.times import floor_to_hour
from pagetide.operators.reports import SlidingWindows
from pagetide.operators.snapshots import create_refreshes_df, snapshots_at
from pagetide.sources.report_tables import snapshot_table, top_creators_table
from pagetide.sources.rolling_buffer import (
    RollingBuffer,
    select_buffer_columns,
    buffer_settings,
)
from pagetide.sources.tables import ParquetTable
from pagetide.streaming.backlog import run_in_arrival_order
from pagetide.streaming.runner import MicroBatch, Progress, BatchStep, for_each_batch
from pagetide.workspace import cached


@dataclass(frozen=True)
class BatchArrivals:
    """Inputs for refreshing the reports after a micro-batch.

    ``before`` is the clock hour prior to the batch, and ``hours`` lists the batch's arrival hours
    in ascending order. ``events`` contains both the batch's events and the buffered events.
    """

    before: datetime | None
    hours: list[datetime]
    events: DataFrame

    @property
    def new_hours(self) -> list[datetime]:
        return [
            hour for hour in self.hours if self.before is None or hour > self.before
        ]

    @property
    def has_stragglers(self) -> bool:
        return self.before is not None and self.hours[0] < self.before


Publisher = Callable[[MicroBatch, BatchArrivals], None]


def make_refresh_step(
    buffer: RollingBuffer, publish: Publisher | None = None
) -> BatchStep:
    """Build a step for the ``buffer`` stream that calls ``publish`` to report on new hours.

    The clock advances last, so a retry sees the same value as the failed attempt.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            arrival_hours = batch_df.select(floor_to_hour("arrived_at")).distinct()
            hours = sorted(arrival_hours.toArrow()[0].to_pylist())
            previous_hour = buffer.hour()
            if not hours or hours == [previous_hour]:
                return
            if publish:
                with cached(buffer.with_batch(batch_df, batch.id)) as events:
                    publish(batch, BatchArrivals(previous_hour, hours, events))
        buffer.advance(hours[-1])

    return process_batch


def make_snapshot_publisher(table: ParquetTable) -> Publisher:
    """Build a publisher that writes the three reports for each new hour with arrivals."""

    def publish(batch: MicroBatch, arrivals: BatchArrivals) -> None:
        def build_snapshots(hours: list[datetime]) -> DataFrame:
            return snapshots_at(
                arrivals.events, create_refreshes_df(table.spark, hours), live=True
            )

        if arrivals.has_stragglers:
            table.replace(build_snapshots([arrivals.before]), "as_of")
        if arrivals.new_hours:
            batch.append_once(table, build_snapshots(arrivals.new_hours))

    return publish


def make_top_creators_publisher(table: ParquetTable) -> Publisher:
    """Build a publisher that writes report 3 once per elapsed clock hour, even without arrivals."""

    def publish(batch: MicroBatch, arrivals: BatchArrivals) -> None:
        if not arrivals.new_hours:
            return
        start_hour = arrivals.before or arrivals.hours[0]
        end_hour = arrivals.hours[-1]
        is_due = (col("as_of") > start_hour) & (col("as_of") <= end_hour)
        window_count = (end_hour - start_hour) // timedelta(hours=1)
        report_df = SlidingWindows(live=True, due=is_due).top_creators(
            arrivals.events, window_count
        )
        batch.append_once(table, report_df)

    return publish


def keep_buffer(
    events: DataFrame,
    buffer_path: str,
    progress: Progress,
    publish: Publisher | None = None,
) -> None:
    """Maintain a rolling buffer of the last eight hours of an event stream."""
    buffer = RollingBuffer(events.sparkSession, buffer_path)
    buffered_df = buffer.hold(events, progress.checkpoint)
    settings = buffer_settings(bool(progress.every))
    for_each_batch(
        buffered_df, make_refresh_step(buffer, publish), progress, "update", settings
    )


def refresh_reports(events: DataFrame, target: str, progress: Progress) -> None:
    """Append three snapshot rows to ``target`` whenever the arrival clock enters a new hour."""
    publish = make_snapshot_publisher(
        snapshot_table(events.sparkSession, target).create()
    )
    _report_from_buffer(events, publish, target, progress)


def report_top_creators(events: DataFrame, target: str, progress: Progress) -> None:
    """Append report 3 (top creators) to ``target`` for every hour the arrival clock passes.

    Titles are stored once in the buffer rather than six times in state keyed by window and name.
    """
    publish = make_top_creators_publisher(
        top_creators_table(events.sparkSession, target).create()
    )
    _report_from_buffer(events, publish, target, progress)


def _report_from_buffer(
    events: DataFrame, publish: Publisher, target: str, progress: Progress
) -> None:
    def run_report(ordered_events: DataFrame, run_config: Progress) -> None:
        keep_buffer(ordered_events, f"{progress.folder}/buffer", run_config, publish)

    run_in_arrival_order(select_buffer_columns(events), run_report, target, progress)

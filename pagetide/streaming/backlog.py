"""Deliver streaming events to an hourly report in arrival order.

A report is final once the arrival clock passes its hour. Backlog files may overlap in time, so a
size-limited batch could advance the clock past unread events. To prevent this, an intake stream
first partitions events by arrival hour. Once it has consumed all available input, the partitions
are released to the report stream, oldest first and one batch at a time. Both streams checkpoint
after every batch.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from pagetide.files import Location, ManagedDirectory
from pagetide.functions.times import hours_since_epoch
from pagetide.operators.events import stored_seq
from pagetide.operators.reports import FIRST_REPORT_DELAY, LAST_REPORT_DELAY
from pagetide.schemas import STORED_SEQ
from pagetide.session import configure
from pagetide.sources.tables import ParquetTable, daily_partitioning
from pagetide.streaming.runner import MicroBatch, Progress, for_each_batch

# Spark readers ignore directories whose names start with an underscore.
_WAITING, _LOADING = "_waiting", "_loading"
# Read staged files regardless of their age.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

ReportRunner = Callable[[DataFrame, Progress], None]


def missed_events_table(spark: SparkSession, target: str) -> ParquetTable:
    """Return the table of late events that were missed by a report already emitted to ``target``."""
    schema = (
        f"seq {STORED_SEQ}, arrived_at timestamp, event_hour timestamp, domain string"
    )
    path = f"{target.rstrip('/')}.missed"
    return ParquetTable(spark, path, schema, ["seq"], daily_partitioning("arrived_at"))


def run_in_arrival_order(
    events: DataFrame, report_runner: ReportRunner, target: str, progress: Progress
) -> None:
    """Run ``report_runner``, which writes to ``target``, over a possibly out-of-order stream.

    Late events, whose arrival time a run or trigger has already passed, are still forwarded.
    Those that missed a report are also recorded in :func:`missed_events_table`.
    """
    spark = configure(events.sparkSession)
    backlog = _Backlog(spark, f"{progress.folder}/backlog")
    missed_events = missed_events_table(spark, target)
    reader = spark.readStream.options(
        maxBytesPerTrigger=progress.batch_bytes, **_UNLIMITED_FILE_AGE_OPTIONS
    )
    ordered_events = reader.schema(events.schema).parquet(
        backlog.folder.path, recursiveFileLookup=True
    )

    def stage_batch(batch: MicroBatch) -> None:
        if not (batch.is_retry and backlog.has_batch(batch.id)):
            if (clock_hour := backlog.clock()) is not None:
                batch.append_once(
                    missed_events, _filter_missed_events(batch.rows, clock_hour)
                )
            backlog.add(batch)

    def run_intake(report_query: StreamingQuery) -> None:
        def await_report() -> None:
            # The first call may return on a file listing that began before the hours were released.
            report_query.processAllAvailable()
            report_query.processAllAvailable()

        def stage_and_drain(batch: MicroBatch) -> None:
            stage_batch(batch)
            backlog.drain(await_report, progress.batch_bytes)

        for_each_batch(events, stage_and_drain, replace(progress, folder=intake_dir))

    missed_events.create()
    intake_dir = f"{progress.folder}/intake"
    run_report = partial(report_runner, ordered_events, Progress(progress.folder))
    backlog.finish_load(run_report)
    for_each_batch(events, stage_batch, Progress(intake_dir))
    backlog.drain(run_report, progress.batch_bytes)
    if progress.every:
        report_runner(
            ordered_events, Progress(progress.folder, every="1 second", wait=run_intake)
        )


def _filter_missed_events(events: DataFrame, clock_hour: int) -> DataFrame:
    """Return the events that belong in a report due at or before epoch hour ``clock_hour``."""
    event_hour = hours_since_epoch("event_hour")
    first_report_hour = greatest(
        hours_since_epoch("arrived_at") + 1, event_hour + FIRST_REPORT_DELAY
    )
    missed_df = events.filter(
        first_report_hour <= least(event_hour + LAST_REPORT_DELAY, lit(clock_hour))
    )
    return missed_df.withColumn("seq", stored_seq(events))


class _Backlog:
    """Events staged in ``batch-<id>-*/_waiting/hour=<number>``, hidden until moved out."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path).make_folder()
        self._last_batch = self.folder / "_last_batch"
        self._clock = self.folder / "_clock"
        self._unfinished = self.folder / "_unfinished"
        self._made: list[ManagedDirectory] = []

    def clock(self) -> int | None:
        """Return the latest hour released to the report stream."""
        saved_clock = self._clock.read_text()
        return int(saved_clock) if saved_clock else None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch was fully staged, even if its directory was later removed."""
        return self._last_batch.read_text() == str(batch_id) or bool(
            self._batches(str(batch_id))
        )

    def add(self, batch: MicroBatch) -> None:
        self._made.append(ManagedDirectory(self.folder, f"batch-{batch.id}-"))
        hourly_df = batch.rows.withColumn("hour", hours_since_epoch("arrived_at")).hint(
            "rebalance", "hour"
        )
        hourly_df.write.parquet((self._made[-1] / _WAITING).path, partitionBy="hour")
        self._last_batch.write_text(str(batch.id))

    def drain(self, run_report: Callable[[], None], batch_bytes: int) -> None:
        """Release all staged hours, then remove the staging directories created by this run."""
        for last_hour in list(self._load_ends(batch_bytes)):
            self._unfinished.write_text(str(last_hour))
            self.finish_load(run_report)
        while self._made:
            self._made.pop().remove()

    def finish_load(self, run_report: Callable[[], None]) -> None:
        """Release the in-progress load, if any, and run the report on it."""
        if not (pending_hour := self._unfinished.read_text()):
            return
        last_hour = int(pending_hour)
        clock_hour = self.clock()
        self._clock.write_text(
            str(last_hour if clock_hour is None else max(last_hour, clock_hour))
        )
        for batch_dir, name, hour in self._waiting():
            if hour <= last_hour:
                (batch_dir / _WAITING / name).move_to(
                    (batch_dir / _LOADING).make_folder() / name
                )
        # Use a single rename, because a running report must see all of a batch's hours at once.
        for batch_dir in self._batches("*"):
            if (batch_dir / _LOADING).exists():
                (batch_dir / _LOADING).move_to(batch_dir / f"until-{last_hour}")
        run_report()
        self._unfinished.write_text("")

    def _load_ends(self, batch_bytes: int) -> Iterator[int]:
        """Yield the last hour of each load. A load fits in ``batch_bytes`` or is a single hour.

        An oversized hour may span several batches, since order within an hour does not matter.
        """
        bytes_by_hour = defaultdict(int)
        for batch_dir, name, hour in self._waiting():
            bytes_by_hour[hour] += (batch_dir / _WAITING / name).size()
        hours, load_bytes = sorted(bytes_by_hour), 0
        for hour, next_hour in zip(hours, [*hours[1:], None]):
            load_bytes += bytes_by_hour[hour]
            if next_hour is None or load_bytes + bytes_by_hour[next_hour] > batch_bytes:
                yield hour
                load_bytes = 0

    def _waiting(self) -> Iterator[tuple[Location, str, int]]:
        for batch_dir in self._batches("*"):
            for name in (batch_dir / _WAITING).names("hour=*"):
                yield batch_dir, name, int(name.removeprefix("hour="))

    def _batches(self, id_pattern: str) -> list[Location]:
        batch_dirs = (
            self.folder / name for name in self.folder.names(f"batch-{id_pattern}-*")
        )
        return [
            batch_dir
            for batch_dir in batch_dirs
            if (batch_dir / _WAITING / "_SUCCESS").exists()
        ]

"""Reports 1 and 2 as windowed counts in Spark's state store.

Each window is appended to the target once, when the watermark closes it, and its state is evicted.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date, window

from pagetide.files import Location
from pagetide.functions.stream_state import MAX_WATERMARK_CONF, with_arrival_time_expiry
from pagetide.functions.times import hours
from pagetide.operators.events import filter_bot_events, count_by
from pagetide.operators.reports import (
    FIRST_REPORT_DELAY,
    GRACE_HOURS,
    SlidingWindows,
    arrived_in_time,
    as_hourly_series,
    first_report_time,
)
from pagetide.session import configure
from pagetide.streaming.backlog import run_in_arrival_order
from pagetide.streaming.runner import Progress, run_stream

_COUNTED_COLUMNS = ("seq", "arrived_at", "event_hour", "domain")

# The state is only one count per open window and domain, so it needs fewer partitions than cores.
_CORES_PER_STATE_PARTITION = 8


def count_hours(events: DataFrame, target: str, progress: Progress) -> None:
    """Report 1: emit each hour's counts once arrival time is an hour past the window end."""
    projected_events = events.select(*_COUNTED_COLUMNS)
    run_in_arrival_order(
        projected_events, partial(_count_hours, target), target, progress
    )


def count_bots(events: DataFrame, target: str, progress: Progress) -> None:
    """Report 2: emit sliding-window bot counts at every hour of arrival time."""
    projected_events = events.select(*_COUNTED_COLUMNS, "is_bot")
    run_in_arrival_order(
        projected_events, partial(_count_bots, target), target, progress
    )


def count_hours_by_event_time(
    events: DataFrame, target: str, progress: Progress
) -> None:
    """Report 1 for events without an arrival time, using an event-time watermark."""
    watermarked_events = events.withWatermark("event_time", f"{GRACE_HOURS} hours")
    counts = count_by(watermarked_events, window("event_time", "1 hour"), "domain")
    series = as_hourly_series(counts.withColumn("event_hour", col("window.start")))
    _append_closed_windows(series, "time_start", target, progress, {})


def replay_daily(events: DataFrame, target: str, progress_folder: str) -> None:
    """Replay historical events through :func:`count_hours_by_event_time`, one run per arrival date.

    The events are partitioned by day in a single pass. Each run resumes from the previous run's
    checkpoint, processes one more partition, and stops.
    """
    spark = configure(events.sparkSession)
    staging_dir = Location(spark, progress_folder) / "loads"
    input_dir = (Location(spark, progress_folder) / "inbox").make_folder()
    if not (staging_dir / "_SUCCESS").exists():
        staging_dir.require_only(["day=*"])
        daily_events = events.select(
            "event_time", "domain", to_date("arrived_at").alias("day")
        )
        daily_events.hint("rebalance", "day").write.parquet(
            staging_dir.path, "overwrite", "day"
        )

    reader = spark.readStream.schema("event_time timestamp, domain string")
    stream = reader.parquet(input_dir.path, recursiveFileLookup=True)
    progress = Progress(progress_folder)
    if input_dir.holds("day=*"):
        # An interrupted replay may have moved its last partition without processing it.
        count_hours_by_event_time(stream, target, progress)
    for day in staging_dir.names("day=*"):
        (staging_dir / day).move_to(input_dir / day)
        count_hours_by_event_time(stream, target, progress)


def _count_hours(target: str, events: DataFrame, progress: Progress) -> None:
    on_time_events = events.filter(arrived_in_time()).withColumn(
        "as_of", first_report_time()
    )
    counts = _count_by_report_hour(on_time_events, events)
    series = counts.withColumn("event_hour", col("as_of") - hours(FIRST_REPORT_DELAY))
    _append_closed_windows(
        as_hourly_series(series), "time_start", target, progress, MAX_WATERMARK_CONF
    )


def _count_bots(target: str, events: DataFrame, progress: Progress) -> None:
    counts = _count_by_report_hour(
        SlidingWindows(live=True).spread(filter_bot_events(events)), events
    )
    report = counts.withColumnRenamed("amount", "created_by_bots")
    _append_closed_windows(report, "as_of", target, progress, MAX_WATERMARK_CONF)


def _count_by_report_hour(events: DataFrame, clock: DataFrame) -> DataFrame:
    """Count per ``as_of`` and domain, closing each window when arrival time reaches ``as_of``."""
    return (
        with_arrival_time_expiry(events.select("as_of", "domain"), "as_of", clock)
        .groupBy("as_of", "domain")
        .agg(count("domain").alias("amount"))
        .filter(col("amount") > 0)
    )


def _append_closed_windows(
    report: DataFrame,
    time_column: str,
    target: str,
    progress: Progress,
    settings: Mapping[str, str],
) -> None:
    spark = report.sparkSession
    num_partitions = max(
        2, spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION
    )
    output_df = report.withColumn("day", to_date(time_column))
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", target)
    )
    run_stream(
        spark,
        writer,
        progress,
        {"spark.sql.shuffle.partitions": num_partitions, **settings},
    )

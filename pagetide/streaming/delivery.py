"""Reconcile the feed against the topic to detect events lost by the producer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pagetide.files import Location
from pagetide.functions.times import collect_timestamps
from pagetide.operators.matching import TOLERANCE, count_matches
from pagetide.operators.messages import (
    decode_lines,
    decode_records,
    feed_events,
    topic_events,
)
from pagetide.session import run_in_parallel
from pagetide.sources.event_table import (
    FEED,
    ORIGIN_COLUMNS,
    ORIGIN_SCHEMA,
    TOPIC,
    feed_to_event_rows,
    topic_to_event_rows,
)
from pagetide.sources.tables import ParquetTable, daily_partitioning
from pagetide.streaming.runner import MicroBatch, Progress, for_each_batch
from pagetide.workspace import cached

_OBSERVATIONS_SCHEMA = (
    f"{ORIGIN_SCHEMA}, arrived_at timestamp, uri string, event_time timestamp"
)
_MATCHES_SCHEMA = "line_id bigint, uri string, event_time timestamp, matches bigint"


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return each finalized feed event with its topic match count; 0 means it was lost."""
    counts_df = _match_table(spark, path).read()
    return counts_df.groupBy("line_id", "uri", "event_time").agg(
        F.max("matches").alias("matches")
    )


def watch_delivery(
    lines: DataFrame, records: DataFrame, target: str, progress: Progress
) -> None:
    """Count each feed event's matches once the topic's arrival clock passes its tolerance window.

    Each batch only counts over the time range it affects or finalizes. If a lagging partition
    delivers a late match, the event is recounted and the maximum count is used. Both streams may
    therefore be out of order, and reprocessing a batch is idempotent.
    """
    spark = lines.sparkSession
    matches_table = _match_table(spark, target).create()
    path = f"{progress.folder}/sightings"
    observations = ParquetTable(
        spark,
        path,
        _OBSERVATIONS_SCHEMA,
        ORIGIN_COLUMNS,
        daily_partitioning("arrived_at"),
    )

    def get_clock_file(batch_id: int) -> Location:
        # Alternate between two files so a retry can still read the previous batch's clock.
        return Location(spark, f"{progress.folder}/clock-{batch_id % 2}")

    def reconcile_batch(batch: MicroBatch) -> None:
        saved_clock = get_clock_file(batch.id - 1).read_text()
        previous_clock = datetime.fromisoformat(saved_clock) if saved_clock else None
        with cached(batch.rows) as batch_df:
            topic_arrival = when(col("source") == TOPIC, col("arrived_at"))
            min_arrival, max_topic_arrival = collect_timestamps(
                batch_df, F.min("arrived_at"), F.max(topic_arrival)
            )
            clock = max(filter(None, [previous_clock, max_topic_arrival]), default=None)
            writes = [lambda: observations.append(batch_df)]
            if min_arrival and clock:
                # Without a previous clock nothing has been finalized, so there is no lower bound.
                since = (
                    min(min_arrival, previous_clock) - TOLERANCE
                    if previous_clock
                    else None
                )
                existing_df = observations.read_between(
                    since - TOLERANCE if since else None, clock
                )
                finalized_df = _get_finalized_match_counts(
                    batch_df.unionByName(existing_df), since, clock
                )
                writes.append(lambda: matches_table.append(finalized_df))
            run_in_parallel(spark, writes)
        get_clock_file(batch.id).write_text(clock.isoformat() if clock else "")

    feed_df = feed_to_event_rows(feed_events(decode_lines(lines))).select(
        observations.columns
    )
    topic_df = topic_to_event_rows(topic_events(decode_records(records))).select(
        observations.columns
    )
    for_each_batch(feed_df.union(topic_df), reconcile_batch, progress)


def _match_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, _MATCHES_SCHEMA, ["line_id", "matches"])


def _get_finalized_match_counts(
    observations: DataFrame, since: datetime | None, clock: datetime
) -> DataFrame:
    """Return match counts for feed events that arrived in ``[since, clock - TOLERANCE)``."""
    arrival = col("arrived_at")
    feed_df = observations.filter(
        (col("source") == FEED) & (arrival < clock - TOLERANCE)
    )
    topic_df = observations.filter(col("source") == TOPIC)
    if since:
        feed_df = feed_df.filter(arrival >= since)
        topic_df = topic_df.filter(arrival >= since - TOLERANCE)
    return count_matches(
        feed_df.withColumnRenamed("source_offset", "line_id"), topic_df.distinct()
    )

"""Idempotent batch jobs that load, replay and restore events."""

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagetide.functions.arguments import Time, require_hour
from pagetide.functions.times import get_time_range
from pagetide.operators import messages
from pagetide.operators.events import (
    EVENT_KEY,
    get_latest_deliveries,
    recent_events,
    retain_recent,
    union_all,
)
from pagetide.session import run_in_parallel
from pagetide.sources import buffer_csv
from pagetide.sources.event_table import (
    EventTable,
    feed_to_event_rows,
    history_to_event_rows,
    topic_to_event_rows,
)
from pagetide.sources.lookups import LookupTable, create_lookups
from pagetide.sources.store import Store
from pagetide.sources.tables import ParquetTable
from pagetide.sources.topic import Topic, to_topic_records
from pagetide.workspace import materialize, staged


def load_feed(lines: DataFrame, events: EventTable, rejects: ParquetTable) -> None:
    """Load captured feed lines, routing each data line to either ``events`` or ``rejects``."""
    with staged(messages.decode_lines(lines), "decoded") as decoded:
        writes = [
            lambda: events.append_missing(
                feed_to_event_rows(messages.feed_events(decoded))
            ),
            lambda: rejects.append_missing(messages.filter_rejected(decoded)),
        ]
        run_in_parallel(events.spark, writes)


def quarantine_records(records: DataFrame, rejects: ParquetTable) -> None:
    """Append topic records that are not valid events to ``rejects``, skipping duplicates."""
    rejects.append_missing(
        messages.filter_rejected(messages.decode_records(records)).distinct()
    )


def merge_replay(records: DataFrame, events: EventTable, rejects: ParquetTable) -> None:
    """Insert the latest delivery of each topic event that is missing from the event table.

    Events are matched by key rather than offset, so this can recover from a lost checkpoint.
    """
    with staged(messages.decode_records(records), "decoded") as decoded:
        latest = get_latest_deliveries(messages.topic_events(decoded))
        writes = [
            lambda: events.append_missing(topic_to_event_rows(latest), EVENT_KEY),
            lambda: rejects.append_missing(
                messages.filter_rejected(decoded).distinct()
            ),
        ]
        run_in_parallel(events.spark, writes)


def load_history(history: DataFrame, store: Store) -> None:
    """Load historical events into a store's event table and lookup tables."""
    store.events().append_missing(history_to_event_rows(history))
    load_lookups(history, create_lookups(store.spark, store.folder).values())


def split_into_increments(history: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split historical events into equal arrival-time ranges to simulate incremental ingestion."""
    min_time, max_time = get_time_range(history, "arrived_at")
    if min_time is None:
        return []
    interval = (max_time - min_time) // num_batches + timedelta(microseconds=1)
    arrived_at = col("arrived_at")
    start_times = [min_time + interval * i for i in range(num_batches)]
    return [
        history.filter((arrived_at >= start) & (arrived_at < start + interval))
        for start in start_times
    ]


def append_in_increments(history: DataFrame, events: EventTable) -> None:
    """Append historical events to the event table in batches from :func:`split_into_increments`."""
    append = events.append_missing if events.has_rows() else events.append
    for batch in split_into_increments(history):
        append(history_to_event_rows(batch))


def load_lookups(events: DataFrame, tables: Iterable[LookupTable]) -> None:
    """Upsert events into the lookup tables in parallel."""
    run_in_parallel(
        events.sparkSession, [partial(table.upsert, events) for table in tables]
    )


def publish_history(events: DataFrame, topic: Topic) -> None:
    """Replay historical events to the topic, one JSON message per delivery."""
    topic.publish(
        to_topic_records(events, messages.encode_event(), "seq", "arrived_at"),
        maybe_sent=True,
    )


def load_buffer(
    spark: SparkSession, buffer_path: str, rejects: ParquetTable, own_save: bool = False
) -> DataFrame:
    """Return valid records from a directory of buffer files and quarantine the invalid ones.

    Set ``own_save`` if :func:`restore_buffer` wrote the files, so empty strings are real values.
    """
    records = materialize(
        buffer_csv.read_records(spark, buffer_path, own_save), "buffer-records"
    )
    rejects.append_missing(buffer_csv.filter_invalid_records(records))
    return buffer_csv.filter_valid_records(records)


def restore_buffer(
    saved_records: DataFrame, events: DataFrame, as_of: Time, output_path: str
) -> DataFrame:
    """Rebuild and save the buffer at ``as_of`` from unexpired saved records and new events.

    Returns the buffer rows with an ``origin`` column of ``saved`` or ``new``.
    """
    new_events = recent_events(events, as_of).filter(
        col("arrived_at") < require_hour(as_of)
    )
    tagged_dfs = [
        df.select(lit(origin).alias("origin"), *buffer_csv.RECORD_COLUMNS)
        for origin, df in {
            "saved": retain_recent(saved_records, as_of),
            "new": new_events,
        }.items()
    ]
    buffer = union_all(*tagged_dfs)
    buffer_csv.save_buffer(buffer, output_path)
    return buffer

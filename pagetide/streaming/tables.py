"""Tables updated incrementally from an event stream. Late events are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, max_by, when

from pagetide.files import Location
from pagetide.functions.stream_state import ROCKSDB_STATE_STORE_CONF
from pagetide.functions.times import get_time_range
from pagetide.operators.events import EVENT_KEY, union_all
from pagetide.operators.reports import late_events
from pagetide.operators.sessions import (
    SESSION_GAP,
    to_session_fragments,
    merge_sessions,
)
from pagetide.schemas import USER_DATES
from pagetide.session import run_in_parallel
from pagetide.sources.event_table import EventTable, history_to_event_rows
from pagetide.sources.tables import KeyLayout, ParquetTable, daily_partitioning
from pagetide.streaming.runner import MicroBatch, Progress, for_each_batch
from pagetide.workspace import cached

# A new deduplicated table's bucket count per hour scales with the core count, subject to a minimum.
_CORES_PER_BUCKET = 16
_MIN_BUCKETS = 4

_SESSION_KEY = ["user_name", "session_start", "session_end"]
_AMOUNT_COLUMNS = ["amount", "bot_amount"]


def late_events_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of events that arrived after their hourly window was finalized."""
    schema = (
        "seq bigint, event_hour timestamp, domain string, uri string, arrived_at timestamp, "
        "windows_missed int"
    )
    return ParquetTable(spark, path, schema, ["seq"], daily_partitioning("arrived_at"))


def route_late_events(
    events: DataFrame, target: str, late_target: str, progress: Progress
) -> None:
    """Append all events to the event table, and late events to a side table as well."""
    event_table = EventTable(events.sparkSession, target).create()
    late_table = late_events_table(events.sparkSession, late_target).create()

    def route_batch(batch: MicroBatch) -> None:
        writes = [
            lambda: batch.append_once(event_table, history_to_event_rows(batch.rows)),
            lambda: batch.append_once(late_table, late_events(batch.rows)),
        ]
        run_in_parallel(events.sparkSession, writes)

    for_each_batch(events, route_batch, progress)


def deduplicated_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table with one row per event, tagged with the last batch that delivered it."""
    metadata_ddl = (
        "last_seq bigint, deliveries bigint, batch_id bigint, event_hour timestamp"
    )
    num_buckets = max(
        spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET, _MIN_BUCKETS
    )
    layout = KeyLayout.of(Location(spark, path), ["uri"], num_buckets, "event_hour")
    return ParquetTable(spark, path, f"{USER_DATES}, {metadata_ddl}", EVENT_KEY, layout)


def deduplicate(events: DataFrame, target: str, progress: Progress) -> None:
    """Upsert one row per event, with its latest user name and its delivery count.

    The table is the only state. The event time is part of the key, so however late a duplicate
    arrives, only one bucket of one hourly partition is read and rewritten.
    """
    table = deduplicated_table(events.sparkSession, target).create()

    def upsert_batch(batch: MicroBatch) -> None:
        table.merge(batch.rows, partial(_merge_deliveries, batch_id=batch.id))

    deliveries = events.select(*EVENT_KEY, "event_hour", "user_name", "seq")
    for_each_batch(
        deliveries.withColumnRenamed("seq", "last_seq"), upsert_batch, progress
    )


def _merge_deliveries(stored: DataFrame, fresh: DataFrame, batch_id: int) -> DataFrame:
    # A stored row with this batch ID was written by a failed attempt and already holds the total.
    is_counted = F.max("batch_id") == batch_id
    total_deliveries = F.sum(coalesce("deliveries", lit(1)))
    return (
        union_all(fresh, stored)
        .groupBy(*EVENT_KEY, "event_hour")
        .agg(
            max_by("user_name", "last_seq").alias("user_name"),
            F.max("last_seq").alias("last_seq"),
            when(is_counted, F.max("deliveries"))
            .otherwise(total_deliveries)
            .alias("deliveries"),
        )
        .withColumn("batch_id", lit(batch_id).cast("bigint"))
    )


def page_count_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of distinct page counts per domain, as of batch ``batch_id``."""
    schema = (
        "domain string, page_count bigint, first_seen timestamp, last_seen timestamp, "
        "batch_id bigint"
    )
    return ParquetTable(spark, path, schema, ["domain"])


def count_domain_pages(events: DataFrame, target: str, progress: Progress) -> None:
    """Maintain an exact distinct page count for each domain.

    An exact count needs state for every page. The state is keyed by page, which spreads a skewed
    domain over all partitions, and stored in RocksDB, where a batch accesses only its own keys. It
    uses an aggregation, which unlike streaming deduplication combines duplicates before the shuffle.
    """
    table = page_count_table(events.sparkSession, target).create()
    # All rows in a batch get the same timestamp, even on retry, so min == max identifies a new page.
    timestamped_events = events.withColumn("batch_time", current_timestamp())
    updated_pages = timestamped_events.groupBy("domain", "uri").agg(
        (F.min("batch_time") == F.max("batch_time")).cast("bigint").alias("page_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )

    def update_counts(batch: MicroBatch) -> None:
        table.rewrite(partial(_merge_page_counts, pages=batch.rows, batch_id=batch.id))

    for_each_batch(
        updated_pages, update_counts, progress, "update", ROCKSDB_STATE_STORE_CONF
    )


def _merge_page_counts(stored: DataFrame, pages: DataFrame, batch_id: int) -> DataFrame:
    # A stored row with this batch ID was written by a failed attempt and already holds the total.
    prior_attempt_count = F.max(when(col("batch_id") == batch_id, col("page_count")))
    return (
        union_all(stored, pages)
        .groupBy("domain")
        .agg(
            coalesce(prior_attempt_count, F.sum("page_count")).alias("page_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("batch_id", lit(batch_id).cast("bigint"))
    )


def session_changelog_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the session changelog. A row with negative amounts retracts a superseded session."""
    schema = (
        "user_name string, session_start timestamp, session_end timestamp, amount bigint, "
        "bot_amount bigint, batch_id bigint"
    )
    return ParquetTable(
        spark,
        path,
        schema,
        [*_SESSION_KEY, "batch_id"],
        daily_partitioning("session_end"),
    )


def get_current_sessions(changes: DataFrame) -> DataFrame:
    """Sum changelog rows per session and drop fully retracted sessions."""
    totals = changes.groupBy(_SESSION_KEY).agg(
        *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    return totals.filter(col("amount") != 0)


def track_sessions(events: DataFrame, target: str, progress: Progress) -> None:
    """Sessionize events per creator. A late event may extend any session or merge two.

    Session windows in the state store would need a watermark, which drops late events. Instead,
    each batch is merged with the stored sessions it could affect, and only the changes are appended.
    """
    changelog = session_changelog_table(events.sparkSession, target).create()

    def compute_changes(fresh: DataFrame, batch_id: int) -> DataFrame:
        earliest_start, _ = get_time_range(fresh, "session_start")
        if earliest_start is None:
            return fresh
        lookback_start = earliest_start - SESSION_GAP
        is_candidate = (col("batch_id") < batch_id) & (
            col("session_end") >= lookback_start
        )
        recent_changes = changelog.read_between(lookback_start, None).filter(
            is_candidate
        )
        stored_sessions = get_current_sessions(
            recent_changes.join(fresh, "user_name", "left_semi")
        )
        retractions = stored_sessions.withColumns(
            {name: -col(name) for name in _AMOUNT_COLUMNS}
        )
        return get_current_sessions(
            merge_sessions(fresh.unionByName(stored_sessions)).unionByName(retractions)
        )

    def append_changes(batch: MicroBatch) -> None:
        with cached(merge_sessions(batch.rows)) as batch_sessions:
            changes = (
                compute_changes(batch_sessions, batch.id)
                if changelog.has_rows()
                else batch_sessions
            )
            batch.append_once(
                changelog, changes.withColumn("batch_id", lit(batch.id).cast("bigint"))
            )

    for_each_batch(to_session_fragments(events), append_changes, progress)

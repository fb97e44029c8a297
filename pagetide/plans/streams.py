"""Streaming reports and tables. Each plan runs its query over the currently available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.sources import report_tables
from pagetide.sources.dataset import Dataset
from pagetide.sources.lookups import create_lookups
from pagetide.sources.rolling_buffer import RollingBuffer
from pagetide.sources.store import Store
from pagetide.streaming import delivery, refresh, requests, tables, windows
from pagetide.streaming.runner import Progress
from pagetide.workspace import new_target


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report 1, emitting each hourly window once, an hour after it ends."""
    target, config = _new_stream_locations(spark)
    windows.count_hours(Dataset(spark, data_dir).event_stream(), target, config)
    return report_tables.hourly_counts_table(spark, target).create().read()


def stream_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report 1 with an event-time watermark, restarting the query between daily loads."""
    target, config = _new_stream_locations(spark)
    table = report_tables.hourly_counts_table(spark, target).create()
    windows.replay_daily(Dataset(spark, data_dir).events(), target, config.folder)
    return table.read()


def stream_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report 2: bot-created pages per domain in a six-hour window sliding hourly."""
    target, config = _new_stream_locations(spark)
    windows.count_bots(Dataset(spark, data_dir).event_stream(), target, config)
    return report_tables.bot_counts_table(spark, target).create().read()


def stream_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report 3: the top 20 creators and their titles in a six-hour window sliding hourly."""
    target, config = _new_stream_locations(spark)
    refresh.report_top_creators(Dataset(spark, data_dir).event_stream(), target, config)
    return report_tables.top_creators_table(spark, target).read()


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three reports as JSON each time the stream advances to a new hour."""
    target, config = _new_stream_locations(spark)
    refresh.refresh_reports(Dataset(spark, data_dir).event_stream(), target, config)
    return report_tables.snapshot_table(spark, target).read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived after their hour was finalized, with a count of missed windows."""
    target, config = _new_stream_locations(spark)
    events = Dataset(spark, data_dir).event_stream()
    tables.route_late_events(events, f"{target}/events", f"{target}/late", config)
    return tables.late_events_table(spark, f"{target}/late").read()


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of the eight-hour rolling buffer after the stream finishes."""
    target, config = _new_stream_locations(spark)
    refresh.keep_buffer(Dataset(spark, data_dir).event_stream(), target, config)
    buffer = RollingBuffer(spark, target).read()
    return buffer.withColumn("seq", col("seq.offset")).drop("arrived_at")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events with no time bound, keeping the latest user name and a delivery count."""
    target, config = _new_stream_locations(spark)
    tables.deduplicate(Dataset(spark, data_dir).event_stream(), target, config)
    return (
        tables.deduplicated_table(spark, target).read().drop("batch_id", "event_hour")
    )


def stream_domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of distinct pages per domain (queries 1 and 3)."""
    target, config = _new_stream_locations(spark)
    tables.count_domain_pages(Dataset(spark, data_dir).event_stream(), target, config)
    return tables.page_count_table(spark, target).read().drop("batch_id")


def stream_creator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by creator and return the current sessions."""
    target, config = _new_stream_locations(spark)
    tables.track_sessions(Dataset(spark, data_dir).event_stream(), target, config)
    return tables.get_current_sessions(
        tables.session_changelog_table(spark, target).read()
    )


def stream_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of page-by-id requests from the stored lookup table."""
    dataset = Dataset(spark, data_dir)
    target, config = _new_stream_locations(spark)
    store = Store(spark, f"{target}-store")
    create_lookups(
        spark, store.folder, {"page_uris": dataset.table("stored_page_uris")}
    )
    requests.answer_page_requests(dataset.stream("api_requests"), store, target, config)
    return requests.page_answers_table(spark, target).read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests from the stored tables and return each query's full result."""
    dataset = Dataset(spark, data_dir)
    target, config = _new_stream_locations(spark)
    store = Store(spark, f"{target}-store")
    create_lookups(spark, store.folder, dataset.stored_lookups())
    store.snapshots().seed(dataset.table("report_snapshots"))
    requests.serve_requests(dataset.stream("api_requests"), store, target, config)
    return requests.read_latest_answers(spark, target)


def stream_feed_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching topic records for each feed event whose join window has closed.

    A count of 0 means the producer lost the event.
    """
    dataset = Dataset(spark, data_dir)
    target, config = _new_stream_locations(spark)
    lines = dataset.stream("feed_lines")
    records = dataset.stream("topic_records")
    delivery.watch_delivery(lines, records, target, config)
    return delivery.read_matches(spark, target)


def _new_stream_locations(spark: SparkSession) -> tuple[str, Progress]:
    base_dir = new_target(spark, "stream")
    return f"{base_dir}/output", Progress(f"{base_dir}/progress")

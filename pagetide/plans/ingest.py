"""Event ingestion: the producer, the consumer, and their batch counterparts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagetide.jobs import loading
from pagetide.operators.events import union_all
from pagetide.operators.messages import OK, RECORD_KEY
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources.dataset import Dataset
from pagetide.sources.event_table import (
    history_to_event_rows,
    events_with_offset,
    get_topic_events,
)
from pagetide.sources.store import Store
from pagetide.sources.topic import FolderTopic
from pagetide.streaming import consumer, end_to_end, producer
from pagetide.streaming.runner import Progress
from pagetide.workspace import new_target


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer to publish well-formed feed payloads, and return the topic's messages."""
    store, stream_config = _create_store(spark)
    topic = FolderTopic(spark, f"{store.folder}/topic").create()
    lines = Dataset(spark, data_dir).stream("feed_lines")
    producer.produce(lines, topic, store.rejected_lines(), stream_config)
    return _read_messages(topic, "line_id")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history to a topic as nested JSON and return the topic's messages."""
    topic = FolderTopic(spark, new_target(spark, "topic"))
    loading.publish_history(Dataset(spark, data_dir).events(), topic)
    return _read_messages(topic, "seq").drop("topic")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the event table and return the ingested events."""
    store, stream_config = _create_store(spark)
    consumer.ingest(
        Dataset(spark, data_dir).stream("topic_records"), store, stream_config
    )
    return get_topic_events(store.events().read())


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic records and return the rejection reason for each."""
    store, _ = _create_store(spark)
    quarantine_table = store.rejected_records()
    loading.quarantine_records(
        Dataset(spark, data_dir).table("topic_records"), quarantine_table
    )
    return quarantine_table.read().select(*RECORD_KEY, "reason")


def fanout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the buffer and the four lookup tables, and return the lookup rows."""
    data = Dataset(spark, data_dir)
    store, stream_config = _create_store(spark)
    consumer.fan_out(
        data.stream("topic_records"), store, stream_config, data.stored_lookups()
    )
    return store.lookup_rows()


def consumer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full consumer and return its output table row counts and latest reports."""
    data = Dataset(spark, data_dir)
    store, stream_config = _create_store(spark)
    consumer.run_consumer(
        data.stream("topic_records"), store, stream_config, data.stored_lookups()
    )
    return store.status()


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed directly into the event table and return the status of each data line."""
    store, _ = _create_store(spark)
    event_table = store.events()
    quarantine_table = store.rejected_lines()
    loading.load_feed(
        Dataset(spark, data_dir).table("feed_lines"), event_table, quarantine_table
    )
    accepted = events_with_offset(event_table.read(), "line_id").withColumn(
        "status", lit(OK)
    )
    rejected = quarantine_table.read().select("line_id", col("reason").alias("status"))
    return union_all(accepted, rejected).select("line_id", "status", *EVENT_COLUMNS)


def topic_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full topic replay into a copy of the event history and return the inserted events."""
    data = Dataset(spark, data_dir)
    store, _ = _create_store(spark)
    event_table = store.events()
    event_table.seed(history_to_event_rows(data.events()))
    loading.merge_replay(
        data.table("topic_records"), event_table, store.rejected_records()
    )
    return get_topic_events(event_table.read()).select(*EVENT_COLUMNS, *RECORD_KEY)


def feed_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from the raw feed to the exported page counts per user."""
    lines = Dataset(spark, data_dir).stream("feed_lines")
    return end_to_end.run_pipeline(lines, new_target(spark, "chain"))


def _create_store(spark: SparkSession) -> tuple[Store, Progress]:
    store_path = new_target(spark, "store")
    return Store(spark, store_path), Progress(f"{store_path}/progress")


def _read_messages(topic: FolderTopic, offset_alias: str) -> DataFrame:
    message = col("msg_value").cast("string").alias("message")
    return topic.read().select(col("msg_offset").alias(offset_alias), "topic", message)

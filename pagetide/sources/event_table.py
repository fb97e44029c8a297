"""The event table, which stores every valid delivery, partitioned by event hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pagetide.functions.arguments import Time, require_time
from pagetide.operators.events import in_time_range, numbered_seq, topic_seq
from pagetide.schemas import EVENT, EVENT_COLUMNS
from pagetide.sources.tables import EVENT_HOUR_PARTITIONING, ParquetTable

HISTORY = "history"
FEED = "feed"
TOPIC = "topic"

# Source metadata for a delivery. The offset is the topic offset, feed line ID or history seq.
ORIGIN_COLUMNS = ("source", "source_partition", "source_offset")
ORIGIN_SCHEMA = "source string, source_partition int, source_offset bigint"

_SCHEMA = f"{ORIGIN_SCHEMA}, arrived_at timestamp, {EVENT}"


class EventTable(ParquetTable):
    """Deliveries from the history, the feed or the topic, keyed by source, partition and offset."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, ORIGIN_COLUMNS, EVENT_HOUR_PARTITIONING)

    def events(self) -> DataFrame:
        """Read all events with the schema that the operators expect."""
        return _with_seq(self.read())

    def events_between(self, start: Time, end: Time) -> DataFrame:
        """Read events from ``start`` to ``end`` inclusive, pruning other hourly partitions."""
        partition_rows = self.read_between(require_time(start), require_time(end))
        return _with_seq(in_time_range(partition_rows, start, end))


def history_to_event_rows(events: DataFrame) -> DataFrame:
    """Convert history events to event table rows."""
    return _with_origin(events, HISTORY, lit(0), col("seq"))


def feed_to_event_rows(events: DataFrame) -> DataFrame:
    """Convert feed events to event table rows."""
    return _with_origin(events, FEED, lit(0), col("line_id"))


def topic_to_event_rows(events: DataFrame) -> DataFrame:
    """Convert topic events to event table rows."""
    return _with_origin(events, TOPIC, col("msg_partition"), col("msg_offset"))


def events_with_offset(rows: DataFrame, offset_column: str) -> DataFrame:
    """Select stored history or feed events, with the source offset aliased to ``offset_column``."""
    return rows.select(col("source_offset").alias(offset_column), *EVENT_COLUMNS)


def get_topic_events(rows: DataFrame) -> DataFrame:
    """Return the stored topic events with their message partition and offset."""
    return rows.filter(col("source") == TOPIC).select(
        col("source_partition").alias("msg_partition"),
        col("source_offset").alias("msg_offset"),
        *EVENT_COLUMNS,
    )


def _with_origin(
    events: DataFrame, source: str, partition: Column, offset: Column
) -> DataFrame:
    return events.withColumns(
        dict(zip(ORIGIN_COLUMNS, (lit(source), partition, offset)))
    )


def _with_seq(rows: DataFrame) -> DataFrame:
    topic_seq_expr = topic_seq("arrived_at", "source_partition", "source_offset")
    seq = when(col("source") == TOPIC, topic_seq_expr).otherwise(
        numbered_seq("source_offset")
    )
    return rows.withColumn("seq", seq)

"""The report buffer: a rolling window of the last eight hours of events."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from pagetide.files import Location
from pagetide.functions.stream_state import (
    MAX_WATERMARK_CONF,
    ROCKSDB_STATE_STORE_CONF,
    with_arrival_time_expiry,
)
from pagetide.functions.times import hours
from pagetide.operators.events import BUFFER_HOURS, stored_seq
from pagetide.schemas import STORED_SEQ
from pagetide.session import configure
from pagetide.sources.tables import EVENT_HOUR_PARTITIONING, ParquetTable

# A short run may end before background maintenance compacts the state or snapshots the changelog.
_ROCKSDB_COMPACTION_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}

_BUFFER_SCHEMA = (
    f"seq {STORED_SEQ}, arrived_at timestamp, event_time timestamp, domain string, "
    "page_title string, user_name string, user_id bigint, is_bot boolean, event_hour timestamp"
)
# Report progress is tracked with one empty marker file per hour, so that updates are atomic.
_CLOCK_FORMAT = "%Y-%m-%d/%H"


def buffer_settings(is_long_running: bool) -> dict[str, str]:
    """Return the Spark settings for a streaming query that maintains a buffer.

    Few state versions are retained, because older ones still contain expired hours.
    """
    settings = (
        MAX_WATERMARK_CONF
        | ROCKSDB_STATE_STORE_CONF
        | {"spark.sql.streaming.minBatchesToRetain": "4"}
    )
    return settings if is_long_running else settings | _ROCKSDB_COMPACTION_SETTINGS


def select_buffer_columns(events: DataFrame) -> DataFrame:
    """Project ``events`` onto the buffer schema."""
    return events.withColumn("seq", stored_seq(events)).select(
        StructType.fromDDL(_BUFFER_SCHEMA).names
    )


def buffer_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a Parquet-backed buffer, partitioned by event hour, whose rows never expire."""
    return ParquetTable(spark, path, _BUFFER_SCHEMA, ["seq"], EVENT_HOUR_PARTITIONING)


class RollingBuffer:
    """An event buffer backed by a streaming state store, which evicts each hour as it expires.

    The state is checkpointed with the query's progress, so eviction also works across restarts.
    ``path`` stores only the checkpoint location and the last hour that reports were generated for.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self._clock = Location(spark, path) / "clock"
        self._checkpoint = Location(spark, path) / "checkpoint-path"

    def hold(self, events: DataFrame, checkpoint: str) -> DataFrame:
        """Build the stream that buffers ``events``. Run it in update mode with :func:`buffer_settings`.

        Each micro-batch contains the new events, plus a row with a null ``seq`` per arrival hour.
        """
        if self._checkpoint.read_text() != checkpoint:
            self._checkpoint.write_text(checkpoint)
        rows = select_buffer_columns(events).withColumn(
            "expiry", col("event_hour") + hours(BUFFER_HOURS)
        )
        # Unlike streaming deduplication, an aggregation combines heartbeat rows and duplicates
        # before the shuffle.
        buffered = (
            with_arrival_time_expiry(rows, "expiry", events)
            .groupBy(rows.columns)
            .count()
        )
        return buffered.withColumn("arrived_at", coalesce("arrived_at", "expiry"))

    def read(self) -> DataFrame:
        """Read the buffered events from the state store as of the last committed batch."""
        checkpoint = self._checkpoint.read_text()
        if not (
            checkpoint and Location(self.spark, f"{checkpoint}/commits").holds("[0-9]*")
        ):
            return self.spark.createDataFrame([], _BUFFER_SCHEMA)
        return _extract_buffered_events(self._state())

    def with_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct events from an in-progress :meth:`hold` batch and the prior state."""
        new_events = _extract_buffered_events(batch)
        if not batch_id:
            return new_events
        return new_events.unionByName(
            _extract_buffered_events(self._state(batchId=batch_id - 1))
        ).distinct()

    def hour(self) -> datetime | None:
        """Return the latest hour recorded by :meth:`advance`, or ``None`` if there is none."""
        for day in reversed(self._clock.names("[0-9]*")):
            if hour_markers := (self._clock / day).names("[0-9]*"):
                latest = datetime.strptime(f"{day}/{hour_markers[-1]}", _CLOCK_FORMAT)
                return latest.replace(tzinfo=timezone.utc)
        return None

    def advance(self, hour: datetime) -> None:
        """Record that reports have been generated up to ``hour``."""
        (self._clock / hour.strftime(_CLOCK_FORMAT)).mark()

    def _state(self, **options: int) -> DataFrame:
        state = self.spark.read.load(
            self._checkpoint.read_text(), "statestore", **options
        )
        return state.select("key.*")


def _extract_buffered_events(state_rows: DataFrame) -> DataFrame:
    return select_buffer_columns(state_rows.filter(col("seq").isNotNull()))

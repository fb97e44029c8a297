"""Run checkpointed streaming queries with idempotent micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.files import Location
from pagetide.operators.events import union_all
from pagetide.session import configure, run_in_parallel, overridden
from pagetide.sources.dataset import MAX_BATCH_BYTES
from pagetide.sources.tables import ParquetTable
from pagetide.workspace import cached, temporary_tables

# Spark cleans up old state files once a minute, so a short scheduled run would end before cleanup.
_STATE_CLEANUP_SETTINGS = {"spark.sql.streaming.stateStore.maintenanceInterval": "1s"}


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With a trigger interval such as ``every="1 minute"``, the query runs until stopped. Without one,
    it processes the available input and terminates. Jobs that sort their backlog then process it in
    batches of ``batch_bytes``. ``wait`` receives the query, which is stopped when ``wait`` returns.
    """

    folder: str
    every: str | None = None
    batch_bytes: int = MAX_BATCH_BYTES
    wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. ``is_retry`` means an earlier attempt may have written output."""

    rows: DataFrame
    id: int
    is_retry: bool

    def append_once(self, table: ParquetTable, df: DataFrame) -> None:
        """Idempotently append rows derived from this batch. Only retries need to read the table."""
        if self.is_retry:
            table.append_missing(df)
        else:
            table.append(df)


BatchStep = Callable[[MicroBatch], None]


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress: Progress,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Start a streaming query with ``settings`` as config overrides and wait for it to finish."""
    trigger = (
        {"processingTime": progress.every} if progress.every else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", progress.checkpoint).trigger(**trigger)
    cleanup_settings = {} if progress.every else _STATE_CLEANUP_SETTINGS
    with overridden(configure(spark), {**cleanup_settings, **(settings or {})}):
        query = writer.start()
    try:
        progress.wait(query)
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    step: BatchStep,
    progress: Progress,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run ``step`` on every micro-batch. An uncommitted batch is retried on restart."""
    started_marker = Location(stream.sparkSession, progress.folder) / "started"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = started_marker.read_text() == str(batch_id)
        if not is_retry:
            started_marker.write_text(str(batch_id))
        with temporary_tables():
            step(MicroBatch(batch_df, batch_id, is_retry))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_stream(stream.sparkSession, writer, progress, settings)


def multiplex_streams(
    branches: Sequence[tuple[DataFrame, BatchStep]],
) -> tuple[DataFrame, BatchStep]:
    """Combine several (stream, step) pairs into one so that they share a checkpoint."""
    names = [f"branch_{index}" for index in range(len(branches))]
    streams, steps = zip(*branches)

    def process_branches(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            # Populate the cache so that a stateful branch is computed once, not by concurrent jobs.
            batch_df.count()
            branch_batches = [
                replace(batch, rows=batch_df.dropna(subset=n).select(f"{n}.*"))
                for n in names
            ]
            run_in_parallel(
                batch_df.sparkSession, list(map(partial, steps, branch_batches))
            )

    nested_streams = (
        stream.select(struct("*").alias(name)) for stream, name in zip(streams, names)
    )
    return union_all(*nested_streams), process_branches

"""Consume topic records into the event table, lookup tables and reports."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

from pagetide.functions.arguments import require_hour
from pagetide.functions.times import floor_to_hour, get_time_range
from pagetide.operators.messages import (
    RECORD_KEY,
    decode_records,
    filter_rejected,
    topic_events,
)
from pagetide.session import run_in_parallel
from pagetide.sources.event_table import topic_to_event_rows
from pagetide.sources.lookups import LookupTable, create_lookups
from pagetide.sources.rolling_buffer import select_buffer_columns, buffer_settings
from pagetide.sources.store import Store
from pagetide.sources.tables import ParquetTable, daily_partitioning
from pagetide.streaming.refresh import make_refresh_step, make_snapshot_publisher
from pagetide.streaming.runner import (
    MicroBatch,
    Progress,
    BatchStep,
    for_each_batch,
    multiplex_streams,
)
from pagetide.workspace import cached, materialize

# Tracks consumed records: ``offsets`` is a bitmap with one bit per offset in the block.
_CONSUMED_OFFSETS_SCHEMA = (
    "partition int, block bigint, offsets bigint, hour timestamp, batch_id bigint"
)
_OFFSET_BLOCK_KEY = ("partition", "block", "hour", "batch_id")

InitialLookups = Mapping[str, DataFrame] | None


def ingest(records: DataFrame, store: Store, progress: Progress) -> None:
    """Append all valid events in a record stream to the event table, including late events."""
    ingest_step = _make_ingest_step([_make_archive_step(store)], store, progress)
    for_each_batch(decode_records(records), ingest_step, progress)


def fan_out(
    records: DataFrame,
    store: Store,
    progress: Progress,
    initial_lookups: InitialLookups = None,
    arrival_order: Column | None = None,
) -> None:
    """Write each event to the buffer and the four lookup tables seeded from ``initial_lookups``."""
    steps = [_make_buffer_step(store), *_make_upsert_steps(store, initial_lookups)]
    ingest_step = _make_ingest_step(steps, store, progress, arrival_order)
    for_each_batch(decode_records(records), ingest_step, progress)


def run_consumer(
    records: DataFrame,
    store: Store,
    progress: Progress,
    initial_lookups: InitialLookups = None,
    keep_events: bool = False,
) -> None:
    """Maintain the lookup tables and rolling buffer, and publish hourly reports.

    If ``keep_events`` is set, also write to the event table so reports can be rebuilt later.
    """
    steps = _make_upsert_steps(store, initial_lookups)
    if keep_events:
        steps.append(_make_archive_step(store))
    decoded_df = decode_records(records)
    buffer = store.buffer()
    buffered_df = buffer.hold(topic_events(decoded_df), progress.checkpoint)
    refresh_step = make_refresh_step(
        buffer, make_snapshot_publisher(store.snapshots().create())
    )
    stream, step = multiplex_streams(
        [
            (decoded_df, _make_ingest_step(steps, store, progress)),
            (buffered_df, refresh_step),
        ]
    )
    for_each_batch(
        stream, step, progress, "update", buffer_settings(bool(progress.every))
    )


def _make_ingest_step(
    steps: Sequence[BatchStep],
    store: Store,
    progress: Progress,
    arrival_order: Column | None = None,
) -> BatchStep:
    """Build a step that quarantines invalid decoded records and passes events to all ``steps``.

    Records read more than once are deduplicated. Duplicates share a ``msg_time``, so each batch is
    only checked against records consumed within its own time range. This is exact and, unlike
    streaming deduplication, needs neither unbounded state nor a watermark that drops rows.

    ``arrival_order`` overrides the default ordering by time, partition and offset.
    """
    spark = store.spark
    rejects_table = store.rejected_records().create()
    path = f"{progress.folder}/consumed"
    consumed = ParquetTable(
        spark,
        path,
        _CONSUMED_OFFSETS_SCHEMA,
        _OFFSET_BLOCK_KEY,
        daily_partitioning("hour"),
    )

    def process_batch(batch: MicroBatch) -> None:
        with _deduplicate_records(batch, consumed) as new_records:
            events = topic_events(new_records)
            if arrival_order is not None:
                events = events.withColumn("seq", arrival_order)
            writes = [
                *(partial(step, replace(batch, rows=events)) for step in steps),
                partial(batch.append_once, rejects_table, filter_rejected(new_records)),
                partial(consumed.append, _to_offset_bitmaps(new_records, batch.id)),
            ]
            run_in_parallel(spark, writes)

    return process_batch


@contextmanager
def _deduplicate_records(
    batch: MicroBatch, consumed: ParquetTable
) -> Iterator[DataFrame]:
    """Yield the batch's distinct records not seen in earlier batches, materialized for reuse."""
    with cached(batch.rows.distinct()) as records:
        min_time, max_time = get_time_range(records, "msg_time")
        if min_time is not None and consumed.has_rows():
            in_range = col("hour").between(require_hour(min_time), max_time)
            seen_offsets = (
                consumed.read_between(min_time, max_time)
                .filter(in_range)
                .filter(f"batch_id < {batch.id}")
            )
            partition, block, bitmask = _offset_bitmap_columns()
            same_block = (partition == col("partition")) & (block == col("block"))
            is_duplicate = same_block & (bitmask.bitwiseAND(col("offsets")) != 0)
            if (
                not records.select(*RECORD_KEY)
                .join(seen_offsets, is_duplicate, "left_semi")
                .isEmpty()
            ):
                yield materialize(
                    records.join(seen_offsets, is_duplicate, "left_anti"), "new-records"
                )
                return
        yield records


def _offset_bitmap_columns() -> tuple[Column, Column, Column]:
    """Return columns for a record's partition, 64-offset block and bitmask within that block."""
    offset = col("msg_offset")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(offset, 64).cast("int")
    )
    return col("msg_partition"), shiftright(offset, 6), bitmask


def _to_offset_bitmaps(records: DataFrame, batch_id: int) -> DataFrame:
    partition, block, bitmask = _offset_bitmap_columns()
    group_keys = partition.alias("partition"), block.alias("block")
    grouped = records.groupBy(*group_keys, floor_to_hour("msg_time").alias("hour"))
    bitmaps_df = grouped.agg(bit_or(bitmask).alias("offsets"))
    return bitmaps_df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _make_buffer_step(store: Store) -> BatchStep:
    table = store.written_buffer().create()
    return lambda batch: batch.append_once(table, select_buffer_columns(batch.rows))


def _make_archive_step(store: Store) -> BatchStep:
    table = store.events().create()
    return lambda batch: batch.append_once(table, topic_to_event_rows(batch.rows))


def _make_upsert_steps(
    store: Store, initial_lookups: InitialLookups
) -> list[BatchStep]:
    # Upserts are idempotent, so retries need no special handling.
    def upsert(table: LookupTable, batch: MicroBatch) -> None:
        table.put(batch.rows)

    tables = create_lookups(store.spark, store.folder, initial_lookups)
    return [partial(upsert, table) for table in tables.values()]

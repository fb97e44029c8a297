"""The four lookup tables: keyed projections of the events, one per access pattern.

A table has one row per key, and writing a key again replaces its row. There are two write modes:

* :meth:`LookupTable.upsert` checks against the existing rows, so it never adds a duplicate key.
* :meth:`LookupTable.put` checks only when events are replayed. Otherwise it appends, so the cost
  of a micro-batch is independent of the table size. If a new event repeats an existing key, it is
  deduplicated on read until :meth:`LookupTable.compact` removes the duplicate.

The three set tables are hash-bucketed by lookup key, and ``user_dates`` is partitioned by day.
A skewed bucket is split across multiple tasks and files.

The ``is_new`` flag marks keys that were not in the seed data, so finding new rows needs no join.
"""

import json
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, max_by, struct, when

from pagetide import schemas
from pagetide.files import Location
from pagetide.operators.events import EVENT_KEY, stored_seq, union_all
from pagetide.session import run_in_parallel
from pagetide.sources.tables import KeyLayout, ParquetTable, daily_partitioning

_SETS = {
    "domain_pages": (schemas.DOMAIN_PAGES, ("domain", "uri")),
    "user_pages": (schemas.USER_PAGES, ("user_id", "uri")),
    "page_uris": (schemas.PAGE_URIS, ("page_id", "uri")),
}
LOOKUP_NAMES = (*_SETS, "user_dates")

# A new table gets one bucket per core of the cluster that creates it, subject to this minimum.
MIN_BUCKETS = 8


class LookupTable:
    """A table of unique keys. A lookup scans only the key's bucket, whose files are key-sorted."""

    def __init__(self, files: ParquetTable):
        self.files = files
        self.key = files.key
        self._offsets = Location(files.spark, f"{files.folder.path}.offsets")

    def seed(self, stored: DataFrame, keep_repeats: bool = False) -> None:
        """Seed a new table from ``stored``. Does nothing if the table is already initialized.

        ``keep_repeats`` avoids a shuffle by deferring deduplication to read time.
        """
        self.files.seed(self._seed_rows(stored if keep_repeats else stored.distinct()))

    def upsert(self, events: DataFrame) -> None:
        self.files.append_missing(self._one_per_key(self._rows_of(events)))

    def put(self, events: DataFrame) -> None:
        if self._note_offsets(events):
            self.upsert(events)
        else:
            self.files.append(self._one_per_key(self._rows_of(events)))

    def read(self) -> DataFrame:
        """Return one row per key. Filters on key columns are pushed below the deduplication."""
        return self._one_per_key(self.files.read())

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Like :meth:`read`, but scan only the buckets that can contain ``keys``."""
        return self._one_per_key(self.files.read_matching(keys))

    def compact(self) -> list[str]:
        """Compact and deduplicate partitions that have too many files, and return their names."""
        return self.files.compact(transform=self._one_per_key)

    def _note_offsets(self, events: DataFrame) -> bool:
        """Record the highest offset per source partition and return whether this is a replay."""
        seq = stored_seq(events)
        offset_ranges = events.groupBy(seq["partition"].cast("string")).agg(
            F.min(seq["offset"]), F.max(seq["offset"])
        )
        max_offsets = json.loads(self._offsets.read_text() or "{}")
        is_replay = False
        for partition, first_offset, last_offset in offset_ranges.collect():
            is_replay |= (
                partition in max_offsets and first_offset <= max_offsets[partition]
            )
            max_offsets[partition] = max(
                last_offset, max_offsets.get(partition, last_offset)
            )
        self._offsets.write_text(json.dumps(max_offsets))
        return is_replay

    def _seed_rows(self, stored: DataFrame) -> DataFrame:
        return stored.withColumn("is_new", lit(False))

    def _rows_of(self, events: DataFrame) -> DataFrame:
        return events.withColumn("is_new", lit(True)).select(self.files.columns)

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(bool_and("is_new").alias("is_new"))


class UserDatesTable(LookupTable):
    """Timestamped page creations per user, each with the user name from its latest delivery.

    Rows store their ``seq``, so writes are idempotent and the latest name wins regardless of write
    order. Seeded rows have a ``seq`` of all nulls, which sorts before that of any event.
    """

    def upsert(self, events: DataFrame) -> None:
        def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
            return self._one_per_key(updates.unionByName(stored))

        self.files.merge(self._rows_of(events), merge_latest)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Like :meth:`read`, but scan only the daily partitions that overlap the time range."""
        return self._one_per_key(self.files.read_between(start, end))

    def _seed_rows(self, stored: DataFrame) -> DataFrame:
        null_seq = struct(lit(None), lit(None), lit(None)).cast(schemas.STORED_SEQ)
        metadata_columns = {"seq": null_seq, "seeded_name": col("user_name")}
        return super()._seed_rows(stored.withColumns(metadata_columns))

    def _rows_of(self, events: DataFrame) -> DataFrame:
        metadata_columns = {
            "seq": stored_seq(events),
            "seeded_name": lit(None).cast("string"),
        }
        return super()._rows_of(events.withColumns(metadata_columns))

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(
            max_by("user_name", "seq").alias("user_name"),
            F.max("seq").alias("seq"),
            F.max("seeded_name").alias("seeded_name"),
            bool_and("is_new").alias("is_new"),
        )


def with_upsert_outcome(user_dates: DataFrame) -> DataFrame:
    """Label each row ``inserted``, ``updated`` or ``unchanged`` relative to the seed data."""
    outcome = (
        when(col("is_new"), "inserted")
        .when(col("seeded_name").eqNullSafe(col("user_name")), "unchanged")
        .otherwise("updated")
    )
    return user_dates.select(
        "user_id", "event_time", "uri", "user_name", outcome.alias("outcome")
    )


def union_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lookup tables, adding ``table_name`` and a string ``lookup_key`` to each row."""
    labeled_tables = [
        rows.withColumn("table_name", lit(name)).withColumn(
            "lookup_key",
            col(_SETS[name][1][0] if name in _SETS else "user_id").cast("string"),
        )
        for name, rows in lookups.items()
    ]
    return union_all(*labeled_tables).select(
        "table_name", "lookup_key", "uri", "event_time", "user_name"
    )


def open_lookup(spark: SparkSession, folder: str, name: str) -> LookupTable:
    """Open the lookup table ``name`` under ``folder``."""
    path = f"{folder}/{name}"
    if name in _SETS:
        schema, key = _SETS[name]
        num_buckets = max(spark.sparkContext.defaultParallelism, MIN_BUCKETS)
        layout = KeyLayout.of(Location(spark, path), key[:1], num_buckets)
        return LookupTable(
            ParquetTable(spark, path, f"{schema}, is_new boolean", key, layout, key)
        )
    schema = f"{schemas.USER_DATES}, seq {schemas.STORED_SEQ}, seeded_name string, is_new boolean"
    layout = daily_partitioning("event_time")
    return UserDatesTable(
        ParquetTable(spark, path, schema, EVENT_KEY, layout, sort_by=["event_time"])
    )


def open_lookups(spark: SparkSession, folder: str) -> dict[str, LookupTable]:
    """Open all four lookup tables under ``folder``, keyed by name."""
    return {name: open_lookup(spark, folder, name) for name in LOOKUP_NAMES}


def create_lookups(
    spark: SparkSession, folder: str, stored: Mapping[str, DataFrame] | None = None
) -> dict[str, LookupTable]:
    """Create or open the four tables for writing, seeding new ones from ``stored`` if given."""
    tables = open_lookups(spark, folder)
    for table in tables.values():
        table.files.create()
    seed_actions = [
        partial(tables[name].seed, rows, keep_repeats=True)
        for name, rows in (stored or {}).items()
    ]
    run_in_parallel(spark, seed_actions)
    return tables

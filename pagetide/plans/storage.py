"""Plans that write and maintain persisted tables: lookups, the event table and saved buffers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from pagetide.functions.arguments import Time
from pagetide.functions.values import title_from_uri
from pagetide.jobs import answering, loading, repairing, reporting
from pagetide.operators.requests import KEY_LOOKUP_QUERIES
from pagetide.plans.defaults import (
    BUFFER_RESTARTED_AT,
    BUFFER_SAVED_AT,
    RANGE_END,
    RANGE_START,
)
from pagetide.sources.buffer_csv import unpack_files
from pagetide.sources.dataset import Dataset
from pagetide.sources.event_table import (
    EventTable,
    history_to_event_rows,
    events_with_offset,
)
from pagetide.sources.lookups import create_lookups, open_lookup, with_upsert_outcome
from pagetide.sources.quarantine import rejected_csv_records
from pagetide.sources.report_tables import snapshot_table
from pagetide.sources.store import Store
from pagetide.workspace import new_target


def upsert_domain_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the lookup table of pages by domain."""
    return _upsert(spark, data_dir, "domain_pages")


def upsert_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the lookup table of pages by user id."""
    return _upsert(spark, data_dir, "user_pages")


def upsert_page_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the lookup table of URIs by page id."""
    return _upsert(spark, data_dir, "page_uris")


def upsert_user_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the table of timestamped pages by user, keeping the latest user name."""
    return with_upsert_outcome(_upsert(spark, data_dir, "user_dates"))


def keyed_lookup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load events into the lookup tables, then look up every requested key."""
    dataset = Dataset(spark, data_dir)
    stored = {
        name: dataset.table(f"stored_{name}") for name, _ in KEY_LOOKUP_QUERIES.values()
    }
    tables = create_lookups(spark, new_target(spark, "lookups"), stored)
    for batch in loading.split_into_increments(dataset.events()):
        loading.load_lookups(batch, [tables[name] for name in stored])
    return answering.look_up_requested(dataset.table("api_requests"), tables)


def lookup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the lookup tables and return the backfilled rows and unresolved gaps."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, new_target(spark, "lookups"))
    create_lookups(spark, store.folder, dataset.stored_lookups())
    return repairing.repair_lookups(dataset.events(), store)


def stored_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode page titles from the stored URIs, since the table does not store titles."""
    pages = Dataset(spark, data_dir).table("stored_domain_pages")
    return pages.withColumn("page_title", title_from_uri(col("uri")))


def event_range_scan(
    spark: SparkSession, data_dir: str, start: Time = RANGE_START, end: Time = RANGE_END
) -> DataFrame:
    """Write the event history partitioned by hour and read a time range with partition pruning."""
    table = _create_event_table(spark)
    table.append(history_to_event_rows(Dataset(spark, data_dir).events()))
    return events_with_offset(table.events_between(start, end), "seq")


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the event history incrementally, then compact and summarize each hourly partition."""
    table = _create_event_table(spark)
    loading.append_in_increments(Dataset(spark, data_dir).events(), table)
    table.compact()
    return (
        events_with_offset(table.read(), "seq")
        .groupBy("event_hour")
        .agg(
            count("*").alias("amount"),
            count_distinct("uri").alias("pages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived buffer files and read them as CSV, quarantining invalid records."""
    base_dir = new_target(spark, "saved-buffer")
    unpack_files(Dataset(spark, data_dir).table("buffer_files"), f"{base_dir}/files")
    quarantine = rejected_csv_records(spark, f"{base_dir}/rejects")
    return loading.load_buffer(spark, f"{base_dir}/files", quarantine)


def buffer_restore(
    spark: SparkSession, data_dir: str, as_of: Time = BUFFER_RESTARTED_AT
) -> DataFrame:
    """Restore the report buffer from its saved files and the events that arrived since."""
    events = Dataset(spark, data_dir).events()
    target = new_target(spark, "restored-buffer")
    return loading.restore_buffer(csv_scan(spark, data_dir), events, as_of, target)


def buffer_reports(
    spark: SparkSession, data_dir: str, as_of: Time = BUFFER_SAVED_AT
) -> DataFrame:
    """Publish the three reports using only the saved buffer files."""
    table = snapshot_table(spark, new_target(spark, "report-snapshots"))
    return reporting.publish_buffer_reports(
        csv_scan(spark, data_dir), as_of, table
    ).drop("as_of")


def _create_event_table(spark: SparkSession) -> EventTable:
    return EventTable(spark, new_target(spark, "events")).create()


def _upsert(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Upsert events into a copy of a stored lookup table and return the rows in its data files."""
    dataset = Dataset(spark, data_dir)
    table = open_lookup(spark, new_target(spark, "lookups"), name)
    table.seed(dataset.table(f"stored_{name}"))
    table.upsert(dataset.events())
    return table.files.read()

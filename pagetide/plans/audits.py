"""Data quality audits for the feed, the topic, the stored tables, and user and page ids."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import audits, identities
from pagetide.sources.dataset import Dataset


def lookup_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that are present in some but not all of the four lookup tables."""
    return audits.lookup_consistency(Dataset(spark, data_dir).stored_lookups())


def report_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile finalized hourly report counts with the lookup tables, by hour and domain."""
    return audits.report_count_drift(Dataset(spark, data_dir).events())


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges, gaps and duplicate reads for each topic partition."""
    return audits.topic_partitions(Dataset(spark, data_dir).table("topic_records"))


def feed_connection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed connection: duration, payload counts, and whether it was interrupted."""
    return audits.feed_connections(Dataset(spark, data_dir).table("feed_lines"))


def missed_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours in which a report was not published."""
    return audits.missed_refreshes(Dataset(spark, data_dir).table("report_snapshots"))


def shared_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids shared by multiple names or domains, which questions 2 and 5 conflate."""
    return identities.shared_user_ids(Dataset(spark, data_dir).events())


def shared_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ids for which question 4 returns multiple URIs."""
    return identities.shared_page_ids(Dataset(spark, data_dir).events())


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's user name history with validity intervals (SCD Type 2)."""
    return identities.user_name_history(Dataset(spark, data_dir).events())


def recreated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that were created more than once."""
    return identities.recreated_pages(Dataset(spark, data_dir).events())


def creator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user names and accounts linked by renames or by a name shared across domains."""
    return identities.creator_identity_groups(Dataset(spark, data_dir).events())


def page_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every URI of a recreated or renamed page to its latest URI."""
    return identities.page_lineage_groups(Dataset(spark, data_dir).events())

"""The three hourly reports: single-hour runs, backfills, and published snapshots."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.arguments import Time
from pagetide.jobs import reporting
from pagetide.operators import reports, snapshots
from pagetide.operators.reports import ReportWindow
from pagetide.plans.defaults import AS_OF
from pagetide.sources.dataset import Dataset
from pagetide.sources.report_tables import snapshot_table
from pagetide.sources.tables import ParquetTable
from pagetide.workspace import new_target


def hourly_domain_counts(
    spark: SparkSession, data_dir: str, as_of: Time = AS_OF
) -> DataFrame:
    """Report 1: count pages created by domain and hour for the six hours before the latest hour."""
    return reports.hourly_domain_counts(
        Dataset(spark, data_dir).events(), ReportWindow(as_of)
    )


def last_six_hours(
    spark: SparkSession, data_dir: str, as_of: Time = AS_OF
) -> DataFrame:
    """Return report 1 in its response format: six hourly lists of single-entry domain maps."""
    return snapshots.last_six_hours(Dataset(spark, data_dir).events(), as_of)


def bot_pages_by_domain(
    spark: SparkSession, data_dir: str, as_of: Time = AS_OF
) -> DataFrame:
    """Report 2: count pages created by bots per domain, with and without the latest hour."""
    return reports.bot_pages_by_domain(
        Dataset(spark, data_dir).events(), *_report_window_variants(as_of)
    )


def top_creators(spark: SparkSession, data_dir: str, as_of: Time = AS_OF) -> DataFrame:
    """Report 3: list the top 20 user names, ids and titles, with and without the latest hour."""
    return reports.top_creators(
        Dataset(spark, data_dir).events(), *_report_window_variants(as_of)
    )


def top_creator_events(
    spark: SparkSession, data_dir: str, as_of: Time = AS_OF
) -> DataFrame:
    """Return the events underlying report 3, for drill-down to individual pages."""
    events = reports.top_creator_events(
        Dataset(spark, data_dir).events(), ReportWindow(as_of)
    )
    return events.select(
        "seq",
        "place",
        "user_name",
        "user_id",
        "event_time",
        "domain",
        "page_title",
        "uri",
    )


def top_creator_pages(
    spark: SparkSession, data_dir: str, as_of: Time = AS_OF
) -> DataFrame:
    """Return report 3 with paginated titles, for lists too large to fit in one row."""
    return reports.top_creator_pages(
        Dataset(spark, data_dir).events(), ReportWindow(as_of)
    )


def publish_reports(
    spark: SparkSession, data_dir: str, as_of: Time = AS_OF
) -> DataFrame:
    """Publish the three reports for one hour as JSON to a copy of the snapshot table."""
    data = Dataset(spark, data_dir)
    return reporting.publish_reports(data.events(), as_of, _copy_snapshot_table(data))


def fill_missed_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all missing hourly reports into a copy of the snapshot table and return it."""
    data = Dataset(spark, data_dir)
    table = _copy_snapshot_table(data)
    reporting.fill_missed_refreshes(data.events(), table)
    return table.read()


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: return the latest published version of each report."""
    return snapshots.latest_reports(Dataset(spark, data_dir).table("report_snapshots"))


def snapshot_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover hourly domain counts from archived snapshots when source events are unavailable."""
    return snapshots.recover_hourly_series(
        Dataset(spark, data_dir).table("report_snapshots")
    )


def backfill_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill report 1 into a table for every hour of the event history."""
    return reporting.backfill_hourly_counts(
        Dataset(spark, data_dir).events(), _new_report_path(spark)
    )


def backfill_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill report 2 into a table for every hour of the event history."""
    return reporting.backfill_bot_counts(
        Dataset(spark, data_dir).events(), _new_report_path(spark)
    )


def backfill_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill report 3 into a table for every hour of the event history."""
    return reporting.backfill_top_creators(
        Dataset(spark, data_dir).events(), _new_report_path(spark)
    )


def _report_window_variants(as_of: Time) -> list[ReportWindow]:
    return [ReportWindow(as_of), ReportWindow(as_of, include_last_hour=True)]


def _copy_snapshot_table(data: Dataset) -> ParquetTable:
    table = snapshot_table(data.spark, new_target(data.spark, "report-snapshots"))
    table.seed(data.table("report_snapshots"))
    return table


def _new_report_path(spark: SparkSession) -> str:
    return new_target(spark, "report")

"""Publish hourly reports and backfill them over the full event history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from pagetide.functions.arguments import Time, require_hour
from pagetide.functions.times import SECONDS_PER_HOUR, get_time_range
from pagetide.operators import reports
from pagetide.operators.events import count_by
from pagetide.operators.snapshots import (
    REPORT_IDS,
    buffer_snapshot,
    snapshot_at,
    snapshots_at,
)
from pagetide.sources import report_tables
from pagetide.sources.tables import ParquetTable
from pagetide.workspace import cached, materialize, temporary_tables


def publish_reports(
    events: DataFrame, as_of: Time, snapshots: ParquetTable
) -> DataFrame:
    """Publish the three reports for the hour of ``as_of``, overwriting that hour's snapshot.

    Returns the published rows.
    """
    return _publish_snapshot(snapshot_at(events, as_of), as_of, snapshots)


def publish_buffer_reports(
    records: DataFrame, as_of: Time, snapshots: ParquetTable
) -> DataFrame:
    """Like :func:`publish_reports`, but computed from the records of a saved buffer."""
    return _publish_snapshot(buffer_snapshot(records, as_of), as_of, snapshots)


def fill_missed_refreshes(events: DataFrame, snapshots: ParquetTable) -> None:
    """Backfill missing reports for every hour between the first and last event arrival.

    Recovers from outages and partially completed refreshes. Existing reports are not modified.
    """
    first_arrival, last_arrival = get_time_range(events, "arrived_at")
    if first_arrival is None:
        return
    start = require_hour(first_arrival)
    seconds = (
        int(start.timestamp()),
        int(require_hour(last_arrival).timestamp()) + 1,
        SECONDS_PER_HOUR,
    )
    all_hours = (
        events.sparkSession.range(*seconds)
        .select(timestamp_seconds("id"))
        .toDF("as_of")
    )
    report_counts = count_by(snapshots.read_between(start, last_arrival), "as_of")
    complete_hours = report_counts.filter(col("amount") >= len(REPORT_IDS))
    with temporary_tables():
        missing_hours = materialize(
            all_hours.join(complete_hours, "as_of", "left_anti"), "due-hours"
        )
        if not missing_hours.isEmpty():
            snapshots.append_missing(
                materialize(snapshots_at(events, missing_hours), "snapshots")
            )


def backfill_hourly_counts(events: DataFrame, target: str) -> DataFrame:
    """Write report 1 for every hour in ``events``, overwriting those hours. Returns the table."""
    table = report_tables.hourly_counts_table(events.sparkSession, target)
    table.replace(reports.as_hourly_series(reports.hourly_counts(events)), "time_start")
    return table.read()


def backfill_bot_counts(events: DataFrame, target: str) -> DataFrame:
    """Write report 2 for every window containing any event, bot or not. Returns the table."""
    table = report_tables.bot_counts_table(events.sparkSession, target)
    with cached(reports.covered_report_times(events)) as report_times:
        table.replace(reports.sliding_bot_counts(events), "as_of", report_times)
    return table.read()


def backfill_top_creators(events: DataFrame, target: str) -> DataFrame:
    """Write report 3 for every window containing an event. Returns the table."""
    table = report_tables.top_creators_table(events.sparkSession, target)
    table.replace(reports.sliding_top_creators(events), "as_of")
    return table.read()


def _publish_snapshot(
    rows: DataFrame, as_of: Time, snapshots: ParquetTable
) -> DataFrame:
    snapshots.replace(rows, "as_of")
    hour = require_hour(as_of)
    return snapshots.read_between(hour, hour).filter(col("as_of") == hour)

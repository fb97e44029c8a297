"""Serialize the three reports as nested JSON snapshots and read data back from published ones.

A snapshot row is ``(as_of, rid, response)``. Every report is an object with ``time_start``,
``time_end`` and ``statistics``; report 1 is an array of six such objects, one per hour.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    forall,
    get,
    inline,
    lit,
    map_entries,
    map_values,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from pagetide.functions.arguments import Time
from pagetide.functions.columns import with_reusable_shuffle
from pagetide.functions.strict_json import with_parsed_json
from pagetide.functions.times import format_time, hours, parse_time, get_time_range
from pagetide.operators.events import (
    filter_bot_events,
    count_by,
    filter_hour_range,
    retain_recent,
    union_all,
)
from pagetide.operators.ranking import (
    top_creator_events_per_group,
    collect_creator_titles,
)
from pagetide.operators.reports import (
    ReportWindow,
    SlidingWindows,
    arrived_in_time,
    hourly_counts,
    report_bounds,
)

HOURLY_COUNTS_RID = 1
BOT_PAGES_RID = 2
TOP_CREATORS_RID = 3
REPORT_IDS = (HOURLY_COUNTS_RID, BOT_PAGES_RID, TOP_CREATORS_RID)

_HOURLY_RESPONSE_SCHEMA = "array<struct<time_start: string, time_end: string, statistics: array<map<string, bigint>>>>"


def domain_counts_by_hour(events: DataFrame) -> DataFrame:
    """Return an array of domain ``counts`` per ``event_hour``, sorted by domain ascending."""
    return _collect_counts_by_hour(hourly_counts(events))


def as_domain_maps(counts: Column) -> Column:
    """Convert domain counts to the single-entry maps used in report 1."""
    return transform(counts, lambda count: create_map(count["domain"], count["amount"]))


def last_six_hours(events: DataFrame, as_of: Time) -> DataFrame:
    """Build report 1 in its serving format: six rows, oldest first, including empty hours."""
    window = ReportWindow(as_of)
    refreshes = create_refreshes_df(events.sparkSession, [window.as_of])
    entry = _hourly_entry(col("event_hour"), col("counts")).alias("entry")
    slots = _hourly_slots(hourly_counts(window.select(events)), refreshes)
    return slots.select("place", entry).select("place", "entry.*")


def nested_reports(events: DataFrame, as_of: Time) -> DataFrame:
    """Return a single row with the three reports for ``as_of`` as typed, nested columns."""
    hourly, bots, creators = _reports_at(events, as_of).values()
    return (
        hourly.withColumnRenamed("report", "hourly_counts")
        .join(bots.withColumnRenamed("report", "bot_pages"), "as_of")
        .join(creators.withColumnRenamed("report", "top_creators"), "as_of")
    )


def snapshot_at(events: DataFrame, as_of: Time) -> DataFrame:
    """Build the three snapshot rows for ``as_of``, including late-arriving events."""
    return _serialize_reports(_reports_at(events, as_of))


def snapshots_at(
    events: DataFrame, refreshes: DataFrame, live: bool = False
) -> DataFrame:
    """Build three snapshot rows for each ``as_of`` hour in ``refreshes``.

    ``refreshes`` must be non-empty with distinct hours. With ``live``, late events are excluded.
    """
    first, last = map(ReportWindow, get_time_range(refreshes, "as_of"))
    events = filter_hour_range(events, first.start, last.end)
    windows = SlidingWindows(live, due=refreshes)
    totals = _domain_totals(events, *windows.hour_keys())
    hourly_totals = totals.filter(arrived_in_time()) if live else totals
    creators = windows.top_creators(
        events, (last.as_of - first.as_of) // timedelta(hours=1) + 1
    )
    return _serialize_reports(
        _build_reports(hourly_totals, windows.spread(totals), creators, refreshes)
    )


def create_refreshes_df(
    spark: SparkSession, refresh_hours: Sequence[datetime]
) -> DataFrame:
    """Create a DataFrame with an ``as_of`` column from a small list of refresh hours."""
    return spark.createDataFrame(pa.table({"as_of": list(refresh_hours)}))


def buffer_snapshot(records: DataFrame, as_of: Time) -> DataFrame:
    """Build snapshot rows from a saved buffer. Reports 2 and 3 cover all unexpired records.

    Saved records have no arrival order, so they are ordered by event time, title and user ID.
    """
    window = ReportWindow(as_of)
    sort_key = struct("event_time", "page_title", "user_id")
    buffer = retain_recent(records, window.as_of).withColumn("seq", sort_key)
    return _serialize_reports(_build_reports_for_hour(buffer, window.as_of))


def latest_reports(snapshots: DataFrame) -> DataFrame:
    """Return the latest published version of each report (query 6). Their hours may differ."""
    return snapshots.groupBy("rid").agg(
        F.max("as_of").alias("as_of"), max_by("response", "as_of").alias("response")
    )


def recover_hourly_series(snapshots: DataFrame) -> DataFrame:
    """Recover hourly domain counts, using the latest archived snapshot that contains each hour.

    Malformed or incomplete report 1 responses are skipped.
    """
    responses = snapshots.filter(col("rid") == HOURLY_COUNTS_RID)
    parsed = with_parsed_json(
        responses, "entries", col("response"), _HOURLY_RESPONSE_SCHEMA
    )
    latest = (
        parsed.filter(forall("entries", _is_hourly_entry))
        .select("as_of", posexplode("entries").alias("position", "entry"))
        .groupBy(parse_time(col("entry.time_start")).alias("time_start"))
        .agg(
            F.max("as_of").alias("as_of"),
            max_by("entry.statistics", struct("as_of", "position")).alias("statistics"),
        )
    )
    counts = inline(transform("statistics", lambda count: map_entries(count)[0]))
    return (
        latest.select("time_start", "as_of", counts.alias("domain", "amount"))
        .groupBy("time_start", "domain")
        .agg(F.sum("amount").alias("amount"), F.max("as_of").alias("as_of"))
    )


def _is_hourly_entry(entry: Column) -> Column:
    def is_valid_count_map(count_map: Column) -> Column:
        return (size(count_map) == 1) & get(map_values(count_map), 0).isNotNull()

    return (
        parse_time(entry["time_start"]).isNotNull()
        & parse_time(entry["time_end"]).isNotNull()
        & forall(entry["statistics"], is_valid_count_map)
    )


def _reports_at(events: DataFrame, as_of: Time) -> dict[int, DataFrame]:
    window = ReportWindow(as_of)
    return _build_reports_for_hour(window.select(events), window.as_of)


def _build_reports_for_hour(events: DataFrame, as_of: datetime) -> dict[int, DataFrame]:
    events = events.withColumn("as_of", lit(as_of))
    creators = collect_creator_titles(
        top_creator_events_per_group(events, ["as_of"], groups=1), ["as_of"]
    )
    totals = _domain_totals(events, "as_of", "event_hour")
    return _build_reports(
        totals, totals, creators, create_refreshes_df(events.sparkSession, [as_of])
    )


def _domain_totals(events: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Pre-aggregate the counts shared by reports 1 and 2 in a single scan."""
    return with_reusable_shuffle(count_by(events, *group_keys, "domain", "is_bot"))


def _sum_domain_totals(totals: DataFrame, group_key: str) -> DataFrame:
    return totals.groupBy(group_key, "domain").agg(F.sum("amount").alias("amount"))


def _build_reports(
    hourly_totals: DataFrame,
    window_totals: DataFrame,
    creators: DataFrame,
    refreshes: DataFrame,
) -> dict[int, DataFrame]:
    """Return an ``(as_of, report)`` DataFrame for each report ID.

    Report 1 uses ``hourly_totals``, report 2 ``window_totals`` and report 3 ``creators``.
    """
    bot_counts = _sum_domain_totals(filter_bot_events(window_totals), "as_of")
    bot_entry = struct("domain", col("amount").alias("created_by_bots"))
    creator_entry = struct("user_name", "user_id", "amount", "titles")
    return {
        HOURLY_COUNTS_RID: _hourly_reports(
            _sum_domain_totals(hourly_totals, "event_hour"), refreshes
        ),
        BOT_PAGES_RID: _window_reports(bot_counts, bot_entry, "domain", refreshes),
        TOP_CREATORS_RID: _window_reports(creators, creator_entry, "place", refreshes),
    }


def _serialize_reports(reports: dict[int, DataFrame]) -> DataFrame:
    response = to_json("report").alias("response")
    return union_all(
        *(
            df.select("as_of", lit(rid).alias("rid"), response)
            for rid, df in reports.items()
        )
    )


def _collect_counts_by_hour(hourly: DataFrame) -> DataFrame:
    counts = sort_array(collect_list(struct("domain", "amount")))
    return hourly.groupBy("event_hour").agg(counts.alias("counts"))


def _hourly_slots(hourly: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Explode each refresh into its six hours, each with its position ``place`` and ``counts``."""
    start, end = report_bounds(col("as_of"))
    window_hours = posexplode(sequence(start, end - hours(1), hours(1))).alias(
        "index", "event_hour"
    )
    return (
        refreshes.select("as_of", window_hours)
        .join(_collect_counts_by_hour(hourly), "event_hour", "left")
        .withColumns({"place": col("index") + 1, "counts": coalesce("counts", array())})
    )


def _hourly_reports(hourly: DataFrame, refreshes: DataFrame) -> DataFrame:
    # Maps are not orderable, so sort by hour before converting the counts to maps.
    slots = sort_array(collect_list(struct("event_hour", "counts")))
    report = transform(
        slots, lambda slot: _hourly_entry(slot["event_hour"], slot["counts"])
    )
    return _hourly_slots(hourly, refreshes).groupBy("as_of").agg(report.alias("report"))


def _window_reports(
    df: DataFrame, entry: Column, sort_key: str, refreshes: DataFrame
) -> DataFrame:
    # The union adds a null-item row per refresh, so empty windows still produce a report.
    items = df.select("as_of", struct(sort_key, entry.alias("entry")).alias("item"))
    statistics = sort_array(collect_list("item"))["entry"]
    report = _report_struct(*report_bounds(col("as_of")), statistics)
    return union_all(items, refreshes).groupBy("as_of").agg(report.alias("report"))


def _hourly_entry(hour: Column, counts: Column) -> Column:
    return _report_struct(hour, hour + hours(1), as_domain_maps(counts))


def _report_struct(start: Column, end: Column, statistics: Column) -> Column:
    return struct(
        format_time(start).alias("time_start"),
        format_time(end).alias("time_end"),
        statistics.alias("statistics"),
    )

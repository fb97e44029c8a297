"""The three hourly reports as flat DataFrames.

The report for hour H covers the six hours from H-7h to H-1h. The latest hour is excluded as a grace
period for late-arriving events. Events are not deduplicated, so redeliveries are counted again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, least, lit, struct

from pagetide.functions.arguments import Time, require_hour
from pagetide.functions.times import (
    floor_to_hour,
    format_time,
    hours_since_epoch,
    hours,
)
from pagetide.operators.events import filter_bot_events, count_by, filter_hour_range
from pagetide.operators.ranking import (
    TOP_CREATORS,
    merge_creator_counts,
    creator_counts,
    join_top_creators,
    top_creator_events_per_group,
    paginate_titles,
    top_names_per_group,
    collect_creator_titles,
)

REPORT_HOURS = 6
GRACE_HOURS = 1

# Hours from the start of an event hour to the first and last reports that include it.
FIRST_REPORT_DELAY = GRACE_HOURS + 1
LAST_REPORT_DELAY = GRACE_HOURS + REPORT_HOURS

WINDOW_COLUMNS = ("include_last_hour", "time_start", "time_end")


class ReportWindow:
    """The time range ``[start, end)`` reported at ``as_of``, which is floored to the hour.

    The window is ``length`` hours long. ``include_last_hour`` extends its end to ``as_of``.
    """

    def __init__(
        self, as_of: Time, include_last_hour: bool = False, length: int = REPORT_HOURS
    ):
        self.as_of = require_hour(as_of)
        self.include_last_hour = include_last_hour
        self.start = self.as_of - timedelta(hours=GRACE_HOURS + length)
        self.end = self.as_of - timedelta(hours=0 if include_last_hour else GRACE_HOURS)

    def select(self, events: DataFrame) -> DataFrame:
        """Filter events to this window."""
        return filter_hour_range(events, self.start, self.end)


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding report windows, one per ``as_of`` hour.

    ``due`` optionally restricts the hours, either by a predicate or to those in a DataFrame.
    With ``live``, a window counts only the events that arrived before its ``as_of`` hour.
    """

    live: bool = False
    due: Column | DataFrame | None = None

    def hour_keys(self) -> list[str | Column]:
        """Return the keys that determine an event's windows, for use in pre-aggregation."""
        arrival_keys = (
            [floor_to_hour("arrived_at").alias("arrived_at")] if self.live else []
        )
        return ["event_hour", *arrival_keys]

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``as_of`` hour whose window includes it."""
        return self._counted(
            df.withColumn("as_of", _explode_report_delays("event_hour", +1))
        )

    def ranking(self, events: DataFrame, k: int = TOP_CREATORS) -> DataFrame:
        """Return the top ``k`` user names by event count in each window.

        Only hourly totals are exploded into windows, and only after the shuffle. A user name has at
        most a few totals per hour, so a single task can aggregate all of its windows.
        """
        hourly = creator_counts(events, *self.hour_keys()).repartition("user_name")
        return top_names_per_group(
            merge_creator_counts(self.spread(hourly), "as_of"), ["as_of"], k
        )

    def top_creators(
        self, events: DataFrame, max_windows: int, k: int = TOP_CREATORS
    ) -> DataFrame:
        """Build report 3 for up to ``max_windows`` windows, exploding only top creators' events."""
        top_names = self.ranking(events, k).withColumn(
            "event_hour", _explode_report_delays("as_of", -1)
        )
        top_events = join_top_creators(
            events, top_names, ["event_hour"], max_windows * k * REPORT_HOURS
        )
        return collect_creator_titles(self._counted(top_events), ["as_of"])

    def _counted(self, df: DataFrame) -> DataFrame:
        if self.live:
            df = df.filter(col("arrived_at") < col("as_of"))
        if isinstance(self.due, DataFrame):
            return df.join(self.due, "as_of", "left_semi")
        return df if self.due is None else df.filter(self.due)


def report_bounds(as_of: Column) -> tuple[Column, Column]:
    """Return the start and end of the six-hour report window for ``as_of``."""
    hour = floor_to_hour(as_of)
    return hour - hours(LAST_REPORT_DELAY), hour - hours(GRACE_HOURS)


def first_report_time() -> Column:
    """Return the time an event's hour is first reported, which finalizes its hourly count."""
    return col("event_hour") + hours(FIRST_REPORT_DELAY)


def arrived_in_time() -> Column:
    """Return a predicate for events that arrived before their hour was finalized."""
    return col("arrived_at") < first_report_time()


def late_events(events: DataFrame) -> DataFrame:
    """Return events that arrived after their hour was finalized, with a count of missed reports."""
    elapsed_reports = (
        hours_since_epoch("arrived_at") - hours_since_epoch(first_report_time()) + 1
    )
    windows_missed = least(elapsed_reports, lit(REPORT_HOURS)).cast("int")
    return events.filter(~arrived_in_time()).withColumn(
        "windows_missed", windows_missed
    )


def join_report_windows(
    events: DataFrame, windows: Sequence[ReportWindow]
) -> DataFrame:
    """Return one row per event and window containing it, using a single pruned scan."""
    window_structs = [
        struct(
            lit(window.include_last_hour).alias("include_last_hour"),
            lit(window.start).alias("time_start"),
            lit(window.end).alias("time_end"),
        )
        for window in windows
    ]
    start = min(window.start for window in windows)
    end = max(window.end for window in windows)
    hour = col("event_hour")
    return (
        filter_hour_range(events, start, end)
        .select("*", inline(array(*window_structs)))
        .filter((hour >= col("time_start")) & (hour < col("time_end")))
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count events per ``event_hour`` and domain."""
    return count_by(events, "event_hour", "domain")


def as_hourly_series(counts: DataFrame) -> DataFrame:
    """Convert hourly counts to a time series with ``time_start`` and ``time_end`` columns."""
    start = col("event_hour")
    return counts.select(
        start.alias("time_start"),
        (start + hours(1)).alias("time_end"),
        "domain",
        "amount",
    )


def hourly_domain_counts(events: DataFrame, window: ReportWindow) -> DataFrame:
    """Build report 1: pages created per domain in each hour of the window."""
    return _format_window_bounds(as_hourly_series(hourly_counts(window.select(events))))


def bot_pages_by_domain(events: DataFrame, *windows: ReportWindow) -> DataFrame:
    """Build report 2: pages created by bots per window and domain."""
    bot_groups = join_report_windows(filter_bot_events(events), windows).groupBy(
        *WINDOW_COLUMNS, "domain"
    )
    return _format_window_bounds(bot_groups.agg(count("*").alias("created_by_bots")))


def top_creators(
    events: DataFrame, *windows: ReportWindow, k: int = TOP_CREATORS
) -> DataFrame:
    """Build report 3: each window's top ``k`` user names by pages created, with ID and titles."""
    top_events = top_creator_events_per_group(
        join_report_windows(events, windows), WINDOW_COLUMNS, len(windows), k
    )
    return _format_window_bounds(collect_creator_titles(top_events, WINDOW_COLUMNS))


def top_creator_events(
    events: DataFrame, window: ReportWindow, k: int = TOP_CREATORS
) -> DataFrame:
    """Return the source events of report 3, with each creator's rank in ``place``."""
    ranked = top_creator_events_per_group(
        join_report_windows(events, [window]), WINDOW_COLUMNS, groups=1, k=k
    )
    return ranked.select("place", *events.columns)


def top_creator_pages(
    events: DataFrame, window: ReportWindow, k: int = TOP_CREATORS
) -> DataFrame:
    """Build report 3 with paginated titles, for title lists too large for a single row."""
    return paginate_titles(
        top_creator_events(events, window, k), ["place", "user_name"]
    )


def covered_report_times(events: DataFrame) -> DataFrame:
    """Return the distinct ``as_of`` hours whose window contains at least one event."""
    event_hours = events.select("event_hour").distinct()
    return SlidingWindows().spread(event_hours).select("as_of").distinct()


def sliding_bot_counts(events: DataFrame) -> DataFrame:
    """Build report 2 for every ``as_of`` hour, pre-aggregating by hour to limit the fan-out."""
    windowed = SlidingWindows().spread(hourly_counts(filter_bot_events(events)))
    return windowed.groupBy("as_of", "domain").agg(
        F.sum("amount").alias("created_by_bots")
    )


def sliding_top_creators(events: DataFrame, k: int = TOP_CREATORS) -> DataFrame:
    """Build report 3 for every ``as_of`` hour."""
    max_windows = REPORT_HOURS * events.select("event_hour").distinct().count()
    return SlidingWindows().top_creators(events, max_windows, k)


def _explode_report_delays(hour_col: str, direction: int) -> Column:
    """Explode an event hour into its six report times (+1), or a report time into hours (-1)."""
    delays = range(FIRST_REPORT_DELAY, LAST_REPORT_DELAY + 1)
    return explode(
        array(*(col(hour_col) + hours(direction * delay) for delay in delays))
    )


def _format_window_bounds(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {bound: format_time(bound) for bound in ("time_start", "time_end")}
    )

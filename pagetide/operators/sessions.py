"""Sessionize each creator's events, splitting on inactivity gaps longer than 30 minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pagetide.functions.times import floor_time

SESSION_GAP = timedelta(minutes=30)


def to_session_fragments(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event session fragment."""
    return events.select(
        "user_name",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).cast("bigint").alias("amount"),
        col("is_bot").cast("bigint").alias("bot_amount"),
    )


def merge_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user name's session fragments that overlap or are at most ``gap`` apart.

    Fragments starting in the same ``gap``-sized time bucket always share a session, so they are
    merged before the shuffle. The window then processes one row per bucket, even for skewed users.
    """
    buckets = _aggregate_fragments(fragments, floor_time("session_start", gap))
    user_window = Window.partitionBy("user_name").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_pause", col("session_start") > prev_max_end + lit(gap)
    )
    sessionized = flagged.withColumn(
        "pauses", count_if("after_pause").over(user_window)
    )
    return _aggregate_fragments(sessionized, col("pauses"))


def _aggregate_fragments(fragments: DataFrame, group_key: Column) -> DataFrame:
    return (
        fragments.groupBy("user_name", group_key.alias("part"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("amount").alias("amount"),
            F.sum("bot_amount").alias("bot_amount"),
        )
        .drop("part")
    )

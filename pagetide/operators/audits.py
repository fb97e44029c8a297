"""Data quality audits of the feed, topic and stored tables for missing, duplicate or late data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, least, lit, when

from pagetide.functions.columns import with_column_evaluated_once
from pagetide.functions.strict_json import is_well_formed
from pagetide.functions.times import floor_to_hour, hours_since_epoch, hours
from pagetide.operators.events import EVENT_KEY, count_by, union_all
from pagetide.operators.messages import RECORD_KEY, is_data_line, strip_data_prefix
from pagetide.operators.ordering import RangePartitionedOrder
from pagetide.operators.reports import arrived_in_time


def lookup_consistency(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return URIs missing from at least one lookup table, with their row count in each table."""
    tagged_dfs = [
        lookup_df.select("uri", lit(index).alias("table"))
        for index, lookup_df in enumerate(lookups.values())
    ]
    counts = [
        count_if(col("table") == index).alias(name)
        for index, name in enumerate(lookups)
    ]
    return (
        union_all(*tagged_dfs).groupBy("uri").agg(*counts).filter(least(*lookups) == 0)
    )


def report_count_drift(events: DataFrame) -> DataFrame:
    """Measure report vs. lookup count drift from late and duplicate events, per hour and domain."""
    event_counts = events.groupBy("domain", *EVENT_KEY).agg(
        count("*").alias("amount"), count_if(arrived_in_time()).alias("frozen_amount")
    )
    total = F.sum("amount")
    on_time = F.sum("frozen_amount")
    distinct = count("*")
    return event_counts.groupBy(
        floor_to_hour("event_time").alias("event_hour"), "domain"
    ).agg(
        total.alias("amount"),
        on_time.alias("frozen_amount"),
        (total - on_time).alias("late_amount"),
        distinct.alias("distinct_events"),
        (total - distinct).alias("redelivered"),
    )


def topic_partitions(records: DataFrame) -> DataFrame:
    """Summarize the consumed offset range, offset gaps and duplicate reads per topic partition."""
    ordering = RangePartitionedOrder(records, ["msg_partition"], ["msg_offset"])
    offsets = ordering.previous(
        count_by(records, *RECORD_KEY), "msg_offset", "previous_offset"
    )
    gap = coalesce(col("msg_offset") - col("previous_offset") - 1, lit(0))
    return offsets.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("record_count"),
        F.sum(col("amount") - 1).alias("repeated_rows"),
        count_if(gap > 0).alias("gaps"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("longest_gap"),
    )


def feed_connections(lines: DataFrame) -> DataFrame:
    """Summarize each feed connection: time span, payload counts and any mid-payload disconnect."""
    text = col("line_text")
    is_malformed = is_data_line(text) & ~is_well_formed(strip_data_prefix(text))
    last_malformed_line = F.max(when(col("is_bad"), col("line_id")))
    return (
        with_column_evaluated_once(lines, "is_bad", is_malformed)
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("opened_at"),
            F.max("received_at").alias("closed_at"),
            count("*").alias("line_count"),
            count_if(is_data_line(text)).alias("data_lines"),
            count_if("is_bad").alias("bad_payloads"),
            last_malformed_line.eqNullSafe(F.max("line_id")).alias("broke_off"),
        )
    )


def missed_refreshes(snapshots: DataFrame) -> DataFrame:
    """Return the hour ranges in which each report was not published, since its first snapshot."""
    published_df = snapshots.select(
        "rid", floor_to_hour("as_of").alias("hour")
    ).distinct()
    end_hour = snapshots.agg(floor_to_hour(F.max("as_of")) + hours(1)).scalar()
    next_published_hour = lead("hour").over(Window.partitionBy("rid").orderBy("hour"))
    return (
        published_df.withColumn("resumed", next_published_hour)
        .withColumn("resumed", coalesce("resumed", end_hour))
        .select(
            "rid",
            (col("hour") + hours(1)).alias("first_missed"),
            (col("resumed") - hours(1)).alias("last_missed"),
            (hours_since_epoch("resumed") - hours_since_epoch("hour") - 1).alias(
                "hours_missed"
            ),
        )
        .filter(col("hours_missed") > 0)
    )

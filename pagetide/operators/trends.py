"""Activity over the full history: rollups, growth, bursts, streaks and retention.

All window functions run over hourly or daily aggregates, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    to_date,
    when,
)

from pagetide.functions.times import hours_since_epoch
from pagetide.functions.values import ANONYMOUS_ID
from pagetide.operators.events import (
    filter_registered_human_events,
    count_by,
    union_all,
)
from pagetide.operators.joins import filter_duplicate_candidates
from pagetide.operators.ranking import TOP_CREATORS, top_user_name, top_names_per_group
from pagetide.operators.reports import SlidingWindows

# A burst has at least BURST_MIN_AMOUNT pages and exceeds BURST_FACTOR x the trailing hourly mean.
BURST_MIN_AMOUNT = 5
BURST_FACTOR = 4
BURST_BASELINE_HOURS = 24

# Rollup grain labels, indexed by the grouping id of a cube over day and domain.
_GRAINS = ["day_domain", "day", "domain", "total"]


def activity_rollup(events: DataFrame) -> DataFrame:
    """Compute exact report metrics by day and domain, with subtotals and a grand total.

    A cube with two distinct counts would expand each event into twelve rows. To avoid that, events
    are pre-aggregated by user name, and distinct pages are computed as events minus duplicates.
    Duplicates are counted over the small subset of events whose URI repeats.
    """
    dimensions = ["event_day", "domain"]
    grain = lit(_GRAINS)[grouping_id().cast("int")].alias("grain")
    events_with_day = events.withColumn("event_day", to_date("event_time"))
    creator_counts = events_with_day.groupBy(*dimensions, "user_name").agg(
        count("*").alias("amount"),
        count_if("is_bot").alias("created_by_bots"),
        count_if(col("user_id") == ANONYMOUS_ID).alias("anonymous_amount"),
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("amount", "created_by_bots", "anonymous_amount")
    ]
    creator_cube = creator_counts.cube(dimensions).agg(
        grain, *totals, count_distinct("user_name").alias("creator_count")
    )
    duplicate_count = (count("*") - count_distinct("uri")).alias("repeats")
    duplicate_cube = (
        filter_duplicate_candidates(events_with_day, ["uri"])
        .cube(dimensions)
        .agg(grain, duplicate_count)
    )
    page_count = F.sum("amount") - coalesce(F.sum("repeats"), lit(0))
    return (
        union_all(creator_cube, duplicate_cube)
        .groupBy("grain", *dimensions)
        .agg(
            *totals,
            page_count.alias("page_count"),
            F.sum("creator_count").alias("creator_count")
        )
    )


def domain_page_growth(events: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Count new and cumulative distinct pages by domain and hour; totals include stored pages."""
    all_pages = union_all(
        events.select("domain", "uri", "event_hour"),
        stored_pages.select("domain", "uri"),
    )
    # Stored pages have a null hour, so they sort first and seed each domain's running total.
    is_new = bool_and(col("event_hour").isNotNull())
    first_hour = when(is_new, F.min("event_hour")).alias("event_hour")
    distinct_pages = all_pages.groupBy("domain", "uri").agg(first_hour)
    cumulative_window = Window.partitionBy("domain").orderBy(
        asc_nulls_first("event_hour")
    )
    return (
        distinct_pages.groupBy("domain", "event_hour")
        .agg(count("*").alias("new_pages"))
        .withColumn("total_pages", F.sum("new_pages").over(cumulative_window))
        .filter(col("event_hour").isNotNull())
    )


def top_creators_per_domain(events: DataFrame, k: int = TOP_CREATORS) -> DataFrame:
    """Return each domain's top ``k`` user names by event count, with their share of its events."""
    counts = events.groupBy("domain", "user_name").agg(
        count("*").alias("amount"), count_if("is_bot").alias("bot_amount")
    )
    totals = events.groupBy("domain").agg(count("*").alias("total"))
    share = (col("amount") / col("total")).alias("domain_share")
    top_creators = top_names_per_group(counts, ["domain"], k).join(totals, "domain")
    return top_creators.select(
        "domain", "place", "user_name", "amount", "bot_amount", share
    )


def top_creator_streaks(events: DataFrame, k: int = TOP_CREATORS) -> DataFrame:
    """Return each user name's streaks of consecutive hours in the top ``k`` of report 3."""
    rankings = SlidingWindows().ranking(events, k)
    # Gaps and islands: the hour minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("user_name").orderBy("as_of"))
    return (
        rankings.withColumn("streak", hours_since_epoch("as_of") - row_number)
        .groupBy("user_name", "streak")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            count("*").alias("streak_hours"),
            F.min("place").alias("best_place"),
        )
        .drop("streak")
    )


def creator_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention of registered human creators, in cohorts by first active day."""
    active_days = filter_registered_human_events(events).select(
        "user_name", to_date("event_time").alias("day")
    )
    cohort_day = F.min("day").over(Window.partitionBy("user_name"))
    # Every member is active on the cohort's first day, so the maximum count is the cohort size.
    cohort_size = F.max("active_creators").over(Window.partitionBy("cohort_day"))
    return (
        active_days.distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("active_creators"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_creators") / col("cohort_size"))
    )


def creation_bursts(events: DataFrame) -> DataFrame:
    """Find hourly spikes above each domain's trailing 24-hour mean, with their top creator."""
    hourly_counts = (
        count_by(events, "domain", "event_hour", "user_name")
        .groupBy("event_hour", "domain")
        .agg(
            F.sum("amount").alias("amount"),
            top_user_name().alias("top_name"),
            F.max("amount").alias("top_amount"),
        )
    )
    domain_window = Window.partitionBy("domain").orderBy(
        hours_since_epoch("event_hour")
    )
    baseline_total = F.sum("amount").over(
        domain_window.rangeBetween(-BURST_BASELINE_HOURS, -1)
    )
    amount = col("amount")
    exceeds_threshold = (
        amount * BURST_BASELINE_HOURS > col("previous_amount") * BURST_FACTOR
    )
    return (
        hourly_counts.withColumn("previous_amount", coalesce(baseline_total, lit(0)))
        .filter((amount >= BURST_MIN_AMOUNT) & exceeds_threshold)
        .select(
            "domain",
            "event_hour",
            "amount",
            "previous_amount",
            "top_name",
            "top_amount",
        )
    )

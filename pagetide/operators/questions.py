"""Ad hoc queries over the full history (questions 1 to 5).

Each query accepts either events or the corresponding lookup table and returns the same result for
both. Unlike the reports, these queries deduplicate redelivered events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from pagetide.functions.arguments import Time, require_id
from pagetide.functions.values import ANONYMOUS_ID, default_user_id
from pagetide.operators.events import (
    count_by,
    in_time_range,
    get_latest_user_names,
    with_key,
)
from pagetide.operators.ordering import RangePartitionedOrder
from pagetide.workspace import materialize


def distinct_domains(pages: DataFrame) -> DataFrame:
    """Question 1: return the distinct domains on which a page was created."""
    return pages.select("domain").distinct()


def pages_by_user(pages: DataFrame, *user_ids: int | str) -> DataFrame:
    """Question 2: return the URIs created by each user id. Id 0 matches all anonymous pages.

    ``pages`` may still have null ids for anonymous users, which allows predicate pushdown.
    """
    ids = [require_id(user_id) for user_id in user_ids]
    predicate = col("user_id").isin(ids) | (
        col("user_id").isNull() & (ANONYMOUS_ID in ids)
    )
    matched_df = pages.filter(predicate).withColumn(
        "user_id", default_user_id("user_id")
    )
    return sorted_uris(matched_df, "user_id")


def domain_page_count(pages: DataFrame, *domains: str) -> DataFrame:
    """Question 3: count distinct pages per requested domain, returning 0 for unknown domains."""
    matched_df = with_key(pages, "domain", domains).select("domain", "uri").distinct()
    zero_counts = pages.sparkSession.range(1).select(
        explode(lit(list(domains))).alias("domain"), lit(0).alias("amount")
    )
    counts = count_by(matched_df, "domain").unionByName(zero_counts)
    return counts.groupBy("domain").agg(F.sum("amount").alias("page_count"))


def page_by_id(pages: DataFrame, page_id: int | str) -> DataFrame:
    """Question 4: return the URIs for a page id. Sites share ids, so there may be several."""
    return sorted_uris(
        with_key(pages, "page_id", [require_id(page_id)]), "page_id"
    ).drop("page_id")


def user_activity(events: DataFrame, start: Time, end: Time) -> DataFrame:
    """Question 5: return each user's name and page count from ``start`` to ``end``, inclusive."""
    return pages_per_user(get_latest_user_names(in_time_range(events, start, end)))


def pages_per_user(deduped_df: DataFrame) -> DataFrame:
    """Return the earliest name and page count per user id. Expects one row per event."""
    return deduped_df.groupBy("user_id").agg(
        earliest_entry()["user_name"].alias("user_name"), count("*").alias("page_count")
    )


def earliest_entry() -> Column:
    """Return an aggregate expression for the earliest event's time, URI and user name."""
    return F.min(struct("event_time", "uri", "user_name"))


def sorted_uris(pages: DataFrame, key: str) -> DataFrame:
    """Return the distinct URIs per ``key``, with their ascending rank as ``place``."""
    return with_uri_rank(pages.select(key, "uri").distinct(), key)


def with_uri_rank(pages: DataFrame, key: str) -> DataFrame:
    """Add each URI's rank within its ``key`` as ``place``, scanning ``pages`` only once."""
    # Splitting a skewed key into blocks takes several passes; materialize to avoid source rescans.
    materialized_df = materialize(pages, "addresses")
    return RangePartitionedOrder(materialized_df, [key], ["uri"]).numbered(
        materialized_df, "place"
    )

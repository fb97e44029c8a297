"""Rank the top page creators per group and collect the titles they created."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    flatten,
    floor,
    row_number,
    sort_array,
    struct,
)

from pagetide.operators.events import count_by, seq_position
from pagetide.operators.ordering import RangePartitionedOrder

TOP_CREATORS = 20

# Rankings guaranteed to have at most this many rows are broadcast; others use a shuffle join.
MAX_BROADCAST_LEADERS = 500_000
TITLES_PER_PIECE = 20_000
TITLES_PER_PAGE = 1000


def top_names(events: DataFrame, k: int = TOP_CREATORS) -> DataFrame:
    """Return the top ``k`` user names by event count, breaking ties by name ascending."""
    return count_by(events, "user_name").orderBy(desc("amount"), "user_name").limit(k)


def top_names_per_group(
    counts: DataFrame, by: Sequence[str], k: int = TOP_CREATORS
) -> DataFrame:
    """Return the top ``k`` user names by ``amount`` per group, with their rank as ``place``.

    Ties are broken by name ascending. Spark applies the limit in each task before the shuffle, so
    no task has to hold all names of a group.
    """
    window = Window.partitionBy(*by).orderBy(desc("amount"), "user_name")
    return counts.withColumn("place", row_number().over(window)).filter(
        col("place") <= k
    )


def top_user_name() -> Column:
    """Aggregate to the ``user_name`` with the highest ``amount``, breaking ties by name ascending."""
    return F.min(struct(-col("amount"), "user_name"))["user_name"]


def creator_counts(events: DataFrame, *by: str | Column) -> DataFrame:
    """Return the event count (``amount``) and ``seq`` position range per user name and group."""
    position = seq_position(events)
    return events.groupBy("user_name", *by).agg(
        count("*").alias("amount"),
        F.min(position).alias("first_position"),
        F.max(position).alias("last_position"),
    )


def merge_creator_counts(counts: DataFrame, *by: str) -> DataFrame:
    """Roll up :func:`creator_counts` results to a coarser grouping."""
    return counts.groupBy("user_name", *by).agg(
        F.sum("amount").alias("amount"),
        F.min("first_position").alias("first_position"),
        F.max("last_position").alias("last_position"),
    )


def join_top_creators(
    events: DataFrame, top_creators: DataFrame, on: Sequence[str], max_creators: int
) -> DataFrame:
    """Join events to ``top_creators``, whose row count is at most ``max_creators``."""
    if max_creators <= MAX_BROADCAST_LEADERS:
        top_creators = broadcast(top_creators)
    return events.join(top_creators, [*on, "user_name"])


def top_creator_events_per_group(
    events: DataFrame, by: Sequence[str], groups: int, k: int = TOP_CREATORS
) -> DataFrame:
    """Return the events and ranks of the top ``k`` creators in each of at most ``groups`` groups."""
    return join_top_creators(
        events, top_names_per_group(creator_counts(events, *by), by, k), by, groups * k
    )


def collect_creator_titles(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each top creator's first ``user_id`` and their ``titles`` in arrival order.

    Long lists are sorted in chunks by separate tasks and then concatenated. Each list must still
    fit in one row; :func:`paginate_titles` has no such limit.
    """
    creator_cols = [*by, "place", "user_name", "amount"]
    first = col("first_position")
    last = col("last_position")
    relative_position = (seq_position(events) - first) / (last - first + 1)
    chunk_id = floor(relative_position * col("amount") / TITLES_PER_PIECE)
    sorted_events = sort_array(collect_list(struct("seq", "user_id", "page_title")))
    sorted_chunk = struct(
        "piece",
        col("arrivals")[0]["user_id"].alias("user_id"),
        col("arrivals.page_title").alias("titles"),
    )
    return (
        events.groupBy(*creator_cols, chunk_id.alias("piece"))
        .agg(sorted_events.alias("arrivals"))
        .groupBy(*creator_cols)
        .agg(sort_array(collect_list(sorted_chunk)).alias("pieces"))
        .select(
            *by,
            "place",
            "user_name",
            col("pieces")[0]["user_id"].alias("user_id"),
            "amount",
            flatten("pieces.titles").alias("titles"),
        )
    )


def paginate_titles(
    events: DataFrame, by: Sequence[str] = ("user_name",), size: int = TITLES_PER_PAGE
) -> DataFrame:
    """Paginate each group's ``titles`` in arrival order, ``size`` per page, keeping duplicates."""
    numbered_df = RangePartitionedOrder(events, by, ["seq"]).numbered(events, "number")
    titles = sort_array(collect_list(struct("number", "page_title")))["page_title"]
    page_number = ceil(col("number") / size).alias("page")
    return numbered_df.groupBy(*by, page_number).agg(titles.alias("titles"))

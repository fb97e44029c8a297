"""The event schema shared by all operators, and basic event transformations.

Events have the columns of :data:`pagetide.schemas.EVENT` plus ``arrived_at``, the ingestion time,
and ``seq``, the arrival order. ``seq`` is either a number or a struct whose first field is a number
or a timestamp.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, unix_micros
from pyspark.sql.types import StructType

from pagetide.functions.arguments import Time, require_hour, require_time
from pagetide.functions.times import floor_to_hour, hours
from pagetide.functions.values import ANONYMOUS_ID, default_user_id
from pagetide.schemas import STORED_SEQ

# Deduplication key for redelivered events. The timestamp comes first because it sorts fastest.
EVENT_KEY = ("event_time", "user_id", "uri")

# Retention period of the report buffer, measured from the start of each event hour.
BUFFER_HOURS = 8


def from_history(page_creates: DataFrame) -> DataFrame:
    """Convert history table rows to events."""
    return page_creates.withColumns(
        {
            "event_hour": floor_to_hour("event_time"),
            "user_id": default_user_id("user_id"),
        }
    )


def topic_seq(time_col: str, partition_col: str, offset_col: str) -> Column:
    """Build the arrival sort key for topic records, whose offsets are only ordered per partition."""
    return struct(unix_micros(time_col), partition_col, offset_col).cast(STORED_SEQ)


def numbered_seq(seq_col: str) -> Column:
    """Convert a global sequence number to an arrival sort key of the same type as ``topic_seq``."""
    return struct(col(seq_col).alias("position"), lit(0), seq_col).cast(STORED_SEQ)


def stored_seq(events: DataFrame) -> Column:
    """Normalize ``seq`` to its storage type, regardless of the event source."""
    is_struct = isinstance(events.schema["seq"].dataType, StructType)
    return col("seq") if is_struct else numbered_seq("seq")


def seq_position(events: DataFrame) -> Column:
    """Return a numeric position that is monotonically non-decreasing in ``seq``."""
    seq_type = events.schema["seq"].dataType
    position = (
        col("seq")[seq_type.names[0]]
        if isinstance(seq_type, StructType)
        else col("seq")
    )
    return position.cast("double")


def with_key(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Filter to rows where ``column`` exactly matches one of ``values``."""
    return df.filter(col(column).isin(list(values)))


def in_time_range(df: DataFrame, start: Time, end: Time) -> DataFrame:
    """Filter to rows with ``event_time`` between ``start`` and ``end``, inclusive."""
    df = df.filter(col("event_time").between(require_time(start), require_time(end)))
    if "event_hour" not in df.columns:
        return df
    # The event_time filter only skips row groups; partition pruning needs one on event_hour.
    return df.filter(col("event_hour").between(require_hour(start), require_hour(end)))


def filter_hour_range(events: DataFrame, start: Time, end: Time) -> DataFrame:
    """Filter to events in ``[start, end)``, with both bounds truncated to the hour."""
    start = require_hour(start)
    end = require_hour(end)
    for column in ("event_time", "event_hour"):
        events = events.filter((col(column) >= start) & (col(column) < end))
    return events


def retain_recent(events: DataFrame, as_of: Time) -> DataFrame:
    """Filter to events whose hour has not expired from the report buffer at ``as_of``."""
    return events.filter(
        col("event_hour") > lit(require_hour(as_of)) - hours(BUFFER_HOURS)
    )


def recent_events(events: DataFrame, as_of: Time) -> DataFrame:
    """Apply :func:`retain_recent` plus an ``event_time`` predicate so the scan skips older data.

    Do not use on saved records: their stored hour is authoritative even if the timestamp disagrees.
    """
    oldest_hour = lit(require_hour(as_of)) - hours(BUFFER_HOURS - 1)
    return retain_recent(events.filter(col("event_time") >= oldest_hour), as_of)


def filter_bot_events(events: DataFrame) -> DataFrame:
    """Filter to bot events, based on the ``is_bot`` flag rather than the user name."""
    return events.filter("is_bot")


def filter_registered_events(events: DataFrame) -> DataFrame:
    """Filter to events from logged-in users."""
    return events.filter(col("user_id") != ANONYMOUS_ID)


def filter_registered_human_events(events: DataFrame) -> DataFrame:
    """Filter to events from logged-in users without the bot flag."""
    return filter_registered_events(events).filter(~col("is_bot"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count per key as ``amount``."""
    return df.groupBy(*keys).agg(count("*").alias("amount"))


def get_latest_user_names(
    events: DataFrame, key_cols: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Deduplicate events, keeping the latest user name and ``seq`` and counting ``deliveries``."""
    return events.groupBy(*key_cols).agg(
        max_by("user_name", "seq").alias("user_name"),
        F.max("seq").alias("seq"),
        count("*").alias("deliveries"),
    )


def get_latest_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping all columns of the latest delivery."""
    value_cols = [column for column in events.columns if column not in EVENT_KEY]
    latest_df = events.groupBy(*EVENT_KEY).agg(
        max_by(struct(*value_cols), "seq").alias("last")
    )
    return latest_df.select(*EVENT_KEY, "last.*")

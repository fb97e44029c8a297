"""Count the topic messages that match each feed event, without a many-to-many join."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    shiftright,
    struct,
    unix_micros,
    when,
)

TOLERANCE = timedelta(seconds=60)

_TOLERANCE_MICROS = TOLERANCE // timedelta(microseconds=1)
# Time is bucketed into slices at least as long as one message's match interval.
_SLICE_BITS = (2 * _TOLERANCE_MICROS + 1).bit_length()

_MATCH_KEY = ["uri", "event_time"]


def count_matches(feed_df: DataFrame, topic_df: DataFrame) -> DataFrame:
    """Count topic events that share each feed event's URI and time and arrived within tolerance.

    A direct join would be quadratic for heavily duplicated events, so this uses a sweep line.
    Each topic event emits +1 at the start of its match interval and -1 just after the end, and
    each feed event takes the running sum at its arrival time. The sum resets in every time slice,
    so even duplicates of a single event are distributed across tasks.
    """
    arrival = unix_micros("arrived_at")
    start = arrival - _TOLERANCE_MICROS
    end = arrival + _TOLERANCE_MICROS + 1
    deltas = array(
        _build_count_delta(end, start, 1),
        _build_count_delta(end, end, -1),
        when(
            _time_slice(start) != _time_slice(end), _build_count_delta(start, start, 1)
        ),
    )
    probes_df = feed_df.select(
        "line_id", *_MATCH_KEY, inline(array(_build_count_delta(arrival, arrival, 0)))
    )
    deltas_df = topic_df.select(*_MATCH_KEY, inline(deltas)).filter(
        col("change").isNotNull()
    )
    join_keys = [*_MATCH_KEY, "slice", "moment"]
    window = Window.partitionBy(*_MATCH_KEY, "slice").orderBy("moment")
    match_counts = (
        deltas_df.unionByName(probes_df.drop("line_id"))
        .groupBy(join_keys)
        .agg(
            F.sum("change").alias("change"),
            bool_or(col("change") == 0).alias("has_line"),
        )
        .withColumn("matches", F.sum("change").over(window))
        .filter("has_line")
    )
    return probes_df.join(match_counts, join_keys).select(
        "line_id", *_MATCH_KEY, "matches"
    )


def _time_slice(micros: Column) -> Column:
    return shiftright(micros, _SLICE_BITS)


def _build_count_delta(slice_micros: Column, micros: Column, delta: int) -> Column:
    return struct(
        _time_slice(slice_micros).alias("slice"),
        micros.alias("moment"),
        lit(delta).alias("change"),
    )

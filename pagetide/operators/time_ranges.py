"""Answer query 5 for many time ranges at once, without a nested-loop range join.

Time is split into hierarchical buckets (cells), each level 32 times wider than the one below. Any
range is covered exactly by a few dozen cells per level. Events are pre-aggregated per user in the
cells that the ranges need, then rolled up per range, so every join is an equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    timestamp_seconds,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)

from pagetide.functions.times import MICROS_PER_SECOND
from pagetide.operators.joins import join_summary
from pagetide.operators.questions import earliest_entry
from pagetide.workspace import materialize

_LEVEL_BITS = 5
# The widest cell spans about 550 years.
_LEVELS = 8
# Maximum number of gaps between ranges to skip at scan time. The join drops rows in other gaps.
_MAX_PUSHDOWN_GAPS = 32

_RANGE_COLUMNS = ["start_time", "end_time"]


def activity_in_ranges(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each user's earliest user name and event count per range, with inclusive bounds.

    ``events`` has one row per event. ``ranges`` has distinct ``(start_time, end_time)`` pairs in
    whole seconds; a range that ends before it starts matches nothing.
    """
    range_cells = materialize(_covering_cells(ranges), "range-cells")
    levels = sorted(range_cells.agg(collect_set(pmod("cell", _LEVELS))).first()[0]) or [
        0
    ]
    cells = [
        _cell_id(shiftright(_to_tick("event_time"), level * _LEVEL_BITS), level)
        for level in levels
    ]
    event_cells = events.filter(_build_pushdown_filter(range_cells)).withColumn(
        "cell", explode(array(*cells))
    )
    cell_totals = (
        join_summary(
            event_cells, range_cells.select("cell").distinct(), ["cell"], "left_semi"
        )
        .groupBy("user_id", "cell")
        .agg(earliest_entry().alias("first"), count("*").alias("page_count"))
    )
    return (
        cell_totals.join(range_cells, "cell")
        .groupBy("user_id", *_RANGE_COLUMNS)
        .agg(
            F.min("first")["user_name"].alias("user_name"),
            F.sum("page_count").alias("page_count"),
        )
        .select(*_RANGE_COLUMNS, "user_id", "user_name", "page_count")
    )


def _build_pushdown_filter(ranges: DataFrame) -> Column:
    """Build a pushdown predicate for the ranges' overall bounds that excludes the widest gaps."""
    # Merge ranges by start date so the unpartitioned window below has at most one row per day.
    daily_ranges = ranges.groupBy(to_date("start_time")).agg(
        F.min(unix_seconds("start_time")).alias("start"),
        F.max(unix_seconds("end_time")).alias("end"),
    )
    min_start, max_end = daily_ranges.agg(F.min("start"), F.max("end")).first()
    if min_start is None:
        return lit(False)
    preceding_rows = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = daily_ranges.select(
        F.max("end").over(preceding_rows).alias("reached"), "start"
    )
    width = col("start") - col("reached")

    def to_timestamp(seconds: int) -> Column:
        return timestamp_seconds(lit(seconds))

    event_time = col("event_time")
    predicate = event_time.between(to_timestamp(min_start), to_timestamp(max_end))
    for gap_start, gap_end in (
        gaps.filter(width > 0).orderBy(width.desc()).take(_MAX_PUSHDOWN_GAPS)
    ):
        predicate &= (event_time <= to_timestamp(gap_start)) | (
            event_time >= to_timestamp(gap_end)
        )
    return predicate


def _to_tick(time_col: str) -> Column:
    """Convert a timestamp to ticks, two per second: even for a whole second, odd for a fraction."""
    has_fraction = pmod(unix_micros(time_col), MICROS_PER_SECOND) > 0
    return 2 * unix_seconds(time_col) + has_fraction.cast("int")


def _cell_id(index: Column, level: Column | int) -> Column:
    return index * _LEVELS + level


def _covering_cells(ranges: DataFrame) -> DataFrame:
    """Return the cells that are fully contained in each range but whose parent cell is not."""
    level = col("level")
    start = _to_tick("start_time")
    stop = _to_tick("end_time") + 1

    def get_cell_bounds(cell_level: Column) -> tuple[Column, Column]:
        shift = cell_level * _LEVEL_BITS
        first_index = -call_function("shiftright", -start, shift)
        return first_index, call_function("shiftright", stop, shift)

    def index_range(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - 1)).otherwise(array())

    low, high = get_cell_bounds(level)
    inner_low, inner_high = (
        shiftleft(bound, _LEVEL_BITS) for bound in get_cell_bounds(level + 1)
    )
    has_parent_cells = (inner_low < inner_high) & (level + 1 < _LEVELS)
    edge_indexes = concat(index_range(low, inner_low), index_range(inner_high, high))
    cell_indexes = when(has_parent_cells, edge_indexes).otherwise(
        index_range(low, high)
    )
    return (
        ranges.select(
            *_RANGE_COLUMNS, explode(lit(list(range(_LEVELS)))).alias("level")
        )
        .select("*", explode(cell_indexes).alias("index"))
        .select(*_RANGE_COLUMNS, _cell_id(col("index"), level).alias("cell"))
    )

"""Window functions for skewed groups that are too large for one task.

A window partitioned by user sends all rows of the busiest bot to one task.
:class:`RangePartitionedOrder` splits such groups into blocks of roughly equal size, evaluates the
window per block, and carries one summary row across each boundary. Boundaries are sampled, but
they only affect load balancing, never the result. They are fixed before the job runs, so a retried
task sees the same blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from pagetide.functions.columns import with_column_evaluated_once

# Target rows per block. Blocks are larger if their number would otherwise exceed MAX_BLOCKS.
BLOCK_ROWS = 10_000
MAX_BLOCKS = 8000
SAMPLES_PER_BLOCK = 8

BLOCK = "block"
_CARRY = "_carry"


class RangePartitionedOrder:
    """A per-group row ordering, range-partitioned into blocks.

    ``reference_df`` is sampled for block boundaries. It should be cheap to read and distributed
    like the rows to be ordered, e.g. the input before deduplication. The ``group`` and ``order``
    columns must be non-null and together form a unique key of the rows being ordered.
    """

    def __init__(
        self, reference_df: DataFrame, group: Sequence[str], order: Sequence[str]
    ):
        self.group, self.order = list(group), list(order)
        self._cuts, self._cut_count = _sample_range_boundaries(
            reference_df, group, order
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(rows, lit(1), name)

    def running_sum(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running sum of ``value`` within each group, including the current row."""
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry_df = self._with_carry(
            rows, F.sum(value), F.sum(_CARRY).over(preceding_blocks)
        )
        window = self.within_block().rowsBetween(Window.unboundedPreceding, 0)
        total = F.sum(value).over(window) + coalesce(_CARRY, lit(0))
        return with_carry_df.select(*rows.columns, total.alias(name))

    def previous(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the previous row's value of a non-null ``column``, or null for a group's first row."""
        last_value = max_by(column, struct(*self.order))
        with_carry_df = self._with_carry(
            rows, last_value, lag(_CARRY).over(self._across_blocks())
        )
        previous_value = coalesce(lag(column).over(self.within_block()), _CARRY)
        return with_carry_df.select(*rows.columns, previous_value.alias(name))

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add ``block``, the number of boundaries at or before each row, using binary search."""
        rows = rows.withColumn(BLOCK, lit(0))
        if not self._cut_count:
            return rows
        sort_key = struct(*self.group, *self.order)
        block = col(BLOCK)
        for power in reversed(range(self._cut_count.bit_length())):
            step = 2**power
            reached_boundary = get(self._cuts, block + (step - 1)) <= sort_key
            rows = rows.withColumn(
                BLOCK, when(reached_boundary, block + step).otherwise(block)
            )
        # Predicate pushdown would inline each step into the next, tripling the expression each time.
        return with_column_evaluated_once(rows, BLOCK, block)

    def within_block(self) -> WindowSpec:
        """Return an ordered window partitioned by group and block."""
        return Window.partitionBy(*self.group, BLOCK).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(BLOCK)

    def _with_carry(
        self, rows: DataFrame, block_agg: Column, carry_expr: Column
    ) -> DataFrame:
        if not self._cut_count:
            return rows.withColumns({BLOCK: lit(0), _CARRY: lit(None)})
        # A group spans blocks only at its own boundaries, giving at most 2 * MAX_BLOCKS carry rows.
        owns_lower, owns_upper = (
            self._owns_cut(col(BLOCK) + offset) for offset in (-1, 0)
        )
        with_block_df = self.with_block(rows)
        carry_df = (
            with_block_df.filter(owns_lower | owns_upper)
            .groupBy(*self.group, BLOCK)
            .agg(block_agg.alias(_CARRY))
            .withColumn(_CARRY, carry_expr)
        )
        return with_block_df.join(broadcast(carry_df), [*self.group, BLOCK], "left")

    def _owns_cut(self, index: Column) -> Column:
        boundary = get(self._cuts, index)
        return struct(*self.group) == struct(*(boundary[name] for name in self.group))


def _sample_range_boundaries(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> tuple[Column | None, int]:
    """Return a sorted constant array of evenly spaced keys from multi-block groups, and its size."""
    row_count = rows.count()
    if row_count < 2 * BLOCK_ROWS:
        return None, 0
    sample_size = SAMPLES_PER_BLOCK * min(row_count // BLOCK_ROWS, MAX_BLOCKS)
    boundary_keys = F.filter(
        "keys", lambda _, index: (index + 1) % SAMPLES_PER_BLOCK == 0
    )
    boundaries = (
        rows.select(*group, *order)
        .sample(fraction=min(sample_size / row_count, 1.0), seed=0)
        .groupBy(*group)
        .agg(sort_array(collect_set(struct(*group, *order))).alias("keys"))
        .filter(size("keys") >= 2 * SAMPLES_PER_BLOCK)
        .select(explode(boundary_keys).alias("cut"))
    )
    json_keys = [row[0] for row in boundaries.select(to_json("cut")).take(MAX_BLOCKS)]
    parsed = from_json(
        lit(f"[{','.join(json_keys)}]"), ArrayType(boundaries.schema["cut"].dataType)
    )
    return sort_array(parsed), len(json_keys)

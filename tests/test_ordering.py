"""Range-partitioned windows must match standard windows for any range boundaries."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    row_number,
    spark_partition_id,
    timestamp_micros,
    when,
)

from pagetide.operators import ordering, ranking
from pagetide.operators.ordering import RangePartitionedOrder
from pagetide.plans.catalog import all_plans
from tests.comparing import assert_matches_sql, assert_same_rows, get_plan_sql


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 10)
    monkeypatch.setattr(ranking, "TITLES_PER_PIECE", 3)
    monkeypatch.setattr(ranking, "MAX_BROADCAST_LEADERS", 0)


@pytest.fixture
def skewed(spark):
    """Return data with a third of its rows in one group and timestamps finer than range boundaries."""
    group_col = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 200).cast("string")
    )
    time_col = timestamp_micros(col("id") * 7919 % 3001 * 300)
    return spark.range(3000).select(
        "id", group_col.alias("group"), time_col.alias("time")
    )


@pytest.mark.parametrize("share_kept", [1, 40])
def test_range_partitioned_windows_match_standard_windows(skewed, share_kept):
    order = RangePartitionedOrder(skewed, ["group"], ["time"])
    sample_df = skewed.filter(col("id") % share_kept == 0)
    window_spec = Window.partitionBy("group").orderBy("time")
    for actual_df, window_expr in [
        (order.numbered(sample_df, "result"), row_number()),
        (order.running_sum(sample_df, col("id"), "result"), F.sum("id")),
        (order.previous(sample_df, "id", "result"), lag("id")),
    ]:
        assert_same_rows(
            actual_df, sample_df.withColumn("result", window_expr.over(window_spec))
        )


def test_skewed_group_is_distributed_across_all_partitions(spark, skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = RangePartitionedOrder(skewed, ["group"], ["time"]).numbered(
        skewed, "place"
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    partition_ids = {row.task for row in rows if row.group == "hot"}
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(
    "name",
    [
        "pages_by_user",
        "domain_count_at_request",
        "topic_partition_audit",
        "user_name_history",
        "backfill_top_creators",
        "top_creator_pages",
    ],
)
def test_plans_match_reference_sql_when_groups_are_split(spark, odd_data, name):
    assert_matches_sql(
        all_plans()[name](spark, str(odd_data)), get_plan_sql(name), odd_data
    )

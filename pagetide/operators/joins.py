"""Joins between a large, possibly skewed table and its per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from pagetide.functions.columns import with_column_evaluated_once
from pagetide.operators.events import count_by
from pagetide.workspace import materialize


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on the same ``keys`` while letting Spark split skewed keys.

    Spark would otherwise run the final aggregation and the join in one stage, which it cannot
    split for skew. Recomputing a join key hides that the two sides are co-partitioned.
    """
    return df.join(
        with_column_evaluated_once(summary_df, keys[0], col(keys[0])), list(keys), how
    )


def filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, possibly with a few false positives.

    Most pages occur once. Counting key hashes finds the duplicates without shuffling strings, and
    a hash collision only adds extra rows. The hashes are materialized so Spark knows their size:
    it broadcasts a small set and falls back to a shuffle join with skew handling for a large one.
    """
    hashed_df = df.withColumn("key_hash", xxhash64(*keys))
    duplicates = (
        count_by(hashed_df, "key_hash").filter(col("amount") > 1).drop("amount")
    )
    return hashed_df.join(
        materialize(duplicates, "repeats"), "key_hash", "left_semi"
    ).drop("key_hash")

"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct, transform


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    Predicate pushdown through a plain projection inlines the expression at every reference.
    Wrapping it in a generator blocks the pushdown.
    """
    return df.withColumn(col_name, explode(array(expr)))


def with_reusable_shuffle(aggregated_df: DataFrame) -> DataFrame:
    """Let multiple branches of a query plan reuse an aggregation's shuffle instead of rescanning.

    Spark only reuses identical exchanges. The generator blocks per-branch predicate pushdown and
    column pruning, which would make the exchanges differ.
    """
    return aggregated_df.select(inline(array(struct("*"))))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if an array function references it."""
    return transform(array(expr), lambda value: func(value))[0]

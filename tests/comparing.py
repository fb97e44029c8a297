"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import importlib.util
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pagetide.plans.catalog import all_plans
from pagetide.schemas import INPUT_TABLES


def get_plan_sql(name: str) -> str | None:
    """Return the reference SQL for a plan, or None if it has none."""
    module_name = f"{all_plans()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def as_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to hashable tuples, normalizing timestamps to naive UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(
        map(_normalize_value, expected)
        if isinstance(expected, list)
        else as_tuples(expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        actual_counts == expected_counts
    ), f"surplus rows start {extra[:3]}, lacking rows start {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value

"""Helpers for running Python in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

OUTPUT_BATCH_BYTES = 4 * 1024**2

Item = TypeVar("Item")


def batch_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return arrow_udf(apply, return_type)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, which takes and yields rows as tuples."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(
            transform(iter_rows(batches)), _estimate_row_bytes, OUTPUT_BATCH_BYTES
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, holding one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def chunks(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, flushing each once its total size reaches ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size_fn(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _estimate_row_bytes(row: tuple) -> int:
    return 32 * len(row) + sum(len(value) for value in row if isinstance(value, Sized))

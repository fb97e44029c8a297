"""A sharded count-min sketch for detecting candidate duplicates among 64-bit keys.

Counters saturate at two, and a key's estimate is the minimum of its counters, so there are no false
negatives. All counters for a key are in one fixed-size shard. The sketch therefore scales by adding
shards, and no single process needs to hold all of it in memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from pagetide.llm.tasks import chunks, map_rows

DEPTH = 3
WIDTH_BITS = 16
SHARD_COUNTERS = DEPTH << WIDTH_BITS
SHARD_BYTES = SHARD_COUNTERS // 8
# This load factor gives a false positive rate of about 1% for keys seen only once.
KEYS_PER_SHARD = 1 << (WIDTH_BITS - 2)

_KEY_BATCH_SIZE = 1 << 19
# Fibonacci hashing: multiplying by 2**64 / golden ratio spreads keys across the upper bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_INDICES = np.arange(DEPTH)[:, None]


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions, with methods to build, merge and query the sketch.

    Input DataFrames must have an array column named ``keys``.
    """

    shards: int

    @classmethod
    def sized_for(cls, df: DataFrame) -> "CountMin":
        return cls((df.agg(F.sum(size("keys"))).first()[0] or 0) // KEYS_PER_SHARD + 1)

    @property
    def merged_bytes(self) -> int:
        return self.shards * SHARD_BYTES

    def count(self, df: DataFrame) -> DataFrame:
        """Build and merge per-partition sketches into ``(shard, repeated)`` rows.

        ``repeated`` is a bitmap of the shard's saturated counters.
        """
        partials = _summarize_by_shard(
            df, self._sketch, "counters binary, counts binary"
        )
        sorted_partials = partials.repartition("shard").sortWithinPartitions("shard")
        return map_rows(
            sorted_partials, _merge_partial_counts, "shard bigint, repeated binary"
        )

    def load(self, sketch: DataFrame) -> np.ndarray:
        """Collect a merged sketch into one bitmap. Callers must check ``merged_bytes`` first."""
        bitmap = np.zeros((self.shards, SHARD_BYTES), np.uint8)
        for shard, shard_bitmap in sketch.collect():
            bitmap[shard] = np.frombuffer(shard_bitmap, np.uint8)
        return bitmap.ravel()

    def may_repeat(self, bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the ``keys`` with an estimated count of two or more in a loaded sketch."""
        indices = self._places(keys)
        return (bitmap[indices >> 3] >> (indices & 7) & 1).all(axis=0)

    def repeated_keys(self, sketch: DataFrame, df: DataFrame) -> DataFrame:
        """Return each distinct ``key`` with an estimated count of two or more.

        Keys are cogrouped with their shard, so the sketch is not collected to the driver.
        """

        def query_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            keys = np.unique(
                np.frombuffer(b"".join(queries["keys"].to_pylist()), np.int64)
            )
            bitmap = np.frombuffer(shard["repeated"][0].as_py(), np.uint8)
            return pa.table({"key": keys[CountMin(shards=1).may_repeat(bitmap, keys)]})

        shard_keys = _summarize_by_shard(df, self._route, "keys binary").groupBy(
            "shard"
        )
        return shard_keys.cogroup(sketch.groupBy("shard")).applyInArrow(
            query_shard, "key bigint"
        )

    def _sketch(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the shard, index and value of each counter incremented by ``keys``."""
        indices, counts = np.unique(self._places(keys), return_counts=True)
        shards, counters = np.divmod(indices, SHARD_COUNTERS)
        return (
            shards,
            counters.astype(np.uint32),
            np.minimum(counts, 2).astype(np.uint8),
        )

    def _route(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        unique_keys = np.unique(keys)
        unique_keys = unique_keys[np.argsort(unique_keys % self.shards, kind="stable")]
        return unique_keys % self.shards, unique_keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return the global counter indices of signed 64-bit keys, one row per hash function."""
        hashes = (keys.view(np.uint64) * _HASH_MULTIPLIER).view(np.int64)
        columns = hashes >> (64 - WIDTH_BITS * (_ROW_INDICES + 1)) & (
            (1 << WIDTH_BITS) - 1
        )
        return (
            keys % self.shards * SHARD_COUNTERS + (_ROW_INDICES << WIDTH_BITS) + columns
        )


def _summarize_by_shard(
    df: DataFrame,
    summarize: Callable[[np.ndarray], tuple[np.ndarray, ...]],
    value_schema: str,
) -> DataFrame:
    """Summarize each partition's keys in batches, emitting one row per batch and shard.

    ``summarize`` must return arrays sorted by shard.
    """

    def summarize_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        key_arrays = (np.array(keys, np.int64) for (keys,) in partition)
        for chunk in chunks(key_arrays, lambda keys: len(keys) + 1, _KEY_BATCH_SIZE):
            shards, *values = summarize(np.concatenate(chunk))
            shard_ids, start_offsets = np.unique(shards, return_index=True)
            shard_values = (
                map(bytes, np.split(column, start_offsets[1:])) for column in values
            )
            yield from zip(shard_ids.tolist(), *shard_values)

    return map_rows(
        df.select("keys"), summarize_partition, f"shard bigint, {value_schema}"
    )


def _merge_partial_counts(partials: Iterator[tuple]) -> Iterator[tuple]:
    for shard, shard_partials in groupby(partials, itemgetter(0)):
        totals = np.zeros(SHARD_COUNTERS, np.uint8)
        for _, counters, counts in shard_partials:
            indices = np.frombuffer(counters, np.uint32)
            totals[indices] = np.minimum(
                totals[indices] + np.frombuffer(counts, np.uint8), 2
            )
        yield shard, np.packbits(totals == 2, bitorder="little").tobytes()

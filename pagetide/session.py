"""Spark session configuration and a helper for running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults, applied only if not already set on the session.
_RUNTIME_CONFIG = {
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small cached micro-batch to write fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Python workers use memory outside the executor heap, so send long strings in small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Static configs, which can only be set at session startup.
_STARTUP_CONFIG = {
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the consumer generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults and set the time zone to UTC for all dates, labels and partitions."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (_RUNTIME_CONFIG | _local_mode_config(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return configure(builder.getOrCreate())


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently. Wait for all before raising the first error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    for future in futures:
        future.result()


def _local_mode_config(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings that give each stage about one task per core at any data size."""
    if not is_local(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }

"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pagetide.files import Location, ManagedDirectory
from pagetide.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PENDING_CLEANUP: ContextVar[list[ManagedDirectory]] = ContextVar("tables to release")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_target(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so it broadcasts the result only if it is actually small.
    """
    spark = rows.sparkSession
    folder = ManagedDirectory(Location(spark, get_shared_folder(spark)), f"{purpose}-")
    _PENDING_CLEANUP.get([]).append(folder)
    rows.write.parquet(folder.path, "append")
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block when it exits."""
    folders: list[ManagedDirectory] = []
    token = _PENDING_CLEANUP.set(folders)
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the ``with`` block exits."""
    with temporary_tables():
        yield materialize(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

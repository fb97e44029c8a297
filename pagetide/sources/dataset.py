"""Batch and streaming readers for a folder of input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pagetide.files import Location
from pagetide.operators.events import from_history
from pagetide.schemas import INPUT_TABLES
from pagetide.session import configure

# Jobs cache each micro-batch, so a large backlog is split into batches of at most this size.
MAX_BATCH_BYTES = 64 * 1024**3
DEFAULT_TRIGGER_LIMITS = {"maxBytesPerTrigger": MAX_BATCH_BYTES}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    limits: Mapping[str, int] = DEFAULT_TRIGGER_LIMITS,
) -> DataFrame:
    """Stream a Parquet file, or a folder to which files are added, oldest file first."""
    source = Location(spark, path)
    if source.is_file():
        # The file source accepts a directory or a glob, but not a plain file path.
        path = source.path.removesuffix(source.name) + "{" + source.name + "}"
    return spark.readStream.schema(schema).options(**limits).parquet(path)


class Dataset:
    """The input tables in one folder, each a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), INPUT_TABLES[name])

    def events(self) -> DataFrame:
        """Read the event history with the schema that the operators expect."""
        return from_history(self.table("page_creates"))

    def event_stream(self) -> DataFrame:
        """Stream the event history. Micro-batches are not guaranteed to be in arrival order."""
        return from_history(self.stream("page_creates"))

    def stored_lookups(self) -> dict[str, DataFrame]:
        """Read the four lookup tables saved by a previous run, keyed by name."""
        table_names = [name for name in INPUT_TABLES if name.startswith("stored_")]
        return {name.removeprefix("stored_"): self.table(name) for name in table_names}

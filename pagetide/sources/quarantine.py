"""Quarantine tables for rejected input, storing the original content and a rejection reason."""

from pyspark.sql import SparkSession

from pagetide.operators.messages import RECORD_KEY
from pagetide.schemas import FEED_LINES
from pagetide.sources.tables import ParquetTable


def rejected_records(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for topic records that are not valid events."""
    schema = "msg_partition int, msg_offset bigint, msg_time timestamp, msg_value binary, reason string"
    return ParquetTable(spark, path, schema, RECORD_KEY)


def rejected_lines(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for feed lines with an invalid payload."""
    return ParquetTable(spark, path, f"{FEED_LINES}, reason string", ["line_id"])


def rejected_csv_records(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for buffer CSV records that cannot be parsed."""
    schema = "file_id bigint, record string, reason string"
    return ParquetTable(spark, path, schema, ["file_id", "record"])

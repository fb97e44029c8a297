"""Report tables. Hourly data volume is small, so they are partitioned by day."""

from pyspark.sql import SparkSession

from pagetide.schemas import REPORT_SNAPSHOTS
from pagetide.sources.tables import ParquetTable, daily_partitioning

HOURLY_COUNTS_SCHEMA = (
    "time_start timestamp, time_end timestamp, domain string, amount bigint"
)
BOT_COUNTS_SCHEMA = "as_of timestamp, domain string, created_by_bots bigint"
TOP_CREATORS_SCHEMA = (
    "as_of timestamp, place int, user_name string, user_id bigint, amount bigint, "
    "titles array<string>"
)


def snapshot_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table that stores all three reports as JSON, per refresh."""
    return ParquetTable(
        spark, path, REPORT_SNAPSHOTS, ["as_of", "rid"], daily_partitioning("as_of")
    )


def hourly_counts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the flattened table for report 1: page counts per hour and domain."""
    return ParquetTable(
        spark,
        path,
        HOURLY_COUNTS_SCHEMA,
        ["time_start", "domain"],
        daily_partitioning("time_start"),
    )


def bot_counts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the flattened table for report 2: bot-created page counts per refresh and domain."""
    return ParquetTable(
        spark, path, BOT_COUNTS_SCHEMA, ["as_of", "domain"], daily_partitioning("as_of")
    )


def top_creators_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the flattened table for report 3: top page creators per refresh."""
    return ParquetTable(
        spark,
        path,
        TOP_CREATORS_SCHEMA,
        ["as_of", "place"],
        daily_partitioning("as_of"),
    )

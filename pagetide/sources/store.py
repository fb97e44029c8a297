"""Access to the tables that the jobs maintain under a single root folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from pagetide.operators.events import union_all
from pagetide.operators.snapshots import latest_reports
from pagetide.sources import quarantine
from pagetide.sources.event_table import EventTable
from pagetide.sources.lookups import LookupTable, union_lookups, open_lookups
from pagetide.sources.report_tables import snapshot_table
from pagetide.sources.rolling_buffer import RollingBuffer, buffer_table
from pagetide.sources.tables import ParquetTable


class Store:
    """A catalog of the persisted tables and their paths under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def events(self) -> EventTable:
        return EventTable(self.spark, f"{self.folder}/events")

    def lookups(self) -> dict[str, LookupTable]:
        return open_lookups(self.spark, self.folder)

    def buffer(self) -> RollingBuffer:
        return RollingBuffer(self.spark, f"{self.folder}/buffer")

    def written_buffer(self) -> ParquetTable:
        return buffer_table(self.spark, f"{self.folder}/written_buffer")

    def open_gaps(self) -> ParquetTable:
        schema = "table_name string, uri string"
        key = ["table_name", "uri"]
        return ParquetTable(self.spark, f"{self.folder}/open_gaps", schema, key)

    def snapshots(self) -> ParquetTable:
        return snapshot_table(self.spark, f"{self.folder}/report_snapshots")

    def rejected_records(self) -> ParquetTable:
        return quarantine.rejected_records(
            self.spark, f"{self.folder}/rejected_records"
        )

    def rejected_lines(self) -> ParquetTable:
        return quarantine.rejected_lines(self.spark, f"{self.folder}/rejected_lines")

    def compact(self) -> None:
        """Compact the small files from streaming writes and deduplicate the lookup tables."""
        self.events().compact()
        self.snapshots().compact()
        for table in self.lookups().values():
            table.compact()

    def lookup_rows(self) -> DataFrame:
        """Union all four lookup tables into a common schema."""
        return union_lookups(
            {name: table.read() for name, table in self.lookups().items()}
        )

    def status(self) -> DataFrame:
        """Return consumer status: a ``row_count`` per table and each report's latest ``response``."""
        tables = {
            "rejects": self.rejected_records(),
            "buffer": self.buffer(),
            **self.lookups(),
        }
        row_counts = [
            table.read().agg(lit(name).alias("item"), count("*").alias("row_count"))
            for name, table in tables.items()
        ]
        reports = latest_reports(self.snapshots().read()).select(
            concat(lit("report_"), "rid").alias("item"),
            lit(1).alias("row_count"),
            "response",
        )
        return union_all(*row_counts, reports)

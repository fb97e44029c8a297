"""Read and write query results as folders of UTF-8 JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetide.files import Location


def write_json_export(
    rows: DataFrame, folder: str, split_by: str | None = None
) -> None:
    """Write ``rows``, optionally partitioned by ``split_by``, overwriting any previous export.

    Fails if the folder contains unrelated files.
    """
    allowed_pattern = f"{split_by}=*" if split_by else "part-*.json"
    Location(rows.sparkSession, folder).require_only([allowed_pattern])
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.save(folder, "json", "overwrite", partitionBy=split_by)


def read_json_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read an export, failing on any line that does not match the schema."""
    return spark.read.json(folder, schema, mode="FAILFAST")

"""Read and write the report buffer as multi-line CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_csv,
    when,
    xxhash64,
)

from pagetide.files import Location
from pagetide.functions.times import format_time, parse_time
from pagetide.functions.values import format_flag, parse_flag, parse_integer
from pagetide.session import configure

# The CSV header of a buffer file, and the corresponding event columns.
HEADER = ("time", "domain", "page_title", "user_name", "user_id", "is_bot", "interval")
RECORD_COLUMNS = (
    "event_time",
    "domain",
    "page_title",
    "user_name",
    "user_id",
    "is_bot",
    "event_hour",
)

WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved. The line
# separator is explicit because auto-detection would also rewrite line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Write each archived ``(file_id, csv_text)`` row to a separate file under ``file_id=<id>``."""
    # Strip the trailing newline, since the text writer appends one.
    text = regexp_replace("csv_text", r"\n\z", "").alias("csv_text")
    num_partitions = archive.sparkSession.sparkContext.defaultParallelism
    files = archive.select("file_id", text).repartition(num_partitions, "file_id")
    files.write.partitionBy("file_id").text(folder)


def read_records(spark: SparkSession, folder: str, own_save: bool = False) -> DataFrame:
    """Parse a folder of buffer files. Invalid records include a ``reason`` and their CSV text.

    ``file_id`` comes from ``file_id=<id>`` in the path, falling back to a hash of the path. An
    empty field invalidates a record unless ``own_save`` is set. Set it for files written by
    :func:`save_buffer`, where an empty field always represents an empty string.
    """
    normalize_empty = coalesce if own_save else nullif
    parsed_columns = {
        "event_time": parse_time(col("time")),
        **{
            name: normalize_empty(name, lit(""))
            for name in ("domain", "page_title", "user_name")
        },
        "user_id": parse_integer(col("user_id")),
        "is_bot": parse_flag(col("is_bot")),
        "event_hour": parse_time(col("interval")),
    }
    corrupt_record = col("misshapen")
    has_bad_value = greatest(*(column.isNull() for column in parsed_columns.values()))
    reason = when(corrupt_record.isNotNull(), WRONG_FIELD_COUNT).when(
        has_bad_value, BAD_VALUE
    )
    record_text = coalesce(corrupt_record, to_csv(struct(*HEADER), _CSV_OPTIONS))
    return _read_fields(spark, folder).select(
        "file_id",
        *(column.alias(name) for name, column in parsed_columns.items()),
        reason.alias("reason"),
        when(reason.isNotNull(), record_text).alias("record"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull()).drop("reason", "record")


def filter_invalid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull()).select(
        "file_id", "record", "reason"
    )


def save_buffer(buffer: DataFrame, folder: str) -> None:
    """Write a buffer as CSV files, overwriting any previous save in the folder."""
    Location(buffer.sparkSession, folder).require_only(["part-*.csv"])
    formatted = buffer.withColumns(
        {
            "event_time": format_time("event_time"),
            "is_bot": format_flag(col("is_bot")),
            "event_hour": format_time("event_hour"),
        }
    )
    formatted.select(*RECORD_COLUMNS).toDF(*HEADER).write.csv(
        folder, "overwrite", **_CSV_OPTIONS
    )


def _read_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read all fields as strings, with the raw text of corrupt records in ``misshapen``."""
    column_names = [*HEADER, "misshapen"]
    raw = configure(spark).read.csv(
        folder,
        ", ".join(f"`{name}` string" for name in column_names),
        multiLine=True,
        columnNameOfCorruptRecord="misshapen",
        recursiveFileLookup=True,
        maxColumns=_field_count_upper_bound(spark, folder),
        **_CSV_OPTIONS,
    )
    path = col("_metadata.file_path")
    file_id = regexp_extract(path, "/file_id=(-?[0-9]+)/", 1).try_cast("bigint")
    # The reader validates the field count only when all columns are selected. Passing the whole
    # record through a generator prevents column pruning and predicate pushdown into the scan.
    all_fields = inline(array(struct(*column_names)))
    is_blank = coalesce(col("misshapen").rlike(r"\A[\r\n]*\z"), lit(False))
    return (
        raw.select(coalesce(file_id, xxhash64(path)).alias("file_id"), all_fields)
        .filter(~is_blank)
        .withColumn("interval", regexp_replace("interval", r"\r\z", ""))
    )


def _field_count_upper_bound(spark: SparkSession, folder: str) -> int:
    """Compute a safe ``maxColumns``. The reader fails the whole job if a record exceeds it."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    comma_count = length("value") - length(replace("value", lit(",")))
    commas_per_file = lines.groupBy("_metadata.file_path").agg(
        F.sum(comma_count).alias("commas")
    )
    return (commas_per_file.agg(F.max("commas")).first()[0] or 0) + len(HEADER) + 2

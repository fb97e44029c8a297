"""Readers for the server-sent event feed, captured as text files.

A capture is a folder of files ``1.txt``, ``2.txt`` and so on, numbered in write order.
Each file is read by a single task, so the recorder should rotate files every few megabytes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, regexp_extract, shiftleft, split

from pagetide.session import configure
from pagetide.sources.dataset import DEFAULT_TRIGGER_LIMITS

_LINE_NUMBER_BITS = 32
_READ_OPTIONS = {"wholetext": True, "pathGlobFilter": "[0-9]*.txt"}


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured feed with the :data:`pagetide.schemas.FEED_LINES` schema."""
    return _to_feed_lines(configure(spark).read.text(folder, **_READ_OPTIONS))


def stream_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_captures`, but return a stream that picks up new files."""
    reader = configure(spark).readStream.options(**DEFAULT_TRIGGER_LIMITS)
    return _to_feed_lines(reader.text(folder, **_READ_OPTIONS))


def _to_feed_lines(files: DataFrame) -> DataFrame:
    """Split capture files into feed lines.

    Text files have no offsets or arrival times, so these are derived from the file number, line
    number and file modification time.
    """
    file_number = regexp_extract("_metadata.file_name", "^[0-9]+", 0).cast("bigint")
    lines = files.select(
        file_number.alias("connection_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        posexplode(split("value", r"\r\n|\r|\n")).alias("line_number", "line_text"),
    )
    line_id = shiftleft("connection_id", _LINE_NUMBER_BITS) + col("line_number")
    return lines.select(
        line_id.alias("line_id"), "connection_id", "received_at", "line_text"
    )

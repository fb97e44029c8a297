"""Parsing, truncation and formatting of UTC timestamps."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000

# Reports, requests and buffer files use LABEL_FORMAT; event messages use MESSAGE_FORMAT.
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
MESSAGE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
LABEL_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"
MESSAGE_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]+)?Z"


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, interval // timedelta(microseconds=1))
    )


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return floor_time(timestamp, timedelta(hours=1))


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch, so consecutive hours differ by one."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def format_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``."""
    return date_format(timestamp, LABEL_FORMAT)


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return _parse_timestamp(text, LABEL_PATTERN)


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``, truncated to seconds. Return null if invalid."""
    return _parse_timestamp(text, MESSAGE_PATTERN)


def collect_timestamps(df: DataFrame, *agg_exprs: Column) -> list[datetime | None]:
    """Collect timestamp aggregates as UTC datetimes, regardless of the system time zone."""
    return [column[0].as_py() for column in df.agg(*agg_exprs).toArrow().columns]


def get_time_range(df: DataFrame, col_name: str) -> list[datetime | None]:
    """Return the min and max timestamps in ``col_name``. Both are None if ``df`` is empty."""
    return collect_timestamps(df, F.min(col_name), F.max(col_name))


def _parse_timestamp(text: Column, pattern: str) -> Column:
    # The cast rejects invalid dates but accepts many formats, so the regex enforces the format.
    utc_text = concat(substring(text, 1, len(LABEL_FORMAT)), lit("Z"))
    return when(text.rlike(rf"\A{pattern}\z"), utc_text.try_cast("timestamp"))

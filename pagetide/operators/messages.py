"""Extract JSON event messages from the feed, and validate, decode and encode them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    greatest,
    lit,
    ltrim,
    struct,
    substr,
    to_json,
    try_validate_utf8,
    when,
)

from pagetide.functions.columns import with_column_evaluated_once
from pagetide.functions.strict_json import is_object, is_well_formed, with_parsed_json
from pagetide.functions.times import MESSAGE_FORMAT, floor_to_hour, parse_event_time
from pagetide.functions.values import ANONYMOUS_ID, default_user_id
from pagetide.operators.events import topic_seq
from pagetide.schemas import EVENT_COLUMNS, EVENT_JSON

# Prefix of the server-sent event (SSE) field that contains the payload.
DATA_PREFIX = "data:"

OK = "ok"
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

RECORD_KEY = ("msg_partition", "msg_offset")

# Maps event columns to the message fields they are copied from unchanged. All are required.
_COPIED_FIELDS = {
    "domain": "meta.domain",
    "page_id": "page_id",
    "page_title": "page_title",
    "uri": "meta.uri",
    "user_name": "performer.user_text",
    "is_bot": "performer.user_is_bot",
}


def is_data_line(line: Column) -> Column:
    """Check whether a feed line contains a payload."""
    return line.startswith(DATA_PREFIX)


def strip_data_prefix(line: Column) -> Column:
    """Extract the payload from a data line by removing the prefix and leading spaces."""
    return ltrim(substr(line, lit(len(DATA_PREFIX) + 1)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter the feed to data lines and add a ``payload`` column."""
    text = col("line_text")
    return lines.filter(is_data_line(text)).withColumn(
        "payload", strip_data_prefix(text)
    )


def validate_payloads(lines: DataFrame) -> DataFrame:
    """Return data lines with a ``well_formed`` flag, keeping ``line_text`` only if malformed."""
    validated_df = data_lines(lines).withColumn(
        "well_formed", is_well_formed(col("payload"))
    )
    return validated_df.withColumn(
        "line_text", when(~col("well_formed"), col("line_text"))
    )


def message_text(payload: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def decode_events(df: DataFrame, payload: Column) -> DataFrame:
    """Add a ``status`` and the event columns, which are null unless the status is ``ok``.

    Valid messages are parsed once. Only failures are parsed again, to distinguish malformed JSON
    from a field type mismatch.
    """
    text = message_text(payload)
    parsed_df = with_parsed_json(df, "message", text, EVENT_JSON)
    raw_time = col("message.meta.dt")
    timestamped_df = with_column_evaluated_once(
        parsed_df, "event_time", parse_event_time(raw_time)
    )

    fields = {column: col(f"message.{path}") for column, path in _COPIED_FIELDS.items()}
    has_null_field = greatest(
        raw_time.isNull(), *(field.isNull() for field in fields.values())
    )
    status = (
        when(col("message").isNull() & ~is_object(text), MALFORMED_JSON)
        .when(has_null_field, MISSING_FIELD)
        .when(col("event_time").isNull(), BAD_TIMESTAMP)
        .otherwise(OK)
    )
    fields |= {
        "event_time": col("event_time"),
        "event_hour": floor_to_hour("event_time"),
        "user_id": default_user_id("message.performer.user_id"),
    }
    is_valid = col("status") == OK
    return with_column_evaluated_once(timestamped_df, "status", status).select(
        *df.columns,
        "status",
        *(when(is_valid, fields[column]).alias(column) for column in EVENT_COLUMNS),
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode the feed's data lines, keeping ``line_text`` only for rejected lines."""
    decoded_df = decode_events(data_lines(lines), col("payload")).drop("payload")
    return decoded_df.withColumn("line_text", _only_if_rejected("line_text"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode topic records, keeping raw bytes only for rejected ones to reduce shuffle size."""
    messages = records.select(*RECORD_KEY, "msg_time", "msg_value")
    decoded_df = decode_events(messages, col("msg_value"))
    return decoded_df.withColumn("msg_value", _only_if_rejected("msg_value"))


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded rows that failed validation, with their rejection ``reason``."""
    rejected_df = decoded_df.filter(col("status") != OK)
    return rejected_df.drop(*EVENT_COLUMNS).withColumnRenamed("status", "reason")


def feed_events(decoded_df: DataFrame) -> DataFrame:
    """Extract valid events from decoded feed lines."""
    arrival_cols = {"arrived_at": col("received_at"), "seq": col("line_id")}
    valid_df = decoded_df.filter(col("status") == OK).withColumns(arrival_cols)
    return valid_df.select("line_id", *arrival_cols, *EVENT_COLUMNS)


def topic_events(decoded_df: DataFrame) -> DataFrame:
    """Extract valid events from decoded topic records."""
    arrival_cols = {
        "arrived_at": col("msg_time"),
        "seq": topic_seq("msg_time", *RECORD_KEY),
    }
    valid_df = decoded_df.filter(col("status") == OK).withColumns(arrival_cols)
    return valid_df.select(*RECORD_KEY, *arrival_cols, *EVENT_COLUMNS)


def encode_event() -> Column:
    """Serialize an event as a JSON message that round-trips. Omits the id of anonymous users."""
    meta = struct(
        "domain", date_format("event_time", MESSAGE_FORMAT).alias("dt"), "uri"
    )
    performer = struct(
        col("user_name").alias("user_text"),
        when(col("user_id") != ANONYMOUS_ID, col("user_id")).alias("user_id"),
        col("is_bot").alias("user_is_bot"),
    )
    message = struct(
        meta.alias("meta"), "page_id", "page_title", performer.alias("performer")
    )
    return to_json(message, {"ignoreNullFields": "true"})


def _only_if_rejected(column: str) -> Column:
    return when(col("status") != OK, col(column))

"""Individual transformation steps used by the jobs, each applied to a full table.

Each returns the output of one ingestion or reporting stage, for data exploration and debugging.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from pagetide.functions import strict_json, times, values
from pagetide.functions.arguments import Time, require_id
from pagetide.operators import events, messages, questions, ranking, reports, snapshots
from pagetide.operators.reports import ReportWindow
from pagetide.plans.defaults import AS_OF, DOMAINS, RANGE_END, RANGE_START
from pagetide.schemas import EVENT_COLUMNS, EVENT_JSON
from pagetide.sources.buffer_csv import HEADER, RECORD_COLUMNS
from pagetide.sources.dataset import Dataset
from pagetide.sources.topic import open_topic
from pagetide.streaming.runner import Progress, run_stream
from pagetide.workspace import new_target


def filter_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines that contain a payload."""
    return _read_data_lines(spark, data_dir).drop("payload")


def strip_data_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload from each data line without validating it."""
    return _read_data_lines(spark, data_dir).select("line_id", "payload")


def sse_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's well-formed JSON payloads, which are the ones the producer publishes."""
    payloads = messages.validate_payloads(Dataset(spark, data_dir).table("feed_lines"))
    return payloads.filter("well_formed").select("line_id", "received_at", "payload")


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight raw event fields from each parseable feed payload, before validation."""
    return _read_parsed_payloads(spark, data_dir).select(
        "line_id",
        "message.meta.*",
        "message.page_id",
        "message.page_title",
        "message.performer.*",
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's raw timestamp and its parsed value, which is null if invalid."""
    event_time = times.parse_event_time(col("dt")).alias("event_time")
    return parse_json(spark, data_dir).select("line_id", "dt", event_time)


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and decode each message as text, or null if it is not valid UTF-8."""
    records = open_topic(
        spark, Dataset(spark, data_dir).path("topic_records")
    ).subscribe()
    message_col = messages.message_text(col("msg_value")).alias("message")
    decoded = records.select(*messages.RECORD_KEY, "msg_time", message_col)
    base_dir = new_target(spark, "subscription")
    writer = decoded.writeStream.format("parquet").option(
        "path", f"{base_dir}/messages"
    )
    run_stream(spark, writer, Progress(f"{base_dir}/progress"))
    return spark.read.schema(decoded.schema).parquet(f"{base_dir}/messages")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic's valid messages into typed events."""
    decoded = messages.decode_records(Dataset(spark, data_dir).table("topic_records"))
    return (
        messages.topic_events(decoded)
        .select(*messages.RECORD_KEY, *EVENT_COLUMNS)
        .distinct()
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each historical event as a JSON message."""
    return _read_events(spark, data_dir).select(
        "seq", messages.encode_event().alias("message")
    )


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the event history with the topic's events, keeping duplicates."""
    combined = events.union_all(
        _read_events(spark, data_dir), normalize_events(spark, data_dir)
    )
    return combined.select(*EVENT_COLUMNS)


def default_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's creator, defaulting the user id to 0 for anonymous users."""
    return _read_events(spark, data_dir).select("seq", "user_name", "user_id")


def bot_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's bot flag and its string representation in the buffer CSV."""
    flag_text = values.format_flag(col("is_bot")).alias("flag_text")
    return _read_events(spark, data_dir).select("seq", "is_bot", flag_text)


def floor_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and hourly bucket."""
    return _read_events(spark, data_dir).select("seq", "event_time", "event_hour")


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event's timestamp and hour as they appear in reports and the buffer CSV."""
    formatted_cols = [
        times.format_time(name).alias(name) for name in ("event_time", "event_hour")
    ]
    return _read_events(spark, data_dir).select("seq", *formatted_cols)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven buffer columns from the event history, renamed to match the CSV header."""
    return _read_events(spark, data_dir).select(*RECORD_COLUMNS).toDF(*HEADER)


def table_scan(
    spark: SparkSession, data_dir: str, user_id: int | str | None = None
) -> DataFrame:
    """Scan ``stored_user_pages``, pushing down a filter on ``user_id`` if one is given."""
    stored = Dataset(spark, data_dir).table("stored_user_pages")
    return (
        stored
        if user_id is None
        else events.with_key(stored, "user_id", [require_id(user_id)])
    )


def filter_by_key(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = DOMAINS
) -> DataFrame:
    """Return the events whose domain exactly matches one of ``domains``."""
    return _select_event_columns(
        events.with_key(_read_events(spark, data_dir), "domain", domains)
    )


def filter_time_range(
    spark: SparkSession, data_dir: str, start: Time = RANGE_START, end: Time = RANGE_END
) -> DataFrame:
    """Return the events between ``start`` and ``end``, inclusive."""
    return _select_event_columns(
        events.in_time_range(_read_events(spark, data_dir), start, end)
    )


def filter_hour(spark: SparkSession, data_dir: str, as_of: Time = AS_OF) -> DataFrame:
    """Return the events in the hour that the ``as_of`` refresh adds to report 1."""
    end = ReportWindow(as_of).end
    return _select_event_columns(
        events.filter_hour_range(
            _read_events(spark, data_dir), end - timedelta(hours=1), end
        )
    )


def filter_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events created by bots."""
    return _select_event_columns(
        events.filter_bot_events(_read_events(spark, data_dir))
    )


def retain_recent(spark: SparkSession, data_dir: str, as_of: Time = AS_OF) -> DataFrame:
    """Return the events within the report buffer's retention period."""
    return _select_event_columns(
        events.recent_events(_read_events(spark, data_dir), as_of)
    )


def count_by_key(
    spark: SparkSession, data_dir: str, key: str = "user_name"
) -> DataFrame:
    """Count events grouped by the ``key`` column."""
    return events.count_by(_read_events(spark, data_dir), key)


def first_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user name's first id by arrival order, as report 3 does for multiple ids."""
    first_id = min_by("user_id", "seq").alias("user_id")
    return _read_events(spark, data_dir).groupBy("user_name").agg(first_id)


def top_k_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 user names by total event count, breaking ties by ascending name."""
    return ranking.top_names(_read_events(spark, data_dir))


def ordered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user name's titles in arrival order, with a bounded page size."""
    return ranking.paginate_titles(_read_events(spark, data_dir))


def sorted_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user id's distinct URIs, numbered in ascending order."""
    return questions.sorted_uris(_read_events(spark, data_dir), "user_id")


def report_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report window bounds for each hour in which events arrived."""
    as_of = times.floor_to_hour("arrived_at").alias("as_of")
    start, end = reports.report_bounds(col("as_of"))
    refreshes = _read_events(spark, data_dir).select(as_of).distinct()
    return refreshes.withColumns({"time_start": start, "time_end": end})


def domain_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of single-entry domain-to-count maps for each event hour."""
    statistics = snapshots.as_domain_maps(col("counts")).alias("statistics")
    hourly_counts = snapshots.domain_counts_by_hour(_read_events(spark, data_dir))
    return hourly_counts.select("event_hour", statistics)


def nest_reports(spark: SparkSession, data_dir: str, as_of: Time = AS_OF) -> DataFrame:
    """Return the three reports for ``as_of`` as nested columns, before JSON serialization."""
    return snapshots.nested_reports(_read_events(spark, data_dir), as_of)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).events()


def _select_event_columns(rows: DataFrame) -> DataFrame:
    return rows.select("seq", *EVENT_COLUMNS)


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.data_lines(Dataset(spark, data_dir).table("feed_lines"))


def _read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _read_data_lines(spark, data_dir)
    parsed = strict_json.with_parsed_json(lines, "message", col("payload"), EVENT_JSON)
    return parsed.filter(col("message").isNotNull())

"""Explicit schemas for all job inputs. Schema inference is never used."""

# The fields of a page-creation message that the jobs use. All others are ignored.
EVENT_JSON = (
    "struct<meta: struct<domain: string, dt: string, uri: string>, "
    "page_id: bigint, page_title: string, "
    "performer: struct<user_text: string, user_id: bigint, user_is_bot: boolean>>"
)

EVENT = (
    "event_time timestamp, event_hour timestamp, domain string, page_id bigint, "
    "page_title string, uri string, user_name string, user_id bigint, is_bot boolean"
)
EVENT_COLUMNS = tuple(field.split()[0] for field in EVENT.split(","))

# Storage type of the arrival sequence; see :func:`pagetide.operators.events.stored_seq`.
STORED_SEQ = "struct<position: bigint, partition: int, offset: bigint>"

PAGE_CREATES = (
    "seq bigint, arrived_at timestamp, event_time timestamp, domain string, page_id bigint, "
    "page_title string, uri string, user_name string, user_id bigint, is_bot boolean"
)
TOPIC_RECORDS = (
    "msg_offset bigint, msg_partition int, msg_time timestamp, topic string, "
    "msg_key binary, msg_value binary"
)
FEED_LINES = (
    "line_id bigint, connection_id bigint, received_at timestamp, line_text string"
)
BUFFER_FILES = "file_id bigint, csv_text string"
DOMAIN_PAGES = "domain string, uri string"
USER_PAGES = "user_id bigint, uri string"
PAGE_URIS = "page_id bigint, uri string"
USER_DATES = "user_id bigint, event_time timestamp, uri string, user_name string"
API_REQUESTS = (
    "request_id bigint, received_at timestamp, query_number int, params struct<"
    "user_id: string, domain: string, page_id: string, start_time: string, end_time: string>"
)
REPORT_SNAPSHOTS = "as_of timestamp, rid int, response string"

INPUT_TABLES = {
    "page_creates": PAGE_CREATES,
    "topic_records": TOPIC_RECORDS,
    "feed_lines": FEED_LINES,
    "buffer_files": BUFFER_FILES,
    "stored_domain_pages": DOMAIN_PAGES,
    "stored_user_pages": USER_PAGES,
    "stored_page_uris": PAGE_URIS,
    "stored_user_dates": USER_DATES,
    "api_requests": API_REQUESTS,
    "report_snapshots": REPORT_SNAPSHOTS,
}

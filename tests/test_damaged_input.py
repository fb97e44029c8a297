"""Fuzz the readers against pure-Python references on thousands of randomly corrupted inputs.

All input text here is synthetic and intentionally corrupted.
"""

import csv
import io
import json
import random
import re
from datetime import datetime
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql.functions import col

from pagetide.functions.strict_json import is_well_formed
from pagetide.functions.values import title_from_uri
from pagetide.operators.messages import decode_events
from pagetide.sources import buffer_csv
from tests.comparing import assert_same_rows
from tests.odd_tables import at, message

INVALID_JSON = object()


def generate_malformed_messages(count):
    rng = random.Random(3)
    valid_payload = message(
        (0, None, at("30 20:15:45"), "a.example", 51, "Té", "/wiki/T", "Ann", 9, False)
    )
    fragments = [
        *"{}[]\":,\\ \t\n\r\0/-+.e019TZx'",
        "null",
        "true",
        "[]",
        "{}",
        "",
        "",
        "\u00a0",
    ]
    tokens = re.findall(r'"[^"]*"|\w+|.', valid_payload)
    for _ in range(count):
        parts = list(rng.choice([valid_payload, tokens]))
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(parts) + 1)
            parts[index : index + rng.choice([0, 1])] = [rng.choice(fragments)]
        yield "".join(parts)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def reference_status(text):
    document = parse_strict_json(text)
    if not isinstance(document, dict):
        return "malformed_json"
    meta = document.get("meta")
    performer = document.get("performer")
    if not (isinstance(meta, dict) and isinstance(performer, dict)):
        return "missing_field"
    text_fields = [*map(meta.get, ["domain", "dt", "uri"]), document.get("page_title")]
    if (
        None in [*text_fields, performer.get("user_text")]
        or type(document.get("page_id")) is not int
        or type(performer.get("user_id")) not in (int, type(None))
        or type(performer.get("user_is_bot")) is not bool
    ):
        return "missing_field"
    timestamp_match = re.fullmatch(
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?Z", str(meta["dt"])
    )
    try:
        datetime.fromisoformat(timestamp_match[1] if timestamp_match else "")
    except ValueError:
        return "bad_timestamp"
    return "ok"


def test_malformed_message_status_matches_python_reference(spark):
    payloads = list(generate_malformed_messages(20_000))
    decoded_df = decode_events(
        spark.createDataFrame(pa.table({"text": payloads})), col("text")
    )
    assert_same_rows(
        decoded_df.select("text", "status", is_well_formed(col("text"))),
        [
            (text, reference_status(text), parse_strict_json(text) is not INVALID_JSON)
            for text in payloads
        ],
    )


def reference_title(uri):
    _, separator, encoded_title = uri.partition("/wiki/")
    if not separator or re.search("%(?![0-9A-Fa-f]{2})", encoded_title):
        return None
    try:
        return unquote_to_bytes(encoded_title).decode()
    except UnicodeDecodeError:
        return None


def test_title_decoding_matches_python_reference(spark):
    rng = random.Random(4)
    escapes = "%25 %2b %EF %BF %bd %EF%BF%BD %C3 %A9 %F0%9F %98%80 %00".split()
    fragments = [*escapes, "%", "41", "+", "é", "😀", "\ufffd", "/wiki/"]
    uris = [
        "/wiki/" + "".join(rng.choices(fragments, k=rng.randrange(5)))
        for _ in range(20_000)
    ]
    pages_df = spark.createDataFrame(pa.table({"uri": uris}))
    titles_df = pages_df.withColumn("title", title_from_uri(col("uri")))
    assert_same_rows(titles_df, [(uri, reference_title(uri)) for uri in uris])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(5)
    event_time = datetime(2024, 1, 23, 17)

    def make_field():
        return "".join(rng.choices('",\\ \t\r\n#a', k=rng.randint(1, 4)))

    records = [
        (
            event_time,
            make_field(),
            make_field(),
            make_field(),
            user_id,
            True,
            event_time,
        )
        for user_id in range(6000)
    ]
    (tmp_path / "given").mkdir()
    for part, line_ending in enumerate(["\n", "\r\n"]):
        content = io.StringIO()
        writer = csv.writer(content, lineterminator=line_ending)
        writer.writerows([buffer_csv.HEADER, *records[part::2]])
        (tmp_path / "given" / f"{part}.csv").write_bytes(content.getvalue().encode())

    def read_valid_records(subdir):
        records_df = buffer_csv.read_records(spark, f"{tmp_path}/{subdir}")
        return buffer_csv.filter_valid_records(records_df).drop("file_id")

    assert_same_rows(read_valid_records("given"), records)
    buffer_csv.save_buffer(read_valid_records("given"), f"{tmp_path}/saved")
    assert_same_rows(read_valid_records("saved"), records)

"""Small input tables with duplicate keys, boundary values and malformed records.

All names, URIs and malformed messages here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.schemas import INPUT_TABLES

DOMAINS = [
    "www.factbase.example",
    "a.example",
    "A.example",
    "a.example ",
    "é.example",
    "",
]
USER_NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Zo\u00eb",
    "Zoe\u0308",
    "O'Néil",
    "\uff5e",
    "😀",
    "",
    'say "hi"\\',
]
USER_NAMES += [f"User {number}" for number in range(20)]
USER_IDS = [None, None, 0, 7, 7, 7, -3, 2**63 - 1, *range(100, 140)]
TITLES = [
    "A",
    "a",
    "A,b",
    'Q"uote',
    "Back\\",
    "1+1",
    "50%",
    " pad ",
    "Two\r\nlines",
    "日本",
    "😀",
]
TITLES += [f"Page_{number}" for number in range(25)]
EDGE_CASE_URIS = [
    "no-title",
    "/wiki/",
    "/wiki/a/wiki/b?c",
    "/wiki/%2541+%2b",
    "/wiki/%zz",
    "/wiki/%-1",
    "/wiki/%4",
    "/wiki/%FF",
    "/wiki/%C3é",
    "/wiki/%ED%A0%80",
    "/wiki/%ef%bf%bd\ufffd",
    "/wiki/%EF%BF%BD%C3",
]
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
ONE_MICROSECOND = timedelta(microseconds=1)


def at(day_and_time: str) -> datetime:
    """Parse a day and time, such as "30 20:00", as a UTC timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}").replace(
        tzinfo=timezone.utc
    )


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write each table as a directory of two Parquet files, with its rows shuffled."""
    for table_name, rows in tables.items():
        shuffled = random.Random(0).sample(rows, len(rows))
        for part in range(2):
            write_rows(
                data_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                shuffled[part::2],
            )
    return data_dir


def message(event: tuple) -> str:
    """Serialize a ``page_creates`` row as a JSON message."""
    _, _, event_time, domain, page_id, title, uri, user_name, user_id, is_bot = event
    timestamp = event_time.isoformat().replace("+00:00", "Z")
    return json.dumps(
        {
            "performer": {
                "user_is_bot": is_bot,
                "user_id": user_id,
                "user_text": user_name,
            },
            "page_title": title,
            "extra": [{"page_id": "ignored"}],
            "page_id": page_id,
            "meta": {"uri": uri, "dt": timestamp, "domain": domain},
        }
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    history = _generate_history(rng, 700)
    stored_events = rng.sample(history, 80) + _generate_history(rng, 80)
    live_events = rng.sample(history + stored_events, 120) + _generate_history(rng, 120)
    user_dates = {
        (row[8] or 0, row[2], row[6]): rng.choice([row[7], "Old", None])
        for row in stored_events
    }
    tables = {
        "page_creates": history,
        "topic_records": _generate_topic_records(rng, live_events),
        "feed_lines": _generate_feed_lines(rng, live_events),
        "buffer_files": _generate_buffer_files(rng),
        "stored_domain_pages": sorted(
            {(row[3], row[6]) for row in stored_events[5:]}
            | {("a.example", uri) for uri in EDGE_CASE_URIS}
        ),
        "stored_user_pages": sorted(
            {(row[8] or 0, row[6]) for row in stored_events[:-5]}
        ),
        "stored_page_uris": sorted({(row[4], row[6]) for row in stored_events}),
        "stored_user_dates": [
            (*key, user_name) for key, user_name in user_dates.items()
        ],
        "api_requests": _generate_requests(rng, history),
        "report_snapshots": _generate_snapshots(),
    }
    duplicates = {
        name: rows[::7] for name, rows in tables.items() if name.startswith("stored_")
    }
    return {name: rows + duplicates.get(name, []) for name, rows in tables.items()}


def _generate_history(rng: random.Random, num_rows: int) -> list[tuple]:
    """Generate events near the default window boundaries. ``seq`` is not in ``arrived_at`` order."""
    base_times = [
        at("24 00:00"),
        at("26 00:00"),
        at("28 00:00"),
        at("30 18:00"),
        at("30 22:00"),
    ]
    jitters = [
        0 * ONE_MICROSECOND,
        0 * ONE_MICROSECOND,
        -ONE_MICROSECOND,
        ONE_MICROSECOND,
        -SECOND,
        SECOND,
        7 * MINUTE,
    ]
    delays = [
        0 * ONE_MICROSECOND,
        SECOND,
        SECOND,
        -3 * HOUR,
        90 * MINUTE,
        2 * HOUR,
        5 * HOUR,
        9 * HOUR,
    ]
    rows = []
    for seq in rng.sample(range(-50, 10 * num_rows), num_rows):
        user_name = rng.choice(
            [USER_NAMES[0], rng.choice(USER_NAMES), rng.choice(USER_NAMES)]
        )
        if rows and rng.random() < 0.2:
            _, _, event_time, domain, page_id, title, uri, _, user_id, is_bot = (
                rng.choice(rows)
            )
        else:
            event_time = (
                rng.choice(base_times)
                + rng.randint(-6, 6) * 30 * MINUTE
                + rng.choice(jitters)
            )
            domain = rng.choice(DOMAINS)
            title = rng.choice(TITLES)
            uri = f"https://{domain.strip()}/wiki/{quote(title)}"
            page_id = rng.choice([101, 2**40, *rng.sample(range(1000, 1400), 20)])
            user_id = rng.choice(USER_IDS)
            is_bot = rng.random() < 0.3
        arrived_at = min(event_time + rng.choice(delays), at("31 00:45"))
        rows.append(
            (
                seq,
                arrived_at,
                event_time,
                domain,
                page_id,
                title,
                uri,
                user_name,
                user_id,
                is_bot,
            )
        )
    return rows


def _generate_payloads(events: list[tuple]) -> list[tuple[datetime, str]]:
    """Return (arrival time, payload) pairs for the events, plus corrupted variants of one message."""
    valid_payload = message(
        (0, None, at("30 20:00"), "a.example", 5, "T", "/wiki/T", "Ann", 9, False)
    )
    replacements = [
        ('"page_id": 5', '"page_id": "5"'),
        ('"page_id": 5', '"page_id": 5.0'),
        ('"page_id": 5', '"page_id": 05'),
        ('"page_id": 5', '"page_id": NaN'),
        ('"page_id": 5', f'"page_id": {2**63}'),
        ('"page_id": 5', f'"page_id": {-(2**63)}'),
        ('"page_id": 5', '"Page_id": 5'),
        ('"user_id": 9', '"user_id": ""'),
        ('"user_id": 9, ', ""),
        ("false", '"false"'),
        ("false", "0"),
        ('"T"', "null"),
        ('"T"', "12"),
        ('"T"', '{"b":[1,true],"a":null}'),
        ('"T"', "'T'"),
        ('"T"', '"a\tb"'),
        ('"ignored"', '"\\q"'),
        ('"meta": {', '"meta": 1, "other": {'),
        ("01-30", "02-30"),
        ("2024-01-30", "1500-03-01"),
        ("2024-01-30", "9999-12-30"),
        ("20:00:00Z", "24:00:00Z"),
        ("00Z", "60Z"),
        ("00Z", "00"),
        ("00Z", "00.Z"),
        ("00Z", "00Z\\n"),
        ("00Z", "00.9999999999Z"),
    ]
    corrupted = [valid_payload.replace(old, new) for old, new in replacements]
    corrupted += [
        valid_payload[:-1],
        valid_payload[:-1] + ",}",
        f" {valid_payload}\t",
        f"[{valid_payload}]",
        f"{valid_payload},{valid_payload}",
    ]
    corrupted += [
        valid_payload + suffix
        for suffix in (" x", "]", "]}", '],"x":[1', valid_payload)
    ]
    corrupted += ["", " ", "null", "[]", "{}", "7", '"text"', "<p>timed out</p>"]
    return [(row[1], message(row)) for row in events] + [
        (at("30 20:30"), payload) for payload in corrupted
    ]


def _generate_topic_records(rng: random.Random, events: list[tuple]) -> list[tuple]:
    lags = [
        0 * ONE_MICROSECOND,
        SECOND,
        MINUTE,
        -MINUTE,
        MINUTE + ONE_MICROSECOND,
        -MINUTE - ONE_MICROSECOND,
    ]
    payloads = [
        (arrived_at, text.encode())
        for arrived_at, text in _generate_payloads(events[20:] + events[30:60])
    ]
    payloads += [
        (at("31 03:00"), None),
        (at("30 20:00"), payloads[0][1].replace(b"ignored", b"\xff")),
    ]
    next_offsets = [0, 0, 2**31]
    rows = []
    for arrived_at, payload in payloads:
        partition = rng.randrange(3)
        next_offsets[partition] += rng.choice([1, 1, 1, 2, 9])
        produced_at = arrived_at + rng.choice(lags)
        rows.append(
            (next_offsets[partition], partition, produced_at, "wiki", None, payload)
        )
    return rows + rng.sample(rows, 40)


def _generate_feed_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    prefixes = ["data: ", "data:", "data:   "]
    lines = [
        (arrived_at, rng.choice(prefixes) + text)
        for arrived_at, text in _generate_payloads(events + events[:30])
    ]
    non_data_lines = [
        "",
        "\t",
        ":ok",
        "event: message",
        "DATA: {}",
        " data: {}",
        "database: {}",
    ]
    lines += [(at("30 20:00"), text) for text in non_data_lines]
    line_ids = rng.sample(range(10_000), len(lines))
    return [
        (line_id, rng.randrange(40), *line) for line_id, line in zip(line_ids, lines)
    ]


def _generate_buffer_files(rng: random.Random) -> list[tuple]:
    header = "time,domain,page_title,user_name,user_id,is_bot,interval"
    corruptions = [
        lambda fields: fields[:4],
        lambda fields: [*fields, ""],
        lambda fields: [*fields, "extra"],
        lambda fields: ["2024-02-30 10:00:00", *fields[1:]],
        lambda fields: [*fields[:4], 2**63, *fields[5:]],
        lambda fields: [*fields[:4], " 7", *fields[5:]],
        lambda fields: [*fields[:5], "true", fields[6]],
        lambda fields: [],
    ]
    files = [(-1, header), (0, f"{header}\r\n"), (1, "")]
    for file_id in range(2, 8):
        content = io.StringIO()
        line_endings = [["\n"], ["\r\n"], ["\r\n", "\n"]][file_id % 3]
        content.write(header + line_endings[0])
        for _ in range(40):
            event_time = at("23 15:00") + rng.randrange(20) * 30 * MINUTE
            hour = event_time + rng.choice([0, 0, 0, 1]) * HOUR
            text_fields = [
                rng.choice(DOMAINS),
                rng.choice(TITLES[:11]),
                rng.choice(USER_NAMES),
            ]
            user_fields = [rng.choice(USER_IDS) or 0, rng.random() < 0.3]
            fields = [
                f"{event_time:%Y-%m-%d %H:%M:%S}",
                *text_fields,
                *user_fields,
                f"{hour:%Y-%m-%d %H}:00:00",
            ]
            if rng.random() < 0.2:
                fields = rng.choice(corruptions)(fields)
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                content, lineterminator=rng.choice(line_endings), quoting=quoting
            )
            writer.writerow(fields)
        files.append((file_id, content.getvalue()))
    return files


def _generate_requests(rng: random.Random, history: list[tuple]) -> list[tuple]:
    ids = [
        "7",
        "007",
        " 7 ",
        "0",
        "-0",
        "-3",
        "101",
        "55",
        "7\n",
        "+7",
        "7.0",
        "٧",
        "9" * 19,
        "",
    ]
    timestamps = [f"2024-01-{day} 00:00:00" for day in (24, 26, 28, 31, 32)]
    timestamps += [
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2024-01-25 23:59:59",
        "2024-01-26",
    ]
    param_choices = {
        "user_id": ids,
        "domain": [*DOMAINS, "none.example"],
        "page_id": ids,
    }
    param_choices |= {"start_time": timestamps, "end_time": timestamps}
    rows = []
    for request_id in range(400):
        params = {
            name: rng.choice([*values, None]) for name, values in param_choices.items()
        }
        query_number = rng.choice([None, 0, 1, 2, 2, 3, 4, 4, 5, 5, 5, 5, 6, 7])
        requested_at = rng.choice(history)[1] + rng.choice([0, 0, -1]) * ONE_MICROSECOND
        rows.append(
            (
                request_id,
                requested_at,
                query_number,
                params if rng.random() < 0.9 else None,
            )
        )
    return rows


def _generate_snapshots() -> list[tuple]:
    def make_entry(hour: int, statistics: object) -> dict:
        start, end = (f"2024-01-14 {bound:02}:00:00" for bound in (hour, hour + 1))
        return {"time_start": start, "time_end": end, "statistics": statistics}

    valid_entry = make_entry(1, [{"wrong": 9}])
    valid_responses = [
        [
            make_entry(1, [{"a": 1}]),
            make_entry(2, [{"a": 2}]),
            make_entry(3, [{"a": 3}]),
        ],
        [
            make_entry(2, [{"b": 1}]),
            make_entry(2, [{"a": 1}, {"A": 2}, {"a": 4}]),
            make_entry(3, []),
        ],
        [],
    ]
    invalid_statistics = [
        None,
        {},
        [{}],
        [None],
        [{"a": 1, "b": 2}],
        [{"a": "1"}],
        [{"a": 1.5}],
    ]
    invalid_responses = [
        valid_entry,
        [valid_entry, None],
        [valid_entry, make_entry(24, [])],
        [valid_entry, make_entry(5, [{"a": None}])],
    ]
    invalid_responses += [
        [valid_entry, make_entry(5, statistics)] for statistics in invalid_statistics
    ]
    responses = [
        json.dumps(response) for response in valid_responses + invalid_responses
    ]
    responses += [None, json.dumps([valid_entry])[:-1], json.dumps([valid_entry]) + "x"]
    base_time = at("14 05:00")
    rows = [
        (base_time + step * 100 * MINUTE, 1, text)
        for step, text in enumerate(responses)
    ]
    rows += [(base_time + step * 20 * MINUTE, 2, "{}") for step in (9, 10, 30)]
    return (
        rows
        + [(at("26 03:00"), report_id, "{}") for report_id in (1, 2, 3)]
        + [(at("26 04:00"), 2, "{}")]
    )

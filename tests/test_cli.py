"""End-to-end CLI tests, from ingesting a captured feed to querying the results."""

import json

import pytest

from pagetide.cli import main
from tests.comparing import get_plan_sql, run_sql
from tests.odd_tables import at, message, write_rows

# Synthetic events: event time, domain, page ID, title, URI, user name, user ID, bot flag.
EVENTS = [
    (at("01 05:00"), "a.example", 1, "A", "/wiki/A", "Ann", 7, False),
    (at("01 05:00"), "a.example", 1, "A", "/wiki/A", "Ann", 7, False),
    (at("01 06:00"), "b.example", 1, "B", "/wiki/B", "TidyBot", 8, True),
]
AS_OF = ["--as-of", "2024-01-01 08:15:00"]


def read_exported_values(output_dir, field):
    lines = [
        line
        for path in output_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    return sorted(json.loads(line)[field] for line in lines)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    capture_dir = tmp_path_factory.mktemp("captures")
    base_dir = tmp_path_factory.mktemp("deployment")
    lines = [f"data: {message((0, None, *event))}" for event in EVENTS]
    (capture_dir / "1.txt").write_text("\n\n".join([":ok", *lines, "data: {cut"]))
    common_args = ["--topic", f"{base_dir}/topic", "--store", f"{base_dir}/store"]
    main(
        [
            "produce",
            *common_args,
            "--feed",
            str(capture_dir),
            "--captures",
            "--progress",
            f"{base_dir}/in",
        ]
    )
    main(["consume", *common_args, "--progress", f"{base_dir}/out"])
    main(["compact", "--store", f"{base_dir}/store"])
    return f"{base_dir}/store"


@pytest.mark.parametrize(
    ("command", "field", "expected"),
    [
        (["domains"], "domain", ["a.example", "b.example"]),
        (["user-pages", "--user-id", "7"], "uri", ["/wiki/A"]),
        (["page-count", "--domain", "a.example"], "page_count", [1]),
        (["page", "--page-id", "1"], "uri", ["/wiki/A", "/wiki/B"]),
        (
            ["activity", "--start", "2024-01-01 05:30:00", "--end", AS_OF[1]],
            "user_id",
            [8],
        ),
        (["look-up", "--question", "3", "--key", "a.example"], "page_count", [1]),
        (["look-up", "--question", "4", "--key", "01"], "place", [1, 2]),
        (["repair"], "uri", []),
        (["latest-reports"], "rid", [1, 2, 3]),
        (["hourly-counts", *AS_OF], "amount", [1, 2]),
        (["bot-pages", *AS_OF], "domain", ["b.example"]),
        (["top-creators", *AS_OF], "titles", [["A", "A"], ["B"]]),
        (["publish", *AS_OF], "rid", [1, 2, 3]),
    ],
)
def test_store_commands_export_expected_values(
    store, tmp_path, command, field, expected
):
    main([*command, "--store", store, "--output", str(tmp_path)])
    assert read_exported_values(tmp_path, field) == expected


def test_loaded_history_backfills_reports_and_serves_requests(
    spark, odd_data, tmp_path
):
    history = [(seq, at("01 09:00"), *event) for seq, event in enumerate(EVENTS)]
    write_rows(tmp_path / "history.parquet", "page_creates", history)
    store_args = ["--store", f"{tmp_path}/store"]
    main(["load-history", *store_args, "--history", f"{tmp_path}/history.parquet"])
    main(["fill-missed", *store_args])
    main(["backfill", *store_args, "--target", f"{tmp_path}/reports"])
    request_args = ["--requests", f"{odd_data}/api_requests.parquet"]
    main(["answer", *store_args, *request_args, "--target", f"{tmp_path}/answers"])
    output_args = [
        "--target",
        f"{tmp_path}/served",
        "--progress",
        f"{tmp_path}/progress",
    ]
    main(["serve", *store_args, *request_args, *output_args])

    assert spark.read.parquet(f"{tmp_path}/served/requests").count() == 400
    assert spark.read.parquet(f"{tmp_path}/reports/top_creators").count() == 2 * 6
    assert read_exported_values(tmp_path / "answers/query_number=2", "uri") == [
        "/wiki/A"
    ]
    assert (
        read_exported_values(tmp_path / "answers/query_number=6", "as_of")
        == ["2024-01-01 09:00:00"] * 3
    )


def test_replayed_history_can_be_ingested_or_recovered(spark, tmp_path):
    history = [(seq, at("01 09:00"), *event) for seq, event in enumerate(EVENTS)]
    write_rows(tmp_path / "history/0.parquet", "page_creates", history)
    source_args = ["--history", f"{tmp_path}/history"]
    topic_args = ["--topic", f"{tmp_path}/topic"]
    main(["replay-history", *source_args, *topic_args])
    main(
        [
            "ingest",
            *topic_args,
            "--store",
            f"{tmp_path}/ingested",
            "--progress",
            f"{tmp_path}/first",
        ]
    )
    main(["recover", *topic_args, "--store", f"{tmp_path}/recovered"])
    output_args = [
        "--target",
        f"{tmp_path}/streamed/events",
        "--progress",
        f"{tmp_path}/second",
    ]
    main(["stream", "--job", "deduplicated", *source_args, *output_args])

    for store_name, expected_count in {
        "ingested": 3,
        "recovered": 2,
        "streamed": 2,
    }.items():
        assert (
            spark.read.parquet(f"{tmp_path}/{store_name}/events").count()
            == expected_count
        )


def test_feed_commands_match_plan_sql(spark, odd_data, tmp_path):
    feed_args = ["--feed", f"{odd_data}/feed_lines.parquet"]
    main(["load-feed", *feed_args, "--store", f"{tmp_path}/loaded"])
    valid_rows = run_sql(
        f"FROM ({get_plan_sql('feed_backfill')}) WHERE status = 'ok'", odd_data
    )
    assert (
        spark.read.parquet(f"{tmp_path}/loaded/events").count() == valid_rows.num_rows
    )

    topic_args = ["--topic", f"{odd_data}/topic_records.parquet"]
    output_args = [
        "--target",
        f"{tmp_path}/matches",
        "--progress",
        f"{tmp_path}/progress",
    ]
    main(
        [
            "watch-delivery",
            *feed_args,
            *topic_args,
            *output_args,
            "--output",
            f"{tmp_path}/lost",
        ]
    )
    unmatched_rows = run_sql(
        f"FROM ({get_plan_sql('stream_feed_topic_match')}) WHERE matches = 0", odd_data
    )
    assert read_exported_values(tmp_path / "lost", "line_id") == sorted(
        unmatched_rows["line_id"].to_pylist()
    )


def test_runs_plan_by_name_with_parameter_overrides(odd_data, capsys):
    main(
        [
            "run",
            "domain_page_count",
            "--data",
            str(odd_data),
            "--set",
            "domains",
            "é.example",
        ]
    )
    assert "é.example" in capsys.readouterr().out


def test_rejects_invalid_argument_before_running(capsys):
    with pytest.raises(SystemExit):
        main(["user-pages", "--store", "unused", "--user-id", "7 OR 1=1"])
    assert "--user-id" in capsys.readouterr().err

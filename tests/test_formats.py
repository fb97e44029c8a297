"""Round-trip serialization tests for the file and message formats."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import btrim, col, current_timestamp, date_trunc, lit

from pagetide import workspace
from pagetide.files import Location
from pagetide.jobs import answering, loading
from pagetide.operators import messages
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources import buffer_csv, exports, feed, topic
from pagetide.sources.dataset import Dataset
from pagetide.sources.quarantine import rejected_csv_records
from tests.comparing import as_tuples, assert_same_rows


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, str(odd_data))


@pytest.fixture
def events(data):
    return data.events().withColumn("event_time", date_trunc("second", "event_time"))


def read_json_lines(directory):
    files = directory.glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_events_round_trip_through_kafka_row_format(events):
    sink_df = topic.to_kafka(
        topic.to_topic_records(events, messages.encode_event(), "seq", "arrived_at")
    )
    assert sink_df.dtypes == [("key", "binary"), ("value", "binary")]
    kafka_metadata = {"topic": "wiki", "partition": 0, "offset": 0}
    source_df = sink_df.withColumns(
        {name: lit(value) for name, value in kafka_metadata.items()}
    )
    records_df = topic.from_kafka(
        source_df.withColumn("timestamp", current_timestamp())
    )
    decoded_df = messages.topic_events(messages.decode_records(records_df))
    assert_same_rows(decoded_df.select(*EVENT_COLUMNS), events.select(*EVENT_COLUMNS))


def test_kafka_url_subscribes_to_topic_from_earliest_offsets(spark):
    kafka_topic = topic.open_topic(
        spark, "kafka://one.example:9092,two.example:9092/pages"
    )
    assert kafka_topic.read_options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "pages",
        "startingOffsets": "earliest",
    }
    assert kafka_topic.limits == {"maxOffsetsPerTrigger": topic.MAX_RECORDS_PER_BATCH}


def test_buffer_csv_round_trip_is_lossless(spark, events, tmp_path):
    empty_title_df = events.filter("seq < 100").withColumn("page_title", lit(""))
    buffer_df = events.union(empty_title_df).select(*buffer_csv.RECORD_COLUMNS)
    buffer_csv.save_buffer(buffer_df.limit(3), str(tmp_path))
    buffer_csv.save_buffer(buffer_df, str(tmp_path))
    header = "time,domain,page_title,user_name,user_id,is_bot,interval\n"
    assert all(file.read_text().startswith(header) for file in tmp_path.glob("*.csv"))
    valid_df = buffer_csv.filter_valid_records(
        buffer_csv.read_records(spark, str(tmp_path), own_save=True)
    )
    assert_same_rows(valid_df.drop("file_id"), buffer_df)


def test_restored_buffer_can_be_reloaded_on_next_restart(data, events, tmp_path):
    save_path = f"{tmp_path}/saved"
    rejects_table = rejected_csv_records(data.spark, f"{tmp_path}/rejects")
    buffer_df = loading.restore_buffer(
        events.limit(0), events, "2024-01-24 03:00:00", save_path
    )
    loaded_df = loading.load_buffer(data.spark, save_path, rejects_table, own_save=True)
    assert not buffer_df.filter("domain = ''").isEmpty()
    assert_same_rows(loaded_df.drop("file_id"), buffer_df.drop("origin"))


def test_oversized_csv_record_does_not_affect_other_records(spark, tmp_path):
    valid_record = "2024-01-23 17:10:00,a.example,Title,Ann,7,False,2024-01-23 17:00:00"
    # Synthetic malformed record: 60,000 fields spanning many lines via quoted newlines.
    oversized_record = ",".join(["x", '"two\nlines"'] * 30_000)
    (tmp_path / "buffer.csv").write_text(
        "\n".join(["header", valid_record, oversized_record, valid_record])
    )
    reasons_df = buffer_csv.read_records(spark, str(tmp_path)).select("reason")
    assert_same_rows(reasons_df, [(None,), ("wrong_field_count",), (None,)])


def test_invalid_csv_records_are_detected_despite_column_pruning(spark, tmp_path):
    valid_record = "2024-01-23 17:10:00,a.example,Title,Ann,7,False,2024-01-23 17:00:00"
    invalid_record = valid_record.replace("False", "no")
    csv_text = "\r\n".join(
        ["header", valid_record, f"{valid_record},extra", "", invalid_record, ""]
    )
    archive_df = spark.range(5, 6).select(
        col("id").alias("file_id"), lit(csv_text).alias("csv_text")
    )
    buffer_csv.unpack_files(archive_df, f"{tmp_path}/files")
    records_df = buffer_csv.read_records(spark, f"{tmp_path}/files")
    assert buffer_csv.filter_valid_records(records_df).count() == 1
    assert_same_rows(
        buffer_csv.filter_invalid_records(records_df).withColumn(
            "record", btrim("record", lit("\r\n"))
        ),
        [
            (5, f"{valid_record},extra", "wrong_field_count"),
            (5, invalid_record, "bad_value"),
        ],
    )


def test_feed_captures_are_parsed_into_ordered_lines(spark, tmp_path):
    (tmp_path / "2.txt").write_bytes(b":ok\r\ndata: 1\r\n\r\ndata:2")
    (tmp_path / "10.txt").write_bytes('event: message\ndata: "é"\n\n'.encode())
    lines_df = messages.data_lines(feed.read_captures(spark, str(tmp_path))).orderBy(
        "line_id"
    )
    assert as_tuples(lines_df.select("connection_id", "payload")) == [
        (2, "1"),
        (2, "2"),
        (10, '"é"'),
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    exports.write_json_export(spark.range(100), str(tmp_path))
    exports.write_json_export(spark.range(2**63 - 2, 2**63 - 1), str(tmp_path))
    assert read_json_lines(tmp_path) == [{"id": 2**63 - 2}]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        exports.write_json_export(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_answer_export_is_complete_and_overwrites_previous_run(
    data, odd_rows, tmp_path
):
    def export_answers(requests_df):
        sources = data.stored_lookups(), data.table("report_snapshots")
        answering.answer_requests(requests_df, *sources, str(tmp_path))
        return sorted(
            partition_dir.name for partition_dir in tmp_path.glob("query_number=*")
        )

    requests_df = data.table("api_requests")
    assert export_answers(requests_df) == [
        f"query_number={number}" for number in range(1, 7)
    ]
    assert {"domain": "none.example", "page_count": 0} in read_json_lines(
        tmp_path / "query_number=3"
    )

    user_requests_df = requests_df.filter(
        "query_number = 2 AND params.user_id IN ('7', '007')"
    )
    assert export_answers(user_requests_df) == ["query_number=2"]
    records = read_json_lines(tmp_path / "query_number=2")
    exported_rows = [
        (record["place"], (record["user_id"], record["uri"])) for record in records
    ]
    stored_rows = sorted(row for row in odd_rows["stored_user_pages"] if row[0] == 7)
    assert sorted(exported_rows) == list(enumerate(stored_rows, 1))


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    outer_df = workspace.materialize(spark.range(3), "kept")
    with workspace.temporary_tables():
        temp_files = workspace.materialize(outer_df, "temporary").inputFiles()
    assert temp_files and not any(Location(spark, file).exists() for file in temp_files)
    assert outer_df.count() == 3


def test_cluster_session_requires_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )

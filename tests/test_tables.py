"""Table writes must be idempotent and recoverable after an interruption."""

import pytest
from pyspark.sql.functions import col, lit, pmod

from pagetide.jobs import answering, loading, repairing, reporting
from pagetide.sources import lookups
from pagetide.sources.dataset import Dataset
from pagetide.sources.event_table import history_to_event_rows
from pagetide.sources.lookups import open_lookup
from pagetide.sources.store import Store
from pagetide.sources.tables import ParquetTable
from tests.comparing import as_tuples, assert_same_rows, get_plan_sql, run_sql
from tests.failures import stopping_at_write
from tests.odd_tables import at


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, str(odd_data))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def fragmented(data, store):
    table = store.events()
    for remainder in range(2):
        table.append(
            history_to_event_rows(data.events().filter(pmod("seq", 2) == remainder))
        )
    return table


def test_compaction_preserves_rows_and_leaves_one_file_per_small_partition(
    fragmented, tmp_path
):
    rows_before = as_tuples(fragmented.read())
    assert fragmented.compact()
    partition_dirs = tmp_path.glob("events/event_hour=*")
    assert {
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    } == {1}
    assert fragmented.compact() == []
    assert_same_rows(fragmented.read(), rows_before)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    fragmented, store, tmp_path
):
    rows_before = as_tuples(fragmented.read())
    day_rows = as_tuples(fragmented.events_between(at("26 00:00"), at("27 00:00")))
    with stopping_at_write("events", "overwrite"):
        fragmented.compact()
    # Worst case: an hourly partition's old files are deleted but the new file is not in place yet.
    for file in tmp_path.glob("events/event_hour=2024-01-26 00*/*.parquet"):
        file.unlink()

    reopened_table = store.events()
    assert_same_rows(reopened_table.read(), rows_before)
    assert_same_rows(
        reopened_table.events_between(at("26 00:00"), at("27 00:00")), day_rows
    )
    reopened_table.compact()
    assert store.spark.read.parquet(f"{tmp_path}/events").count() == len(rows_before)


def test_range_scan_prunes_hourly_partitions(fragmented):
    files = fragmented.events_between(
        "2024-01-25 23:59:59", "2024-01-26 01:00:00"
    ).inputFiles()
    assert len({file.split("/")[-2] for file in files}) == 3


def test_orphaned_task_output_is_not_committed_by_next_job(spark, tmp_path):
    spark.range(5).write.parquet(
        f"{tmp_path}/ids/_temporary/0/task_202401010000_0001_m_000000"
    )
    table = ParquetTable(spark, f"{tmp_path}/ids", "id bigint", ["id"])
    table.append_missing(spark.range(5))
    assert_same_rows(table.read(), spark.range(5))


@pytest.mark.parametrize("name", ["user_pages", "user_dates"])
@pytest.mark.parametrize("write", ["upsert", "put"])
def test_lookup_writes_are_idempotent_and_independent_of_batching(
    data, tmp_path, name, write
):
    stored_df = data.table(f"stored_{name}")
    events_df = data.events()
    table = open_lookup(data.spark, str(tmp_path), name)
    for batch_filter in ("seq >= 3000", "seq < 3000", "seq < 1000"):
        table.seed(stored_df)
        getattr(table, write)(events_df.filter(batch_filter))

    expected = run_sql(get_plan_sql(f"upsert_{name}"), data.folder).select(
        stored_df.columns
    )
    assert_same_rows(table.read().select(stored_df.columns), expected)
    if write == "put":
        table.compact()
    assert_same_rows(table.files.read().select(stored_df.columns), expected)


def test_publish_reports_overwrites_only_target_hour(data, store):
    table = store.snapshots()
    existing_df = data.table("report_snapshots")
    stale_df = existing_df.filter("rid = 2").limit(1).withColumn("rid", lit(9))
    next_hour_df = stale_df.withColumn("as_of", lit(at("31 01:00")))
    table.seed(
        existing_df.union(next_hour_df).union(
            stale_df.withColumn("as_of", lit(at("31 00:00")))
        )
    )

    published_rows = as_tuples(
        reporting.publish_reports(data.events(), "2024-01-31 00:59:59", table)
    )
    republished_df = reporting.publish_reports(
        data.events(), "2024-01-31 00:00:00", table
    )

    assert sorted(report_id for _, report_id, _ in published_rows) == [1, 2, 3]
    assert_same_rows(republished_df, published_rows)
    assert_same_rows(
        table.read(), published_rows + as_tuples(existing_df.union(next_hour_df))
    )


def test_backfill_rerun_overwrites_covered_hours(data, tmp_path):
    events_df = data.events()
    output_path = f"{tmp_path}/hourly"
    in_rerun_range = col("event_time") >= at("30 18:00")
    reporting.backfill_hourly_counts(
        events_df.filter(~in_rerun_range | col("is_bot")), output_path
    )
    result_df = reporting.backfill_hourly_counts(
        events_df.filter(in_rerun_range), output_path
    )
    assert_same_rows(
        result_df, run_sql(get_plan_sql("backfill_hourly_counts"), data.folder)
    )


@pytest.mark.parametrize(
    "cleared_from", ["27 00:00", "28 02:00"], ids=["whole day", "some hours"]
)
def test_backfill_rerun_clears_hours_that_no_longer_have_bots(
    data, tmp_path, cleared_from
):
    is_cleared = col("event_time").between(at(cleared_from), at("29 00:00"))
    corrected_df = data.events().withColumn("is_bot", col("is_bot") & ~is_cleared)
    stale_count = reporting.backfill_bot_counts(
        data.events(), f"{tmp_path}/again"
    ).count()
    rerun_df = reporting.backfill_bot_counts(corrected_df, f"{tmp_path}/again")
    assert rerun_df.count() < stale_count
    assert_same_rows(
        rerun_df, reporting.backfill_bot_counts(corrected_df, f"{tmp_path}/fresh")
    )


def test_lookup_prunes_to_single_bucket_after_incremental_loads(
    data, tmp_path, monkeypatch
):
    for batch_df in [*loading.split_into_increments(data.events()), data.events()]:
        open_lookup(data.spark, str(tmp_path), "user_pages").upsert(batch_df)
        # The bucket count is fixed at table creation, even if a later cluster would choose more.
        monkeypatch.setattr(lookups, "MIN_BUCKETS", 1000)
    table = open_lookup(data.spark, str(tmp_path), "user_pages")
    user_pages_df = data.events().select("user_id", "uri").distinct()
    assert_same_rows(table.files.read().drop("is_new"), user_pages_df)

    scanned_files = table.read_keys(data.spark.sql("SELECT 7 AS user_id")).inputFiles()
    assert len({file.split("/")[-2] for file in scanned_files}) == 1
    assert len(scanned_files) < len(table.files.read().inputFiles()) / 4
    uris = sorted(uri for user_id, uri in as_tuples(user_pages_df) if user_id == 7)
    expected = [
        (2, "7", position, uri, len(uris)) for position, uri in enumerate(uris, 1)
    ]
    assert_same_rows(answering.look_up(data.spark, str(tmp_path), 2, " 007"), expected)
    assert_same_rows(
        answering.look_up(data.spark, str(tmp_path), 2, 55), [(2, "55", 0, None, 0)]
    )


def test_repair_retry_after_failure_matches_single_repair(data, store):
    lookups.create_lookups(data.spark, store.folder, data.stored_lookups())
    rows_before = as_tuples(store.lookup_rows())
    with stopping_at_write("user_pages"):
        repairing.repair_lookups(data.events(), store)
    repairing.repair_lookups(data.events(), store)

    expected = as_tuples(run_sql(get_plan_sql("lookup_repair"), data.folder))
    added_rows, unresolved_rows = (
        [row for row in expected if row[-1] is flag] for flag in (True, False)
    )
    assert added_rows and unresolved_rows
    assert_same_rows(repairing.repair_lookups(data.events(), store), unresolved_rows)
    assert_same_rows(
        store.lookup_rows(), rows_before + [row[:-1] for row in added_rows]
    )
    assert_same_rows(
        store.open_gaps().read(), [(row[0], row[2]) for row in unresolved_rows]
    )


@pytest.mark.parametrize(
    ("load", "source", "quarantine"),
    [
        (loading.load_feed, "feed_lines", Store.rejected_lines),
        (loading.merge_replay, "topic_records", Store.rejected_records),
    ],
)
def test_load_is_idempotent(data, store, load, source, quarantine):
    tables = store.events(), quarantine(store)
    load(data.table(source), *tables)
    rows_before = [as_tuples(table.read()) for table in tables]
    load(data.table(source), *tables)
    for table, rows in zip(tables, rows_before):
        assert rows
        assert_same_rows(table.read(), rows)


def test_quarantine_preserves_raw_bytes(data, store):
    records_df = data.table("topic_records")
    rejects_table = store.rejected_records()
    loading.quarantine_records(records_df, rejects_table)
    columns = ["msg_partition", "msg_offset", "msg_value"]
    quarantined_rows = set(as_tuples(rejects_table.read().select(columns)))
    assert any(value and b"\xff" in value for *_, value in quarantined_rows)
    assert quarantined_rows <= set(as_tuples(records_df.select(columns)))

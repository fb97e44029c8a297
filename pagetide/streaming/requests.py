"""Serve a stream of requests.

Each micro-batch reopens the store's tables and reads only the buckets and days that it needs.
A consumer can therefore keep appending to them, and later requests see the new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pagetide.functions.times import get_time_range
from pagetide.jobs.answering import read_requested_lookups
from pagetide.operators.joins import join_summary
from pagetide.operators.requests import (
    OK,
    QueryNumber,
    normalize_answers,
    distinct_request_params,
    compute_answers,
    validate_requests,
    requested_page_uris,
)
from pagetide.sources.lookups import create_lookups
from pagetide.sources.store import Store
from pagetide.sources.tables import ParquetTable, daily_partitioning
from pagetide.streaming.runner import MicroBatch, Progress, for_each_batch
from pagetide.workspace import cached

_QUESTION_COLUMNS = ("query_number", "argument")
_ANSWER_COLUMNS = ("item", "place", "page_count", "user_name", "response")


def page_answers_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table with one row per answered page-by-id request."""
    schema = "request_id bigint, page_id bigint, uris array<string>"
    return ParquetTable(spark, path, schema, ["request_id"])


def answer_page_requests(
    requests: DataFrame, store: Store, target: str, progress: Progress
) -> None:
    """Append the answer to each page-by-id request in the stream to ``target`` exactly once."""
    answers_table = page_answers_table(requests.sparkSession, target).create()

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            lookup_keys = distinct_request_params(batch_df, QueryNumber.PAGE_BY_ID)
            page_uris = store.lookups()["page_uris"].files.read_matching(lookup_keys)
            batch.append_once(answers_table, requested_page_uris(batch_df, page_uris))

    for_each_batch(requests, process_batch, progress)


def request_log_table(spark: SparkSession, target: str) -> ParquetTable:
    """Return the log of served requests, with the status, query and batch ID of each."""
    schema = (
        "request_id bigint, received_at timestamp, status string, query_number int, "
        "argument string, batch_id bigint"
    )
    return ParquetTable(
        spark,
        f"{target}/requests",
        schema,
        ["request_id"],
        daily_partitioning("received_at"),
    )


def answer_log_table(spark: SparkSession, target: str) -> ParquetTable:
    """Return the log of answers to each batch's distinct queries, one item per row."""
    schema = (
        "batch_id bigint, asked_at timestamp, query_number int, argument string, item string, "
        "place bigint, page_count bigint, user_name string, response string"
    )
    key_columns = ["batch_id", *_QUESTION_COLUMNS, "item"]
    return ParquetTable(
        spark, f"{target}/answers", schema, key_columns, daily_partitioning("asked_at")
    )


def serve_requests(
    requests: DataFrame, store: Store, target: str, progress: Progress
) -> None:
    """Serve all six query types for a stream of requests, logging each request exactly once.

    A request's answer is the rows of :func:`answer_log_table` that match its batch ID and query.
    """
    request_log = request_log_table(store.spark, target).create()
    answer_log = answer_log_table(store.spark, target).create()

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            _, asked_at = get_time_range(batch_df, "received_at")
            if asked_at is None:
                return
            batch_columns = {
                "batch_id": lit(batch.id).cast("bigint"),
                "asked_at": lit(asked_at),
            }
            lookups = read_requested_lookups(
                batch_df, create_lookups(store.spark, store.folder)
            )
            answers = compute_answers(
                batch_df, lookups, store.snapshots().create().read()
            )
            items = normalize_answers(answers).withColumns(batch_columns)
            if batch.is_retry:
                # The tables may have grown since the failed attempt, so overwrite its answers.
                merge_scope = store.spark.range(1).withColumns(batch_columns).drop("id")
                is_other_batch = col("batch_id") != batch.id
                answer_log.merge(
                    items,
                    lambda old, new: old.filter(is_other_batch).unionByName(new),
                    merge_scope,
                )
            else:
                answer_log.append(items)
            batch.append_once(
                request_log, validate_requests(batch_df).withColumns(batch_columns)
            )

    for_each_batch(requests, process_batch, progress)


def read_latest_answers(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest answer and the request count for each served query."""
    valid_requests = request_log_table(spark, target).read().filter(col("status") == OK)
    query_stats = valid_requests.groupBy(*_QUESTION_COLUMNS).agg(
        count("*").alias("request_count"), F.max("batch_id").alias("batch_id")
    )
    latest_answers = join_summary(
        answer_log_table(spark, target).read(),
        query_stats,
        [*_QUESTION_COLUMNS, "batch_id"],
    )
    return latest_answers.select(*_QUESTION_COLUMNS, "request_count", *_ANSWER_COLUMNS)

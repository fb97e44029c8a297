"""Batch execution of the query service, and key lookups with bucket pruning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagetide.functions.arguments import require_id
from pagetide.functions.times import collect_timestamps
from pagetide.operators.events import union_all
from pagetide.operators.requests import (
    ANSWER_SCHEMA,
    KEY_LOOKUP_QUERIES,
    QueryNumber,
    answers_by_key,
    distinct_request_params,
    compute_answers,
    request_outcomes,
    requests_for,
)
from pagetide.sources.exports import write_json_export, read_json_export
from pagetide.sources.lookups import LookupTable, open_lookup
from pagetide.workspace import materialize


def answer_requests(
    requests: DataFrame,
    lookups: Mapping[str, DataFrame],
    snapshots: DataFrame,
    output_path: str,
) -> DataFrame:
    """Write the responses for a request log as JSON, overwriting the previous run's output.

    The output is partitioned by query number. Returns each request's status and response size.
    """
    write_json_export(
        compute_answers(requests, lookups, snapshots),
        output_path,
        split_by="query_number",
    )
    return request_outcomes(
        requests, read_json_export(requests.sparkSession, output_path, ANSWER_SCHEMA)
    )


def read_requested_lookups(
    requests: DataFrame, tables: Mapping[str, LookupTable]
) -> dict[str, DataFrame]:
    """Read only the lookup table buckets and date partitions needed to serve ``requests``."""
    lookups = {
        table_name: tables[table_name].read_keys(
            distinct_request_params(requests, query)
        )
        for query, (table_name, _) in KEY_LOOKUP_QUERIES.items()
    }
    if not requests_for(requests, QueryNumber.DOMAINS).isEmpty():
        lookups["domains"] = tables["domain_pages"].files.read()
    time_ranges = distinct_request_params(requests, QueryNumber.USER_ACTIVITY)
    start, end = collect_timestamps(time_ranges, F.min("start_time"), F.max("end_time"))
    user_dates = tables["user_dates"]
    if start is None:
        return lookups | {
            "user_dates": user_dates.read_keys(
                time_ranges.selectExpr("end_time AS event_time")
            )
        }
    return lookups | {"user_dates": user_dates.read_between(start, end)}


def look_up(
    spark: SparkSession, store_path: str, query_number: int, key: int | str
) -> DataFrame:
    """Run query 2, 3 or 4 for one key, reading only its bucket of a table under ``store_path``."""
    if query_number not in KEY_LOOKUP_QUERIES:
        raise ValueError(
            f"only questions 2, 3 and 4 are asked by key, not {query_number!r}"
        )
    query = QueryNumber(query_number)
    table_name, key_col = KEY_LOOKUP_QUERIES[query]
    key_value = str(key) if query == QueryNumber.DOMAIN_PAGE_COUNT else require_id(key)
    keys = spark.range(1).select(lit(key_value).alias(key_col))
    pages = (
        open_lookup(spark, store_path, table_name)
        .read_keys(keys)
        .filter(col(key_col) == key_value)
    )
    return answers_by_key(pages, keys, query)


def look_up_requested(
    requests: DataFrame, tables: Mapping[str, LookupTable]
) -> DataFrame:
    """Run the same queries as :func:`look_up` for every distinct key in the valid requests."""
    results = []
    for query, (table_name, key_col) in KEY_LOOKUP_QUERIES.items():
        keys = materialize(
            distinct_request_params(requests, query).select(key_col), "asked-keys"
        )
        results.append(answers_by_key(tables[table_name].read_keys(keys), keys, query))
    return union_all(*results)

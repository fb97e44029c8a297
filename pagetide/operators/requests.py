"""Validate a request log and answer its queries in batch.

Duplicate requests are answered once. Invalid requests get an error status and never fail the job.
"""

from collections.abc import Mapping
from datetime import timedelta
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from pagetide.functions.times import floor_time, format_time, parse_time
from pagetide.functions.values import parse_requested_id
from pagetide.operators.events import count_by, get_latest_user_names, union_all
from pagetide.operators.joins import join_summary
from pagetide.operators.ordering import RangePartitionedOrder
from pagetide.operators.questions import distinct_domains, with_uri_rank
from pagetide.operators.snapshots import latest_reports
from pagetide.operators.time_ranges import activity_in_ranges
from pagetide.workspace import materialize

OK = "ok"
UNKNOWN_QUERY = "unknown_query"
BAD_PARAMETER = "bad_parameter"


class QueryNumber(IntEnum):
    """The query numbers used in the request log."""

    DOMAINS = 1
    USER_PAGES = 2
    DOMAIN_PAGE_COUNT = 3
    PAGE_BY_ID = 4
    USER_ACTIVITY = 5
    LATEST_REPORTS = 6


# Parsers for each query's string parameters. Any string is a valid domain.
_PARAMETER_PARSERS = {
    QueryNumber.DOMAINS: {},
    QueryNumber.USER_PAGES: {"user_id": parse_requested_id},
    QueryNumber.DOMAIN_PAGE_COUNT: {"domain": lambda text: text},
    QueryNumber.PAGE_BY_ID: {"page_id": parse_requested_id},
    QueryNumber.USER_ACTIVITY: {"start_time": parse_time, "end_time": parse_time},
    QueryNumber.LATEST_REPORTS: {},
}

# The lookup table and key column for each key-based query.
KEY_LOOKUP_QUERIES = {
    QueryNumber.USER_PAGES: ("user_pages", "user_id"),
    QueryNumber.DOMAIN_PAGE_COUNT: ("domain_pages", "domain"),
    QueryNumber.PAGE_BY_ID: ("page_uris", "page_id"),
}

URIS_PER_CHUNK = 20_000

# Output schema of :func:`compute_answers`. Each query populates only its own columns.
ANSWER_SCHEMA = (
    "query_number int, start_time string, end_time string, domain string, user_id bigint, "
    "page_id bigint, uri string, place bigint, user_name string, page_count bigint, rid int, "
    "as_of string, response string"
)


def requests_for(requests: DataFrame, query: QueryNumber) -> DataFrame:
    """Filter requests to one query and parse their parameters. Malformed values become null."""
    query_requests = requests.filter(col("query_number") == query.value)
    return query_requests.withColumns(_parse_parameters(query)).drop("params")


def distinct_request_params(requests: DataFrame, query: QueryNumber) -> DataFrame:
    """Return a query's distinct valid parameter sets, each with its ``request_count``."""
    param_names = list(_PARAMETER_PARSERS[query])
    valid_requests = requests_for(requests, query).dropna(subset=param_names)
    return valid_requests.groupBy(param_names).agg(count("*").alias("request_count"))


def requested_user_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Answer query 2 for every requested user ID."""
    requested_users = distinct_request_params(requests, QueryNumber.USER_PAGES)
    return join_summary(
        pages.select("user_id", "uri"), requested_users, ["user_id"]
    ).distinct()


def requested_user_activity(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Answer query 5 for every requested time range."""
    return activity_in_ranges(
        get_latest_user_names(events),
        distinct_request_params(requests, QueryNumber.USER_ACTIVITY),
    )


def requested_page_uris(requests: DataFrame, page_uris: DataFrame) -> DataFrame:
    """Answer query 4 per request: its page ID's ascending ``uris``, or null for a malformed ID.

    Long lists are sorted in chunks across tasks, and the chunks are then concatenated in order.
    """
    page_requests = requests_for(requests, QueryNumber.PAGE_BY_ID)
    chunks = sort_array(collect_list(struct("piece", "uris")))
    uris_by_page = (
        _lookup_requested_uris(page_uris, requests, QueryNumber.PAGE_BY_ID)
        .groupBy("page_id", floor(col("place") / URIS_PER_CHUNK).alias("piece"))
        .agg(sort_array(collect_list("uri")).alias("uris"))
        .groupBy("page_id")
        .agg(flatten(chunks["uris"]).alias("uris"))
    )
    uris = when(col("page_id").isNotNull(), coalesce("uris", array()))
    joined = join_summary(page_requests, uris_by_page, ["page_id"], "left")
    return joined.select("request_id", "page_id", uris.alias("uris"))


def answers_by_key(pages: DataFrame, keys: DataFrame, query: QueryNumber) -> DataFrame:
    """Answer query 2, 3 or 4 for distinct ``keys`` from a deduplicated lookup table.

    Returns one row per URI, with its rank in ``place`` and its key's ``page_count``. A domain, or
    an ID with no URIs, yields a single row with ``place`` 0.
    """
    _, key = KEY_LOOKUP_QUERIES[query]
    matched = join_summary(pages.select(key, "uri"), keys, [key], "left_semi")
    if query == QueryNumber.DOMAIN_PAGE_COUNT:
        null_columns = {
            "uri": lit(None).cast("string"),
            "place": lit(None).cast("bigint"),
        }
        result = keys.join(count_by(matched, key), key, "left").withColumns(
            null_columns
        )
    else:
        matched = with_uri_rank(matched, key)
        counts = count_by(matched, key)
        result = union_all(
            join_summary(matched, counts, [key]), keys.join(counts, key, "left_anti")
        )
    return result.select(
        lit(query.value).alias("query_number"),
        col(key).cast("string").alias("lookup_key"),
        coalesce("place", lit(0)).alias("place"),
        "uri",
        coalesce("amount", lit(0)).alias("page_count"),
    )


def domain_count_at_request(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Answer query 3 per request, counting only the pages that had arrived by the request time.

    First page arrivals and requests are unioned into one timeline per domain. A running sum over
    it gives every point-in-time count without joining requests to individual pages.
    """
    domain_requests = requests_for(requests, QueryNumber.DOMAIN_PAGE_COUNT).dropna(
        subset="domain"
    )
    join_keys = ["domain", "received_at"]
    timeline = materialize(
        _build_domain_timeline(domain_requests.select(join_keys), events), "timeline"
    )
    order = RangePartitionedOrder(timeline, ["domain"], ["received_at"])
    counts = order.running_sum(timeline, col("new_pages"), "page_count").filter(
        "is_asked"
    )
    return domain_requests.join(counts, join_keys).select(
        "request_id", *join_keys, "page_count"
    )


def compute_answers(
    requests: DataFrame, lookups: Mapping[str, DataFrame], snapshots: DataFrame
) -> DataFrame:
    """Return the full answer to each distinct valid request, one item per row with its parameters.

    ``lookups`` maps names to the four deduplicated lookup tables. They may be pre-filtered to the
    requested keys, provided an extra ``domains`` entry holds the pages of all domains for query 1.
    """

    def get_params(query: QueryNumber) -> DataFrame:
        return distinct_request_params(requests, query).drop("request_count")

    def keep_if_requested(answer: DataFrame, query: QueryNumber) -> DataFrame:
        return answer.filter(requests_for(requests, query).exists())

    domain_counts = count_by(lookups["domain_pages"], "domain")
    page_counts = (
        get_params(QueryNumber.DOMAIN_PAGE_COUNT)
        .join(domain_counts, "domain", "left")
        .select("domain", coalesce("amount", lit(0)).alias("page_count"))
    )
    domains = distinct_domains(lookups.get("domains", domain_counts))
    activity = activity_in_ranges(
        lookups["user_dates"], get_params(QueryNumber.USER_ACTIVITY)
    )
    reports = latest_reports(snapshots).withColumn("as_of", format_time("as_of"))
    answers = {
        QueryNumber.DOMAINS: keep_if_requested(domains, QueryNumber.DOMAINS),
        QueryNumber.USER_PAGES: _lookup_requested_uris(
            lookups["user_pages"], requests, QueryNumber.USER_PAGES
        ),
        QueryNumber.DOMAIN_PAGE_COUNT: page_counts,
        QueryNumber.PAGE_BY_ID: _lookup_requested_uris(
            lookups["page_uris"], requests, QueryNumber.PAGE_BY_ID
        ),
        QueryNumber.USER_ACTIVITY: activity.withColumns(
            {
                bound: format_time(bound)
                for bound in _PARAMETER_PARSERS[QueryNumber.USER_ACTIVITY]
            }
        ),
        QueryNumber.LATEST_REPORTS: keep_if_requested(
            reports, QueryNumber.LATEST_REPORTS
        ),
    }
    return union_all(
        *(
            df.withColumn("query_number", lit(query.value))
            for query, df in answers.items()
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request and an ``argument`` to each valid one.

    The argument is the normalized parameters joined by ``/``. Together with the query number, it
    identifies the query regardless of how the request formatted its parameters.
    """
    request_key = _request_key(
        {query: _parse_parameters(query) for query in QueryNumber}
    )
    status = (
        when(col("ask").isNull(), UNKNOWN_QUERY)
        .when(exists("ask", lambda parameter: parameter.isNull()), BAD_PARAMETER)
        .otherwise(OK)
    )
    argument = when(status == OK, array_join("ask", "/"))
    result_columns = {"status": status, "argument": argument}
    return (
        requests.withColumn("ask", request_key)
        .withColumns(result_columns)
        .drop("params", "ask")
    )


def normalize_answers(answers: DataFrame) -> DataFrame:
    """Convert :func:`compute_answers` output to a common schema with ``argument`` and ``item``."""
    request_key = _request_key(
        {
            query: {n: col(n) for n in names}
            for query, names in _PARAMETER_PARSERS.items()
        }
    )
    item = coalesce(
        *(col(name).cast("string") for name in ("uri", "domain", "user_id", "rid"))
    )
    details = ("place", "page_count", "user_name", "response")
    return answers.select(
        "query_number",
        array_join(request_key, "/").alias("argument"),
        item.alias("item"),
        *details,
    )


def request_outcomes(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each request's ``status`` and answer size, given :func:`compute_answers` output.

    The size is the number of items, except for query 3, where it is the page count.
    """
    join_keys = ["query_number", "argument"]
    query_number = col("query_number")
    item_size = when(
        query_number == QueryNumber.DOMAIN_PAGE_COUNT.value, col("page_count")
    ).otherwise(1)
    sizes = (
        normalize_answers(answers)
        .groupBy(join_keys)
        .agg(F.sum(item_size).alias("answer_size"))
    )
    size = when(col("status") == OK, coalesce("answer_size", lit(0)))
    joined = join_summary(validate_requests(requests), sizes, join_keys, "left")
    return joined.select("request_id", "status", size.alias("answer_size"))


def _build_domain_timeline(request_times: DataFrame, events: DataFrame) -> DataFrame:
    """Count ``new_pages`` per domain and timestamp, flagging request times with ``is_asked``.

    Arrivals in a minute with no requests are bucketed into one timestamp, which affects no answer.
    """
    received_at = col("received_at")
    minute = floor_time(received_at, timedelta(minutes=1)).alias("minute")
    pages = events.groupBy("domain", "uri").agg(
        F.min("arrived_at").alias("received_at")
    )
    request_minutes = count_by(request_times, "domain", minute)
    joined = join_summary(
        pages.select("*", minute), request_minutes, ["domain", "minute"], "left"
    )
    bucket_time = when(col("amount").isNull(), col("minute")).otherwise(received_at)
    return (
        joined.select(
            "domain", bucket_time.alias("received_at"), lit(1).alias("new_pages")
        )
        .unionByName(request_times.withColumn("new_pages", lit(0)))
        .groupBy("domain", "received_at")
        .agg(
            F.sum("new_pages").alias("new_pages"),
            (F.min("new_pages") == 0).alias("is_asked"),
        )
    )


def _lookup_requested_uris(
    lookup: DataFrame, requests: DataFrame, query: QueryNumber
) -> DataFrame:
    """Look up the URIs for all requested keys, with each URI's rank in ``place``."""
    (_, key), params = KEY_LOOKUP_QUERIES[query], distinct_request_params(
        requests, query
    )
    return with_uri_rank(
        join_summary(lookup.select(key, "uri"), params, [key], "left_semi"), key
    )


def _parse_parameters(query: QueryNumber) -> dict[str, Column]:
    return {
        name: parse(col("params")[name])
        for name, parse in _PARAMETER_PARSERS[query].items()
    }


def _request_key(params_by_query: Mapping[QueryNumber, Mapping[str, Column]]) -> Column:
    """Return the parameters of each row's query as a string array, or null for an unknown query."""
    keys = [
        when(
            col("query_number") == query.value,
            array(*params.values()).cast("array<string>"),
        )
        for query, params in params_by_query.items()
    ]
    return coalesce(*keys)

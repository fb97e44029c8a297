"""On-demand questions, run individually or in batch over a request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.arguments import Time
from pagetide.jobs import answering
from pagetide.operators import questions, requests
from pagetide.operators.events import get_latest_user_names
from pagetide.plans.defaults import DOMAINS, PAGE_ID, RANGE_END, RANGE_START, USER_IDS
from pagetide.sources import exports
from pagetide.sources.dataset import Dataset
from pagetide.workspace import new_target


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: return the distinct domains on which a page was created."""
    return questions.distinct_domains(Dataset(spark, data_dir).events())


def pages_by_user(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int | str] = USER_IDS
) -> DataFrame:
    """Question 2: return the pages created by each user id, in ascending URI order."""
    return questions.pages_by_user(
        Dataset(spark, data_dir).table("page_creates"), *user_ids
    )


def domain_page_count(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = DOMAINS
) -> DataFrame:
    """Question 3: count the distinct pages on each domain."""
    return questions.domain_page_count(Dataset(spark, data_dir).events(), *domains)


def page_by_id(
    spark: SparkSession, data_dir: str, page_id: int | str = PAGE_ID
) -> DataFrame:
    """Question 4: return the URIs recorded for a page id."""
    return questions.page_by_id(Dataset(spark, data_dir).events(), page_id)


def user_activity(
    spark: SparkSession, data_dir: str, start: Time = RANGE_START, end: Time = RANGE_END
) -> DataFrame:
    """Question 5: return the name, id and page count of each user active in a time range."""
    return questions.user_activity(Dataset(spark, data_dir).events(), start, end)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the all-time result of question 5 as JSON files and read it back."""
    page_counts = questions.pages_per_user(
        get_latest_user_names(Dataset(spark, data_dir).events())
    )
    output_path = new_target(spark, "export")
    exports.write_json_export(page_counts, output_path)
    return exports.read_json_export(spark, output_path, page_counts.schema)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged request against the stored tables and return its status and result size."""
    data = Dataset(spark, data_dir)
    return answering.answer_requests(
        data.table("api_requests"),
        data.stored_lookups(),
        data.table("report_snapshots"),
        new_target(spark, "answers"),
    )


def requested_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer question 2 for each user id in the request log."""
    data = Dataset(spark, data_dir)
    return requests.requested_user_pages(data.table("api_requests"), data.events())


def requested_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer question 5 for each time range in the request log."""
    data = Dataset(spark, data_dir)
    return requests.requested_user_activity(data.table("api_requests"), data.events())


def domain_count_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question 3 request as of the time it was received."""
    data = Dataset(spark, data_dir)
    return requests.domain_count_at_request(data.table("api_requests"), data.events())

"""Exact trend analyses over the full event history."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import sites, trends
from pagetide.sources.dataset import Dataset


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report metrics by day and domain, with subtotals and a grand total."""
    return trends.activity_rollup(Dataset(spark, data_dir).events())


def domain_page_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative page counts per domain and hour (query 3 as a time series)."""
    dataset = Dataset(spark, data_dir)
    return trends.domain_page_growth(
        dataset.events(), dataset.table("stored_domain_pages")
    )


def top_creators_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's top 20 creators, with their share of its events."""
    return trends.top_creators_per_domain(Dataset(spark, data_dir).events())


def top_creator_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creators' streaks of consecutive hours in the top 20, with the best rank in each."""
    return trends.top_creator_streaks(Dataset(spark, data_dir).events())


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new human creators."""
    return trends.creator_retention(Dataset(spark, data_dir).events())


def creation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in page creation per domain, with the top creator in each."""
    return trends.creation_bursts(Dataset(spark, data_dir).events())


def domain_creator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the similarity of domain pairs by their shared human creators."""
    return sites.domain_creator_overlap(Dataset(spark, data_dir).events())


def domain_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by the flow of human creators into them from other domains."""
    return sites.domain_flow_rank(Dataset(spark, data_dir).events())

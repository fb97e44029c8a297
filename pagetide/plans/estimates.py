"""Approximate aggregates from persisted sketches, and predictions from trained models."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.arguments import Time
from pagetide.jobs import estimating
from pagetide.models import forecast
from pagetide.operators import sketches
from pagetide.plans.defaults import FIRST_SCORED_DAY, FORECAST_DAY
from pagetide.sources.dataset import Dataset
from pagetide.workspace import new_target


def approx_domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of the stored pages and events, and estimate pages per domain (question 3)."""
    data = Dataset(spark, data_dir)
    output_path = new_target(spark, "page-summaries")
    estimating.update_page_summaries(data.table("stored_domain_pages"), output_path)
    return sketches.estimate_page_counts(
        estimating.update_page_summaries(data.events(), output_path)
    )


def approx_window_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct creators per report window."""
    events = Dataset(spark, data_dir).events()
    output_path = new_target(spark, "hour-summaries")
    return sketches.estimate_window_creators(
        estimating.write_hour_summaries(events, output_path)
    )


def approx_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time top creators (heavy hitters) without counting every user name."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).events())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per domain to validate the one-hour grace period."""
    return sketches.estimate_arrival_delays(Dataset(spark, data_dir).events())


def approx_known_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored pages and probe it with the pages in the events."""
    data = Dataset(spark, data_dir)
    output_path = new_target(spark, "page-filter")
    bloom_filter = estimating.write_page_filter(
        data.table("stored_domain_pages"), output_path
    )
    return sketches.probe_bloom_filter(data.events(), bloom_filter)


def bot_classifier(
    spark: SparkSession, data_dir: str, first_day: Time = FIRST_SCORED_DAY
) -> DataFrame:
    """Train a bot classifier on the days before ``first_day`` and score the remaining days."""
    events = Dataset(spark, data_dir).events()
    return estimating.classify_bots(events, first_day, new_target(spark, "bot-model"))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, day: Time = FORECAST_DAY
) -> DataFrame:
    """Forecast report 1's hourly counts for ``day`` from prior days, and include the actuals."""
    return forecast.forecast_day(Dataset(spark, data_dir).events(), day)


def creator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all creators into five segments and write each segment's centroid and size."""
    events = Dataset(spark, data_dir).events()
    return estimating.segment_creators(events, new_target(spark, "segment-centers"))

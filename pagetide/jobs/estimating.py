"""Jobs that persist sketches and models for later runs to reuse and update."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.functions.arguments import Time, require_time
from pagetide.models import bots, segments
from pagetide.operators import sketches
from pagetide.sources.tables import ParquetTable, daily_partitioning
from pagetide.workspace import materialize


def update_page_summaries(pages: DataFrame, table_path: str) -> DataFrame:
    """Merge pages into the per-domain sketches at ``table_path`` and return the updated sketches.

    Updates are incremental and idempotent: previously merged pages can be omitted or passed again.
    """
    table = ParquetTable(
        pages.sparkSession, table_path, "domain string, sketch binary", ["domain"]
    )
    if table.has_rows():
        table.rewrite(lambda existing: sketches.update_page_sketches(existing, pages))
    else:
        table.append(sketches.build_page_sketches(pages))
    return table.read()


def write_hour_summaries(events: DataFrame, table_path: str) -> DataFrame:
    """Overwrite sketches for the hours in ``events``, keep the rest, and return the full table."""
    schema = "event_hour timestamp, amount bigint, sketch binary"
    table = ParquetTable(
        events.sparkSession,
        table_path,
        schema,
        ["event_hour"],
        daily_partitioning("event_hour"),
    )
    table.replace(sketches.build_hourly_sketches(events), "event_hour")
    return table.read()


def write_page_filter(pages: DataFrame, output_path: str) -> DataFrame:
    """Write a Bloom filter of ``pages`` to a new directory at ``output_path`` and return it."""
    bloom_filter = sketches.build_bloom_filter(pages)
    bloom_filter.write.parquet(output_path)
    return pages.sparkSession.read.schema(bloom_filter.schema).parquet(output_path)


def classify_bots(events: DataFrame, cutoff_date: Time, model_path: str) -> DataFrame:
    """Train on days before ``cutoff_date``, save and reload the model, then score the rest."""
    examples = materialize(bots.daily_examples(events), "examples")
    is_training = col("event_day") < require_time(cutoff_date).date()
    model = bots.train(examples.filter(is_training))
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    return bots.score(examples.filter(~is_training), model)


def segment_creators(events: DataFrame, centroids_path: str) -> DataFrame:
    """Return segmented creator profiles, writing segment centroids and sizes to a new directory."""
    segmented = segments.assign_segments(
        materialize(segments.creator_profiles(events), "profiles")
    )
    segments.segment_centers(segmented).write.parquet(centroids_path)
    return segmented

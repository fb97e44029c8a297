"""End-to-end pipeline from the feed through the topic and lookup tables to a JSON export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.operators.questions import pages_per_user
from pagetide.sources.exports import write_json_export, read_json_export
from pagetide.sources.store import Store
from pagetide.sources.topic import FolderTopic
from pagetide.streaming.consumer import fan_out
from pagetide.streaming.producer import produce
from pagetide.streaming.runner import Progress


def run_pipeline(lines: DataFrame, base_dir: str) -> DataFrame:
    """Run the producer and consumer over a stream of feed lines, then export pages per user.

    All output and state is stored under ``base_dir``, so a rerun resumes each stage from its
    checkpoint. Returns the exported rows.
    """
    spark = lines.sparkSession
    store = Store(spark, base_dir)
    topic = FolderTopic(spark, f"{base_dir}/topic").create()
    produce(
        lines, topic, store.rejected_lines(), Progress(f"{base_dir}/progress/producer")
    )

    # This topic's offsets are the feed's line IDs, so they order events across partitions.
    progress = Progress(f"{base_dir}/progress/consumer")
    fan_out(topic.subscribe(), store, progress, arrival_order=col("msg_offset"))

    result_df = pages_per_user(store.lookups()["user_dates"].read())
    write_json_export(result_df, f"{base_dir}/pages_per_user")
    return read_json_export(spark, f"{base_dir}/pages_per_user", result_df.schema)

"""Publish the event feed to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pagetide.operators.messages import MALFORMED_JSON, validate_payloads
from pagetide.session import run_in_parallel
from pagetide.sources.tables import ParquetTable
from pagetide.sources.topic import Topic, to_topic_records
from pagetide.streaming.runner import MicroBatch, Progress, for_each_batch
from pagetide.workspace import cached


def produce(
    lines: DataFrame, topic: Topic, rejects_table: ParquetTable, progress: Progress
) -> None:
    """Publish well-formed payloads from a stream of feed lines and quarantine malformed ones.

    Payloads are published unchanged. Event validation is left to the consumer.
    """
    spark = lines.sparkSession
    rejects_table.create()

    def publish_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as payloads:
            payloads.count()
            valid_df = payloads.filter("well_formed")
            malformed_df = payloads.filter(~col("well_formed")).withColumn(
                "reason", lit(MALFORMED_JSON)
            )
            records = to_topic_records(
                valid_df, col("payload"), "line_id", "received_at"
            )
            writes = [
                lambda: topic.publish(records, batch.is_retry),
                lambda: batch.append_once(rejects_table, malformed_df),
            ]
            run_in_parallel(spark, writes)

    for_each_batch(validate_payloads(lines), publish_batch, progress)

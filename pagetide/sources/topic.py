"""Message topics backed by a Kafka broker or by a Parquet directory that emulates one."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pagetide.operators.messages import RECORD_KEY
from pagetide.schemas import TOPIC_RECORDS
from pagetide.session import configure
from pagetide.sources.dataset import DEFAULT_TRIGGER_LIMITS, stream_parquet
from pagetide.sources.tables import ParquetTable

# Topic name and partition count.
TOPIC_NAME = "wiki"
TOPIC_PARTITIONS = 3

# Default limit on the records read from Kafka per micro-batch.
MAX_RECORDS_PER_BATCH = 50_000_000

# Maps each record column to the corresponding column of Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "msg_time": "timestamp",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
}


def to_topic_records(
    df: DataFrame, payload: Column, offset_column: str, time_column: str
) -> DataFrame:
    """Convert rows to unkeyed UTF-8 records, distributed evenly across the topic's partitions.

    ``offset_column`` must be unique. Using it as the offset makes each record traceable to its
    source row and keeps retries deterministic. A Kafka broker assigns its own offsets.
    """
    return df.select(
        col(offset_column).alias("msg_offset"),
        pmod(xxhash64(offset_column), TOPIC_PARTITIONS)
        .cast("int")
        .alias("msg_partition"),
        col(time_column).alias("msg_time"),
        lit(TOPIC_NAME).alias("topic"),
        lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return messages.select(
        *(col(source).alias(target) for target, source in _KAFKA_COLUMNS.items())
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to the schema expected by Spark's Kafka sink."""
    return records.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


class FolderTopic:
    """A topic stored as Parquet files. ``batch_limit`` caps the files per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, batch_limit: int | None = None):
        self._table = ParquetTable(spark, path, TOPIC_RECORDS, RECORD_KEY)
        self._limits = (
            {"maxFilesPerTrigger": batch_limit}
            if batch_limit
            else DEFAULT_TRIGGER_LIMITS
        )

    def create(self) -> "FolderTopic":
        self._table.create()
        return self

    def read(self) -> DataFrame:
        return self._table.read()

    def subscribe(self) -> DataFrame:
        table = self._table
        return stream_parquet(
            table.spark, table.folder.path, TOPIC_RECORDS, self._limits
        )

    def publish(self, records: DataFrame, maybe_sent: bool = False) -> None:
        """Append records. If ``maybe_sent`` is set, skip those already in the topic."""
        if maybe_sent:
            self._table.append_missing(records)
        else:
            self._table.append(records)


class KafkaTopic:
    """A Kafka topic. ``batch_limit`` caps the records per micro-batch.

    Requires Spark's ``spark-sql-kafka-0-10`` package.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        batch_limit: int | None = None,
    ):
        self._spark = configure(spark)
        self.limits = {"maxOffsetsPerTrigger": batch_limit or MAX_RECORDS_PER_BATCH}
        broker_options = {"kafka.bootstrap.servers": bootstrap_servers}
        self.read_options = broker_options | {
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.write_options = broker_options | {"topic": name}

    def read(self) -> DataFrame:
        return from_kafka(self._spark.read.load(format="kafka", **self.read_options))

    def subscribe(self) -> DataFrame:
        options = self.read_options | self.limits
        return from_kafka(self._spark.readStream.load(format="kafka", **options))

    def publish(self, records: DataFrame, maybe_sent: bool = False) -> None:
        """Send all records. Consumers receive previously sent records as redeliveries."""
        to_kafka(records).write.save(
            format="kafka", mode="append", **self.write_options
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location, batch_limit)
    return KafkaTopic(spark, url.netloc, url.path.strip("/") or TOPIC_NAME, batch_limit)

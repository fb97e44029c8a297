"""Arrival-time expiry for streaming state, and the Spark configuration it requires."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagetide.functions.times import floor_to_hour

MAX_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_INFINITE_DELAY = "3650000 days"


def with_arrival_time_expiry(
    df: DataFrame, expiry_col: str, arrivals: DataFrame
) -> DataFrame:
    """Expire state keyed by the hour in ``expiry_col`` once the maximum ``arrived_at`` reaches it.

    The data uses event time, but expiry follows arrival time. Data rows therefore get a watermark
    that never advances, and each arrival adds a heartbeat row (null in all other columns) that
    advances the global watermark. Heartbeats are timestamped just after the start of their hour so
    they are not dropped as late data. Requires ``MAX_WATERMARK_CONF``.
    """
    heartbeats = arrivals.select(
        (floor_to_hour("arrived_at") + expr("INTERVAL 1 SECOND")).alias(expiry_col)
    )
    data_stream = df.withWatermark(expiry_col, _INFINITE_DELAY)
    heartbeat_stream = heartbeats.withWatermark(expiry_col, "1 second")
    return data_stream.unionByName(heartbeat_stream, allowMissingColumns=True)

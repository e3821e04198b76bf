"""Helpers for streaming state kept across micro-batches.

All state is held in streaming aggregations. Unlike ``dropDuplicates``, they partially aggregate
before the shuffle, so even a hot key covering a third of the input shuffles one row per map task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, unix_millis

from hoplake.functions.columns import to_wide_integer
from hoplake.session import is_local

_MIN_CLUSTER_STATE_PARTITIONS = 200

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_batch_time(rows: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column used by ``is_new_key``. It is stable across batch replays."""
    return rows.withColumn("batch_time", current_timestamp())


def is_new_key() -> Column:
    """Return a streaming aggregate that is true if the key appears in no earlier batch."""
    return F.min("batch_time") == F.max("batch_time")


def is_newly_duplicated_key() -> Column:
    """Return a streaming aggregate that is true if the key's second row is in its latest batch.

    This holds when the batch times of all rows but the earliest sum to ``(count - 1) * max``.
    """
    batch_millis = to_wide_integer(unix_millis("batch_time"))
    duplicate_count = count("*") - 1
    return (duplicate_count > 0) & (
        F.sum(batch_millis) - F.min(batch_millis)
        == duplicate_count * F.max(batch_millis)
    )


def with_optional_watermark(
    rows: DataFrame, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    """Bound the state with a watermark delay of ``max_lateness``, such as ``"7 days"``.

    Without a watermark, late rows are never dropped and state is retained indefinitely.
    """
    return rows.withWatermark(event_time_col, max_lateness) if max_lateness else rows


def get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state config, with changelog checkpointing and a partition per core.

    The checkpoint permanently fixes the partition count, so clusters get a minimum to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)
    )
    return _ROCKSDB_STATE_STORE_CONFIG | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }

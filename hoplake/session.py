"""Spark configuration and a default session for the CLI and standalone scripts.

All library functions accept any SparkSession; results do not depend on these settings.
"""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's legacy INT96 default, this type has statistics that enable row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark clean up checkpoints that are no longer referenced by any plan.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across sessions, including those of streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=VFORK"


def local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings for local mode, where opening and listing files is cheap."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Without its native library, Hadoop spawns a process for every local file it writes.
        **(
            {"spark.driver.defaultJavaOptions": _VFORK_JVM_OPTION}
            if sys.platform == "linux"
            else {}
        ),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of ``DEFAULT_SETTINGS``."""
    conf = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("hoplake").config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def settings_if_unset(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``settings``, but apply only the keys that are not already set on the session."""
    defaults = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    return settings(spark, defaults)

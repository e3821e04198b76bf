"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from hoplake.functions.columns import named
from hoplake.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_local_folders: list[str] = []


def allow_local_scratch(folder: str) -> None:
    """Register a fallback scratch folder for local sessions with no checkpoint directory."""
    _local_folders.append(folder)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. The library has no built-in default."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (is_local(spark) and _local_folders):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(_local_folders[-1])
    return spark.sparkContext.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{shared_root(spark)}/hoplake/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    spark = rows.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and compute the global ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *named(aggregates)))
    return materialized_df, Row(**observation.get)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_and_measure(rows, row_count=count("*"))
    return materialized_df, metrics.row_count

"""Save and load a fitted model's arrays, so new corpora can be scored without retraining."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(
    spark: SparkSession, path: str, named_arrays: Mapping[str, ArrayLike]
) -> None:
    """Write the arrays to a new directory on any file system that Spark supports."""
    archive = io.BytesIO()
    np.savez(archive, **named_arrays)
    spark.createDataFrame(pa.table({"archive": [archive.getvalue()]})).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first().archive)))

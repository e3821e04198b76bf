"""Helpers for running Arrow UDFs in Spark's Python workers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import hoplake
from hoplake.functions.columns import ColumnOrName
from hoplake.llm.arrays import SLICE_SIZE, iter_slices


def ship_library_to_workers() -> None:
    """Add the library to the workers' ``PYTHONPATH`` so a checkout runs without installation.

    No files are copied, so the workers must have access to the same path.
    """
    environment = SparkSession.active().sparkContext.environment
    root = str(Path(hoplake.__file__).resolve().parent.parent)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model to the workers. Its size must be bounded by its own parameters."""
    return SparkSession.active().sparkContext.broadcast(model)


def map_values(
    values: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to a string or array column, about ``slice_size`` elements at a time.

    Memory usage therefore scales with the longest value rather than Spark's batch size.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    ship_library_to_workers()
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in a filter on it.
    return arrow_udf(map_slices, return_type).asNondeterministic()(values)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``map_values`` to a text column after cleaning it with ``sanitize_text``."""
    return map_values(sanitize_text(text), func, return_type, slice_size)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))

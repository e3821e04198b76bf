"""Predefined queries: functions that take a SparkSession and the directory of input tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return the
data read back from it. To control the output paths, call the underlying job directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoplake.queries import (
    cleaning,
    counts,
    history,
    ingestion,
    maps,
    matching,
    predictions,
    quality,
    retention,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    cleaning,
    counts,
    quality,
    history,
    retention,
    maps,
    matching,
    predictions,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parameters(query: Query) -> list[inspect.Parameter]:
    """Return the query's optional parameters, which exclude the session and data directory."""
    all_parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in all_parameters
        if parameter.default is not parameter.empty
    ]

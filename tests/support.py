"""Helpers to build small inputs and to compare results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoplake.sources.layers import Layer


class InjectedFailure(Exception):
    """Raised by a test to simulate a failure."""


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_listing(listing_id: str | None, day: int = 1, **overrides) -> dict:
    """Build a synthetic listing ingested on the given day of January 2024."""
    ingested_at = datetime(2024, 1, day, tzinfo=UTC)
    defaults = {
        "name": "Elk Ales",
        "brewery_type": "MICRO",
        "country": "A",
        "state": "X",
    }
    metadata = {
        "ingestion_timestamp": ingested_at,
        "ingestion_date": ingested_at.date(),
    }
    return {"id": listing_id} | defaults | metadata | overrides


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows.select(*columns or "*").collect()), key=_sort_key)


def table(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_parquet_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def interrupted_publishing() -> Iterator[None]:
    """Simulate a layer write that fails between deleting old files and committing new ones."""
    original_write = Layer._write

    def fail_write(layer: Layer, *args, **kwargs) -> None:
        existing_files = list_parquet_files(layer.path)
        original_write(layer, *args, **kwargs)
        for file in list_parquet_files(layer.path) - existing_files:
            file.unlink()
        raise InjectedFailure

    with mock.patch.object(Layer, "_write", fail_write):
        yield


def executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def count_started_jobs(spark: SparkSession) -> int:
    """Return the number of Spark jobs the session has started so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, haversine)))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in the edges to its component's smallest node, using depth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    root_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in root_by_node:
                root_by_node[node] = start
                stack += neighbours[node]
    return root_by_node


def is_located(row: dict) -> bool:
    latitude = row["valid_latitude"]
    longitude = row["valid_longitude"]
    if latitude is None or longitude is None:
        return False
    return (
        abs(latitude) <= 90
        and abs(longitude) <= 180
        and (latitude, longitude) != (0, 0)
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

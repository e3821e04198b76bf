"""Layers: partitioned Parquet folders with a declared schema and one writer at a time."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit
from pyspark.sql.types import StructType

from hoplake import schemas
from hoplake.session import settings, settings_if_unset
from hoplake.sources.folders import Folder

log = logging.getLogger(__name__)

_RECOVERED = "recovered"
_EMPTIED = "emptied"
_STREAM_LOG = "_spark_metadata"

# Writing many small partitions costs per file, not per byte, so limit coalescing to stay parallel.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


class Overwrite(StrEnum):
    """Overwrite mode: the whole layer (static) or only the partitions written to (dynamic)."""

    STATIC = "static"
    DYNAMIC = "dynamic"

    @property
    def marker(self) -> str:
        return f"publishing-{self}"


class UnfinishedRewriteError(RuntimeError):
    """A rewrite is in progress or was interrupted, so the layer may be missing rows."""


class StreamOwnedLayerError(RuntimeError):
    """The layer is a streaming file sink, and a rewrite would invalidate its metadata log."""


@dataclass(frozen=True)
class Layer:
    """A Parquet folder, the schema it is written and read with, and its partition columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the layer in schema column order. Filters on partition columns prune partitions."""
        if self._unfinished_rewrites():
            raise UnfinishedRewriteError(
                f"{self.path}: let the job that rewrites it finish first"
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def is_empty(self) -> bool:
        """Return whether the folder has nothing for Spark to scan, without opening any files."""
        return all(
            name.startswith(("_", "."))
            for name in Folder(self.spark, self.path).names()
        )

    def write(
        self,
        rows: DataFrame,
        overwrite: Overwrite = Overwrite.STATIC,
        *,
        rebalance: bool = True,
    ) -> int:
        """Write the layer's columns from ``rows`` and return the number of rows written.

        ``rebalance`` shuffles by the partition columns first, so that a small partition gets one
        file and a large one is split across tasks. Disable it when the rows span only a few
        partitions. An empty partition value is stored as null.
        """
        self.prepare()
        return self._write(
            self.rebalanced(rows) if rebalance else rows, Overwrite(overwrite)
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count. Compact the layer after many appends."""
        self.prepare()
        return self._write(self.rebalanced(rows), overwrite=None)

    def replace_partitions(self, rows: DataFrame, partitions_df: DataFrame) -> int:
        """Overwrite the partitions in ``rows`` and truncate those found only in ``partitions_df``.

        ``rows`` is evaluated twice. Returns the number of rows written.
        """
        row_count = self.write(rows, Overwrite.DYNAMIC)
        self.clear_partitions(partitions_df.filter(~self.partition_filter(rows)))
        return row_count

    def clear_partitions(self, partitions_df: DataFrame) -> None:
        """Truncate the partitions found in ``partitions_df``, in ascending order."""
        self.prepare()
        self._clear(self.in_partitions(self.read(), partitions_df))

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the partition columns, splitting large partitions across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def in_partitions(self, rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
        """Filter ``rows`` to the partitions found in ``partitions_df``."""
        return rows.filter(self.partition_filter(partitions_df))

    def partition_filter(self, partitions_df: DataFrame) -> Column:
        """Build a predicate, never null, that matches the partitions in ``partitions_df``.

        The partition values are collected as literals to enable partition pruning. The list is
        never larger than the file listing that Spark already holds to read the layer.
        """
        partition_key = self._partition_key()
        keys = (
            partitions_df.select(*self.partition_by)
            .distinct()
            .select(partition_key)
            .collect()
        )
        matches_key = partition_key.isin([key for (key,) in keys if key is not None])
        if (None,) in keys:
            return partition_key.isNull() | matches_key
        return partition_key.isNotNull() & matches_key

    def declared_columns(self, rows: DataFrame) -> DataFrame:
        """Select the layer's columns, raising on type mismatches that would break later reads."""
        selected_df = rows.select(self.schema.names)
        for actual, expected in zip(selected_df.schema, self.schema, strict=True):
            if actual.dataType != expected.dataType:
                raise TypeError(
                    f"{self.path} declares {expected.simpleString()}, got {actual.simpleString()}"
                )
        return selected_df

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator["Staged"]:
        """Stage rows derived from this layer before they overwrite part of it.

        The staged copy survives a failed publish and ``prepare`` republishes it, so an
        interrupted rewrite loses no data. It must contain complete partitions.
        """
        with self._staging().temporary_child() as folder:
            staged = Staged(self, folder, rows.schema)
            staged.add(rows)
            yield staged

    def prepare(self) -> None:
        """Create the folder if needed and recover any interrupted rewrites."""
        root = Folder(self.spark, self.path)
        root.create()
        if root.child(_STREAM_LOG).exists():
            raise StreamOwnedLayerError(
                f"{self.path}: read it and write the rows to another layer instead"
            )
        for folder, overwrite in self._unfinished_rewrites():
            log.warning(
                "Finishing an interrupted rewrite of %s from %s", self.path, folder.path
            )
            staged = Staged(self, folder, self.schema)
            staged.write_over_layer(self.rebalanced(staged.rows), overwrite)
            folder.mark(_RECOVERED)

    def working_copies(self) -> list["Staged"]:
        """List staged copies left by interrupted rewrites, safe to delete after ``prepare``."""
        staging = self._staging()
        folders = (staging.child(name) for name in staging.names())
        return [
            Staged(self, folder, self.schema)
            for folder in folders
            if "rows" in folder.names()
        ]

    def _clear(self, partitions_df: DataFrame) -> None:
        """Truncate each partition explicitly, as a dynamic overwrite skips those given no rows."""
        partitions = partitions_df.select(*self.partition_by).distinct().collect()
        if not partitions or self.is_empty():
            return
        partitions.sort(
            key=lambda values: [(value is not None, value) for value in values]
        )
        existing_df = self.spark.read.schema(self.schema).parquet(self.path)
        view = f"layer_{uuid4().hex}"
        spec = ", ".join(f"`{name}` = ?" for name in self.partition_by)
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        statement = f"INSERT OVERWRITE {view} PARTITION ({spec}) SELECT {nulls} LIMIT 0"
        existing_df.createTempView(view)
        try:
            with settings(
                self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
            ):
                for values in partitions:
                    self.spark.sql(statement, list(values))
        finally:
            self.spark.catalog.dropTempView(view)

    def _write(
        self, rows: DataFrame, overwrite: Overwrite | None, **options: int
    ) -> int:
        observation = Observation()
        observed_df = self.declared_columns(rows).observe(
            observation, count("*").alias("rows")
        )
        writer = (
            observed_df.write.partitionBy(*self.partition_by)
            .options(**options)
            .mode("append")
        )
        if overwrite:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite.value
            )
        with settings_if_unset(self.spark, _WRITE_SETTINGS):
            writer.parquet(self.path)
        return observation.get["rows"]

    def _partition_key(self) -> Column:
        """Build the partition key. A single column is used as is, to allow row group skipping."""
        if len(self.partition_by) == 1:
            return col(*self.partition_by)
        values = [
            coalesce(col(name).cast("string"), lit("")) for name in self.partition_by
        ]
        return concat_ws("\0", *values)

    def _staging(self) -> Folder:
        # Use a sibling folder, because a static overwrite deletes everything inside the layer.
        return Folder(self.spark, f"{self.path.rstrip('/')}_staging")

    def _unfinished_rewrites(self) -> list[tuple[Folder, Overwrite]]:
        staging = self._staging()
        unfinished = []
        for folder in map(staging.child, staging.names()):
            markers = folder.names()
            if _RECOVERED not in markers:
                unfinished += [
                    (folder, mode) for mode in Overwrite if mode.marker in markers
                ]
        return unfinished


@dataclass(frozen=True)
class Staged:
    """A staged copy of rows, created by ``Layer.staged``."""

    layer: Layer
    folder: Folder
    schema: StructType

    @property
    def rows(self) -> DataFrame:
        return self.layer.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/rows"
        )

    def add(self, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.folder.path}/rows", mode="append")

    def note_emptied(self, partitions_df: DataFrame) -> None:
        """Record partitions to truncate on publish. They must have no rows in ``self.rows``."""
        partitions_df.select(*self.layer.partition_by).write.parquet(
            self.folder.child(_EMPTIED).path
        )

    def publish(
        self, df: DataFrame, overwrite: Overwrite = Overwrite.DYNAMIC, **options: int
    ) -> int:
        """Publish ``df``, complete partitions of ``self.rows``, without rebalancing it."""
        with self.folder.marked(overwrite.marker):
            return self.write_over_layer(df, overwrite, **options)

    def write_over_layer(
        self, df: DataFrame, overwrite: Overwrite, **options: int
    ) -> int:
        row_count = self.layer._write(df, overwrite, **options)
        if (truncate_folder := self.folder.child(_EMPTIED)).exists():
            self.layer._clear(
                self.layer.spark.read.schema(self.schema).parquet(truncate_folder.path)
            )
        return row_count


def bronze_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of raw listings, partitioned by ingestion date."""
    return Layer(spark, path, schemas.BRONZE, ("ingestion_date",))


def silver_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of cleaned listings, partitioned by country and state."""
    return Layer(spark, path, schemas.SILVER, schemas.PLACE)


def gold_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of counts per type and city, partitioned by ingestion date."""
    return Layer(spark, path, schemas.GOLD, ("ingestion_date",))


def quality_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of data quality metrics, partitioned by checked layer and date."""
    return Layer(spark, path, schemas.QUALITY, ("datalake_layer", "created_at"))

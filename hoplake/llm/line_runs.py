"""Track the lines seen in a corpus as LSM-style sorted runs of line hashes.

A run is a Parquet table, bucketed and sorted by hash, so Spark joins two runs without a shuffle.
Each batch adds one run at level 0, and a full level is compacted into one run at the next level.
The number of runs a batch is joined against therefore grows logarithmically with the batch count.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from hoplake.session import settings
from hoplake.sources.folders import Folder
from hoplake.sources.scratch import materialize

HASH_COLUMNS = ["high", "low"]

_RUN_SCHEMA = "high long, low long, documents long, keeper long"
_BUCKETS_PREFIX = "buckets-"
_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Spark 4.1 assumes a union of bucketed scans is also bucketed, but does not read it that way.
    "spark.sql.unionOutputPartitioning": "false",
}


class Run(NamedTuple):
    """Identifies a sorted run of the hashes from batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    attempt: str

    @classmethod
    def named(cls, name: str) -> "Run":
        *numbers, attempt = name.split("-")
        return cls(*map(int, numbers), attempt)

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


class LineRuns:
    """A directory of sorted runs that supports one writer at a time.

    A run becomes visible once its marker is in ``committed``, so an interrupted write does not
    affect results. Nothing is deleted here; a retention job may delete ``superseded`` runs.
    The bucket count is fixed at creation to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._folder = Folder(spark, path)
        self._commits = self._folder.child("committed")
        default_marker = _BUCKETS_PREFIX + spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        marker = next(
            (name for name in self._folder.names() if name.startswith(_BUCKETS_PREFIX)),
            default_marker,
        )
        self._folder.mark(marker)
        self._buckets = int(marker.removeprefix(_BUCKETS_PREFIX))

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Record a batch and return the hashes not seen in earlier batches, with their ``keeper``.

        ``lines`` has the ``HASH_COLUMNS`` and a document ``id``; ``keeper`` is the largest id per
        hash. Batch ids increase from 0. Adding a batch is idempotent: a replay writes nothing and
        returns the same result.
        """
        batch_run = self._own_run(batch_id)
        if batch_run is None:
            if batch_id <= self._last_batch():
                raise ValueError(
                    f"Batch {batch_id} does not follow the batches that were added"
                )
            self._compact(batch_id - 1)
            agg_exprs = count_distinct("id").alias("documents"), F.max("id").alias(
                "keeper"
            )
            counts_df = (
                lines.groupBy(HASH_COLUMNS)
                .agg(*agg_exprs)
                .repartition(self._buckets, *HASH_COLUMNS)
            )
            batch_run = self._write(Run(batch_id, batch_id, 0, uuid4().hex), counts_df)

        with self._tables([batch_run, *self.live(batch_id - 1)]) as (
            unseen_df,
            *previous_dfs,
        ):
            for run_df in previous_dfs:
                unseen_df = unseen_df.join(
                    run_df.hint("merge"), HASH_COLUMNS, "left_anti"
                )
            return materialize(unseen_df.select(*HASH_COLUMNS, "keeper"))

    def common(self, batch_id: int, min_documents: int) -> DataFrame:
        """Return the hashes seen in at least ``min_documents`` documents through ``batch_id``."""
        with self._tables(self.live(batch_id)) as run_dfs:
            return _filter_common_hashes(self._merged(run_dfs), min_documents)

    def common_in_batch(self, batch_id: int, min_documents: int) -> DataFrame:
        """Return the ``common`` hashes that occur in the given batch, without a shuffle."""
        with self._tables([self._own_run(batch_id), *self.live(batch_id - 1)]) as (
            counts_df,
            *previous_dfs,
        ):
            for run_df in previous_dfs:
                run_counts_df = run_df.select(
                    *HASH_COLUMNS, col("documents").alias("before")
                ).hint("merge")
                doc_count = (col("documents") + zeroifnull("before")).alias("documents")
                counts_df = counts_df.join(run_counts_df, HASH_COLUMNS, "left").select(
                    *HASH_COLUMNS, doc_count
                )
            return _filter_common_hashes(counts_df, min_documents)

    def live(self, batch_id: int) -> list[Run]:
        """Return the fewest runs that cover all batches through ``batch_id``, oldest first."""
        runs = []
        for run in sorted(self._committed(), key=lambda run: (run.first, -run.last)):
            if run.last <= batch_id and (not runs or runs[-1].last < run.first):
                runs.append(run)
        return runs

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction. Only replays of old batches read them."""
        live_runs = self.live(self._last_batch())
        return [self._path(run) for run in self._committed() if run not in live_runs]

    def _compact(self, batch_id: int) -> None:
        while True:
            latest_runs = self.live(batch_id)[-self._runs_per_level :]
            if (
                len(latest_runs) < self._runs_per_level
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            merged_run = Run(
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
                uuid4().hex,
            )
            with self._tables(latest_runs) as run_dfs:
                self._write(merged_run, self._merged(run_dfs))

    def _merged(self, run_dfs: list[DataFrame]) -> DataFrame:
        agg_exprs = F.sum("documents").alias("documents"), F.max("keeper").alias(
            "keeper"
        )
        union_df = reduce(DataFrame.unionByName, run_dfs).repartition(
            self._buckets, *HASH_COLUMNS
        )
        return union_df.groupBy(HASH_COLUMNS).agg(*agg_exprs)

    def _own_run(self, batch_id: int) -> Run | None:
        return next(
            (run for run in self._committed() if run[:3] == (batch_id, batch_id, 0)),
            None,
        )

    def _last_batch(self) -> int:
        return max((run.last for run in self._committed()), default=-1)

    def _committed(self) -> list[Run]:
        return [Run.named(name) for name in self._commits.names()]

    def _path(self, run: Run) -> str:
        return self._folder.child(f"run-{run.name}").uri

    def _write(self, run: Run, rows: DataFrame) -> Run:
        writer = (
            rows.write.format("parquet")
            .bucketBy(self._buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, path=self._path(run))
        self._commits.mark(run.name)
        return run

    @contextmanager
    def _tables(self, runs: list[Run]) -> Iterator[list[DataFrame]]:
        bucket_keys = ", ".join(HASH_COLUMNS)
        with ExitStack() as stack, settings(self._spark, _SCAN_SETTINGS):
            table_names = [stack.enter_context(self._table_name()) for _ in runs]
            for name, run in zip(table_names, runs, strict=True):
                location = self._path(run).replace("\\", "\\\\").replace("'", "\\'")
                self._spark.sql(
                    f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({bucket_keys}) "
                    f"SORTED BY ({bucket_keys}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
                )
            yield [self._spark.table(name) for name in table_names]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table keeps its
        files.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _filter_common_hashes(counts_df: DataFrame, min_documents: int) -> DataFrame:
    return materialize(
        counts_df.filter(col("documents") >= min_documents).select(HASH_COLUMNS)
    )

"""Jobs that fetch pages from the directory API and land every response unmodified.

They append to the ``fetch_runs`` and ``listing_pages`` tables and must not run concurrently.
"""

import logging
import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from hoplake.functions.columns import named
from hoplake.plans.fetches import (
    find_missing_page_ranges,
    outcome_counts,
    summarize_pages,
)
from hoplake.sources.directory import PAGE_SIZE, Directory
from hoplake.sources.folders import Folder
from hoplake.sources.tables import FETCH_RUNS, LISTING_PAGES, Table

log = logging.getLogger(__name__)

# Per-connection limit on batch size, since a batch may overshoot the last page.
_MAX_PAGES_PER_BATCH = 256
# Isolated empty pages can occur anywhere, so pagination stops only after this many in a row.
_TRAILING_EMPTY_PAGES = 4


class DirectoryUnavailable(RuntimeError):
    """Raised when an entire batch of requests fails, so it is unknown whether more pages exist."""


def fetch_run(
    spark: SparkSession, api: Directory, data_dir: str, max_records: int | None = None
) -> int:
    """Start a run, land the pages covering its first ``max_records`` and return its ``run_id``.

    The API reports no total count, so pages are fetched in batches that double in size. Individual
    partial, empty or failed pages do not end pagination; only an entirely empty batch does. A batch
    with no usable page raises ``DirectoryUnavailable``; responses already landed are retained.
    """
    run_id = _register_run(spark, data_dir, max_records)
    remaining_records = math.inf if max_records is None else max_records
    pages_fetched = 0
    consecutive_empty = 0
    batch_size = api.connections
    while remaining_records > 0 and consecutive_empty < _TRAILING_EMPTY_PAGES:
        end_page = pages_fetched + math.ceil(
            min(batch_size, remaining_records / PAGE_SIZE)
        )
        _land_pages(
            api,
            spark.range(pages_fetched + 1, end_page + 1).toDF("page"),
            data_dir,
            run_id,
        )
        page_summary = summarize_pages(
            _read_responses(spark, data_dir, run_id).filter(col("page") > pages_fetched)
        )
        stats = page_summary.agg(*named(outcome_counts())).first()
        if not stats.used:
            raise DirectoryUnavailable(
                f"Run {run_id} got none of the pages {pages_fetched + 1} to {end_page}"
            )
        log.info(
            "Run %d has landed pages %d to %d", run_id, pages_fetched + 1, end_page
        )
        is_empty_batch = stats.empty_pages == end_page - pages_fetched
        consecutive_empty = (
            consecutive_empty + stats.empty_pages if is_empty_batch else 0
        )
        increased_size = min(2 * batch_size, _MAX_PAGES_PER_BATCH * api.connections)
        batch_size = (
            max(api.connections, _TRAILING_EMPTY_PAGES)
            if stats.empty_pages
            else increased_size
        )
        pages_fetched = end_page
        remaining_records = remaining_records - stats.records
    return run_id


def refetch_missing(
    spark: SparkSession, api: Directory, data_dir: str, run_id: int
) -> None:
    """Refetch the pages of a run that still have no usable response."""
    gaps = find_missing_page_ranges(
        summarize_pages(_read_responses(spark, data_dir, run_id))
    )
    pages = gaps.select(explode(sequence("first_page", "last_page")).alias("page"))
    _land_pages(api, pages, data_dir, run_id)


def _register_run(spark: SparkSession, data_dir: str, max_records: int | None) -> int:
    run_id = _next_id(spark, FETCH_RUNS, data_dir, "run_id")
    values = {
        "run_id": run_id,
        "started_at": datetime.now(UTC),
        "max_records": max_records,
    }
    run = spark.range(1, numPartitions=1).withColumns(
        {k: lit(v) for k, v in values.items()}
    )
    FETCH_RUNS.append(run, data_dir)
    Folder(spark, LISTING_PAGES.path(data_dir)).create()
    return run_id


def _land_pages(api: Directory, pages: DataFrame, data_dir: str, run_id: int) -> None:
    base_id = _next_id(pages.sparkSession, LISTING_PAGES, data_dir, "fetch_id")
    id_offset = col("page").cast("long") * api.attempts + col("attempt")
    responses = api.request(pages)
    with_ids = responses.withColumns(
        {"fetch_id": base_id + id_offset, "run_id": lit(run_id)}
    )
    LISTING_PAGES.append(with_ids, data_dir)


def _read_responses(spark: SparkSession, data_dir: str, run_id: int) -> DataFrame:
    return LISTING_PAGES.read(spark, data_dir).filter(col("run_id") == run_id)


def _next_id(spark: SparkSession, table: Table, data_dir: str, column: str) -> int:
    if not Folder(spark, table.path(data_dir)).exists():
        return 1
    (max_id,) = table.read(spark, data_dir).agg(F.max(column)).first()
    return (max_id or 0) + 1

"""Ingestion jobs for the bronze layer."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType

from hoplake import schemas
from hoplake.operators.conform import conform_to_schema, add_ingestion_columns
from hoplake.operators.joins import join_lookup
from hoplake.operators.sampling import assign_round_robin_shards
from hoplake.plans import fetches
from hoplake.sources.layers import Layer, Overwrite, bronze_layer
from hoplake.sources.scratch import materialize_and_measure

log = logging.getLogger(__name__)

DEFAULT_RECORD_CAP = 1000

_TRACED_BRONZE_SCHEMA = schemas.schema(
    schemas.BRONZE, run_id=LongType(), record_no=LongType(), page=IntegerType()
)
_SHARDED_BRONZE_SCHEMA = schemas.schema(schemas.BRONZE, shard_no=IntegerType())


@dataclass(frozen=True)
class IngestReport:
    """Counts of the records loaded and the responses skipped during ingestion."""

    loaded: int
    failed: int
    malformed: int
    superseded: int


def traced_bronze_layer(spark: SparkSession, path: str) -> Layer:
    """Return a bronze layer with the lineage columns ``run_id``, ``record_no`` and ``page``."""
    return replace(bronze_layer(spark, path), schema=_TRACED_BRONZE_SCHEMA)


def ingest(
    responses: DataFrame,
    runs: DataFrame,
    bronze_path: str,
    max_records: int | None = None,
    overwrite: Overwrite = Overwrite.STATIC,
) -> IngestReport:
    """Load the landed pages of ``runs``, using each run's start time as the ingestion timestamp.

    ``max_records`` limits each run to its first N records in page order.
    """
    cap = None if max_records is None else lit(max_records)
    return _load_runs(
        responses, runs, bronze_layer(runs.sparkSession, bronze_path), cap, overwrite
    )


def ingest_within_run_caps(
    responses: DataFrame,
    runs: DataFrame,
    bronze_path: str,
    overwrite: Overwrite = Overwrite.STATIC,
) -> IngestReport:
    """Load each run up to its own ``max_records`` into a ``traced_bronze_layer``."""
    cap = coalesce("max_records", lit(DEFAULT_RECORD_CAP))
    layer = traced_bronze_layer(runs.sparkSession, bronze_path)
    return _load_runs(responses, runs, layer, cap, overwrite)


def _load_runs(
    responses: DataFrame,
    runs: DataFrame,
    layer: Layer,
    cap: Column | None,
    overwrite: Overwrite,
) -> IngestReport:
    records, stats = records_to_load(responses, runs, cap)
    if stats.failed or stats.malformed:
        log.warning(
            "Unusable responses: %d failed, %d malformed", stats.failed, stats.malformed
        )
    loaded = layer.write(
        add_ingestion_columns(records, col("started_at")), overwrite, rebalance=False
    )
    log.info("Loaded %d records into %s", loaded, layer.path)
    return IngestReport(loaded, stats.failed, stats.malformed, stats.superseded)


def records_to_load(
    responses: DataFrame, runs: DataFrame, cap: Column | None = None
) -> tuple[DataFrame, Row]:
    """Return records from the runs' selected responses, and ``outcome_counts`` over all responses.

    Response bodies are parsed without being shuffled. Only the runs are sent across the network,
    plus either a bitmap of superseded responses or, if ``cap`` is set, the list of pages within it.
    """
    runs, run_stats = materialize_and_measure(runs, **_key_stats("run_id"))
    in_range = responses.filter(
        col("run_id").between(run_stats.least, run_stats.greatest)
    )
    start_times = runs.select("run_id", "started_at")
    responses = join_lookup(
        in_range, start_times, ["run_id"], lookup_rows=run_stats.size
    )
    pages = responses.filter(fetches.is_http_ok())
    failures = responses.filter(~fetches.is_http_ok()).drop("body")
    page_summary, stats = materialize_and_measure(
        fetches.summarize_pages(pages.unionByName(failures, allowMissingColumns=True)),
        id_span=fetches.fetch_id_span(),
        **fetches.outcome_counts(),
    )

    if cap is not None:
        selected_pages = fetches.select_pages_within_cap(page_summary, runs, cap)
        selected_pages, page_stats = materialize_and_measure(
            selected_pages, **_key_stats("fetch_id")
        )
        in_range = pages.filter(
            col("fetch_id").between(page_stats.least, page_stats.greatest)
        )
        pages = join_lookup(
            in_range, selected_pages, ["fetch_id"], lookup_rows=page_stats.size
        )
    elif stats.superseded:
        pages = fetches.drop_superseded_responses(
            pages, page_summary.filter("usable > 1"), stats.id_span
        )
    return fetches.records_of_pages(pages, schemas.LISTING), stats


def _key_stats(key: str) -> dict[str, Column]:
    return {"size": count("*"), "least": F.min(key), "greatest": F.max(key)}


def ingest_table(
    df: DataFrame,
    bronze_path: str,
    loaded_at: datetime | None = None,
    overwrite: Overwrite = Overwrite.STATIC,
) -> int:
    """Load listings from any table, such as a dump or scanned page files, as one batch.

    Columns are matched by name and cast to string. ``loaded_at`` defaults to the current time.
    """
    ingestion_ts = current_timestamp() if loaded_at is None else lit(loaded_at)
    records = add_ingestion_columns(
        conform_to_schema(df, schemas.LISTING), ingestion_ts
    )
    loaded = bronze_layer(df.sparkSession, bronze_path).write(
        records, overwrite, rebalance=False
    )
    log.info("Loaded %d records into %s", loaded, bronze_path)
    return loaded


def write_shards(bronze: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write bronze rows to ``num_shards`` evenly sized partitions and return their row counts."""
    spark = bronze.sparkSession
    layer = Layer(spark, path, _SHARDED_BRONZE_SCHEMA, ("shard_no",))
    rows_written = layer.write(
        assign_round_robin_shards(bronze, num_shards), rebalance=False
    )
    shard_counts = layer.read().groupBy("shard_no").count()
    all_shards = spark.range(num_shards).select(col("id").cast("int").alias("shard_no"))
    return all_shards.join(shard_counts, "shard_no", "left").select(
        "shard_no",
        zeroifnull("count").alias("row_count"),
        lit(rows_written).cast("long").alias("total_rows"),
    )

"""Handlers for the CLI subcommands."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hoplake import schemas
from hoplake.functions.columns import utc_date
from hoplake.jobs import compaction
from hoplake.jobs.bronze import ingest_table
from hoplake.jobs.fetch import fetch_run, refetch_missing
from hoplake.jobs.gold import backfill_counts, summarize_ids
from hoplake.jobs.history import follow_raw_layer, rebuild_history
from hoplake.jobs.lake import LakePaths, run_lake
from hoplake.jobs.merge import merge_loads
from hoplake.jobs.quality import backfill_metrics, gate_loads
from hoplake.jobs.retention import erase_listings, expire_loads
from hoplake.jobs.star_schema import StarSchema
from hoplake.queries import Query, catalog, parameters
from hoplake.sources.directory import Directory
from hoplake.sources.layers import bronze_layer, gold_layer, quality_layer, silver_layer
from hoplake.sources.page_files import scan_page_files
from hoplake.sources.tables import FETCH_RUNS, LISTING_PAGES
from hoplake.streaming import layers, listings, monitors
from hoplake.streaming.sinks import await_streams

LAYERS = {
    "bronze": bronze_layer,
    "silver": silver_layer,
    "gold": gold_layer,
    "quality": quality_layer,
}
BACKFILLS = {
    "gold": backfill_counts,
    "quality": backfill_metrics,
    "sketches": summarize_ids,
}
# Maps each streaming job to its input schema and start function.
STREAMS = {
    "ingest": (schemas.RESPONSES, layers.ingest_records),
    "unusable": (schemas.RESPONSES, layers.set_unusable_aside),
    "health": (schemas.RESPONSES, monitors.keep_fetch_health),
    "clean": (schemas.BRONZE, layers.clean),
    "counts": (schemas.BRONZE, listings.keep_daily_counts),
    "latest": (schemas.BRONZE, listings.keep_latest_listings),
    "quality": (schemas.BRONZE, monitors.keep_load_metrics),
}

# Query parameter parsers by annotated type. Any other type is parsed as a comma-separated list.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch pages from the directory API and land the responses."""
    api = Directory(options.url, options.connections, options.attempts)
    if options.complete_run is None:
        print(fetch_run(spark, api, options.data, options.max_records))
    else:
        refetch_missing(spark, api, options.data, options.complete_run)


def run(spark: SparkSession, options: Namespace) -> None:
    """Process landed pages through the bronze, silver, gold and quality layers."""
    runs = FETCH_RUNS.read(spark, options.data)
    if options.runs_since:
        runs = runs.filter(utc_date("started_at") >= options.runs_since)
    defaults = vars(LakePaths.under(options.lake))
    run_lake(
        LISTING_PAGES.read(spark, options.data),
        runs,
        LakePaths(
            **{
                layer: getattr(options, layer) or path
                for layer, path in defaults.items()
            }
        ),
        options.run_date,
        max_records=options.max_records,
        overwrite=options.overwrite,
        progress_path=options.progress,
        steps=options.steps,
        retries=options.retries,
        retry_delay_seconds=options.retry_delay,
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load a directory of page files or a Parquet dump into the bronze layer as one batch."""
    if options.pages:
        df = scan_page_files(spark, options.pages, strict=options.strict).records
    else:
        df = spark.read.parquet(options.dump)
    ingest_table(df, options.bronze, options.loaded_at, options.overwrite)


def gate(spark: SparkSession, options: Namespace) -> None:
    """Publish bronze date partitions that pass the quality checks and quarantine the rest."""
    loads = _read_raw_loads(spark, options)
    results = gate_loads(
        loads, options.published, options.quarantine, options.max_fault_pct
    )
    results.orderBy("published", desc("ingestion_date")).show()


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge bronze loads into the silver layer by id."""
    merge_loads(_read_raw_loads(spark, options), options.silver).groupBy(
        "merge_action"
    ).count().show()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute counts, quality metrics or id sketches for the selected ingestion dates."""
    BACKFILLS[options.table](_read_raw_loads(spark, options), options.output)


def history(spark: SparkSession, options: Namespace) -> None:
    """Sync the listing history table with the bronze layer."""
    bronze = bronze_layer(spark, options.bronze)
    if options.rebuild:
        rebuild_history(bronze.read(), options.output)
    else:
        follow_raw_layer(bronze, options.output)


def star(spark: SparkSession, options: Namespace) -> None:
    """Load bronze partitions into a fact table and its listing, type and place dimensions."""
    StarSchema(spark, options.output).load(_read_raw_loads(spark, options))


def expire(spark: SparkSession, options: Namespace) -> None:
    """Purge expired bronze partitions after archiving the latest rows of removed listings."""
    expire_loads(
        spark, options.bronze, options.archive, options.run_date, options.keep_days
    )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase listings from the bronze, silver and gold layers."""
    ids = spark.read.text(options.ids).toDF("id")
    erase_listings(
        ids, LakePaths.under(options.lake), options.run_date, options.raw_copy
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a layer's small files into fewer files of bounded size."""
    compaction.compact(
        LAYERS[options.layer](spark, options.path), options.rows_per_file
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table from a file stream of responses or bronze rows."""
    schema, start_job = STREAMS[options.job]
    stream_df = spark.readStream.load(
        options.input, "parquet", schema, maxFilesPerTrigger=options.files_per_batch
    )
    await_streams(
        start_job(stream_df, options.output, options.checkpoint, options.interval)
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on the input tables, and show or store its result."""
    query_fn = catalog()[options.name]
    result = query_fn(
        spark, options.data, **_parse_parameters(query_fn, dict(options.param))
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _read_raw_loads(spark: SparkSession, options: Namespace) -> DataFrame:
    df = bronze_layer(spark, options.bronze).read()
    if options.since:
        df = df.filter(col("ingestion_date") >= options.since)
    if options.until:
        df = df.filter(col("ingestion_date") <= options.until)
    return df


def _parse_parameters(query_fn: Query, raw_params: dict[str, str]) -> dict[str, object]:
    types = {parameter.name: parameter.annotation for parameter in parameters(query_fn)}
    if unknown := raw_params.keys() - types.keys():
        raise SystemExit(
            f"{query_fn.__name__} takes {sorted(types)}, not {sorted(unknown)}"
        )
    return {
        name: _PARAMETER_PARSERS.get(types[name], _items)(text)
        for name, text in raw_params.items()
    }


def _items(text: str) -> list[str]:
    return [item for item in text.split(",") if item]

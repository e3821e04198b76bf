"""Queries that ingest and audit the API pages in the landing tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from hoplake.jobs import bronze
from hoplake.jobs.lake import LakePaths, run_lake
from hoplake.plans import fetches
from hoplake.sources.layers import Overwrite, bronze_layer, gold_layer
from hoplake.sources.page_files import scan_page_files, write_page_files
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import BRONZE_LISTINGS, FETCH_RUNS, LISTING_PAGES


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return LISTING_PAGES.read(spark, data_dir), FETCH_RUNS.read(spark, data_dir)


def lake_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 2, 1)
) -> DataFrame:
    """Process the landed pages through all four layers and return the gold counts.

    This is the daily pipeline. Each step reads the previous step's stored output, so it can be
    rerun independently. Returns one row per type and city, covering fetch runs started on or after
    ``run_date``.
    """
    paths = LakePaths.under(new_path(spark, "lake"))
    run_lake(*_read_landing_tables(spark, data_dir), paths, run_date)
    return gold_layer(spark, paths.gold).read()


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed pages into a bronze layer and return its rows.

    Bronze stores records as received, so they can be reprocessed without refetching. Returns one
    row per record in each page's latest usable response, timestamped with its run's start time.
    """
    path = new_path(spark, "bronze")
    bronze.ingest(*_read_landing_tables(spark, data_dir), path)
    return bronze_layer(spark, path).read()


def bronze_ingest_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run up to its record limit and return the ingested records.

    The limit keeps trial runs small. Records are counted in page order, so the cutoff may fall
    mid-page; ``record_no`` is a record's position within its run.
    """
    path = new_path(spark, "bronze")
    bronze.ingest_within_run_caps(*_read_landing_tables(spark, data_dir), path)
    ingested = bronze.traced_bronze_layer(spark, path).read()
    return ingested.select(
        "run_id", "record_no", "page", "id", "name", "ingestion_date"
    )


def bronze_ingest_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "silver_listings",
    loaded_at: datetime = datetime(2024, 1, 31, 12, tzinfo=UTC),
) -> DataFrame:
    """Ingest a listings export with any schema as a single bronze load and return its rows.

    This seeds a lake from an export instead of the API. Columns are matched by name: missing ones
    become null, extra ones are dropped and the rest are cast to string.
    """
    path = new_path(spark, "bronze")
    bronze.ingest_table(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), path, loaded_at
    )
    return bronze_layer(spark, path).read()


def bronze_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages into an existing bronze layer using dynamic partition overwrite.

    Only date partitions that receive new rows are replaced, so refetching a date preserves the rest
    of the history. Returns row and distinct id counts per ingestion timestamp.
    """
    layer = bronze_layer(spark, new_path(spark, "bronze"))
    layer.write(BRONZE_LISTINGS.read(spark, data_dir), rebalance=False)
    bronze.ingest(
        *_read_landing_tables(spark, data_dir), layer.path, overwrite=Overwrite.DYNAMIC
    )
    grouped_by_load = layer.read().groupBy("ingestion_date", "ingestion_timestamp")
    return grouped_by_load.agg(
        count("*").alias("row_count"), count_distinct("id").alias("id_count")
    )


def bronze_even_shards(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Write bronze rows to evenly sized shards and count the rows in each.

    Sharding avoids the data skew caused by partitioning work by date or state. Returns one row per
    shard, including empty shards.
    """
    raw_listings = BRONZE_LISTINGS.read(spark, data_dir)
    return bronze.write_shards(raw_listings, new_path(spark, "shards"), shards)


def page_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each page's latest response to a file and read the directory back as records.

    Pages saved by other tools can be read the same way. Returns one row per record, with the run
    and page parsed from the file path; malformed files are reported and skipped.
    """
    pages_dir = new_path(spark, "pages")
    write_page_files(
        fetches.get_latest_bodies(LISTING_PAGES.read(spark, data_dir)), pages_dir
    )
    return scan_page_files(spark, pages_dir).records


def fetch_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's responses by outcome: failed, malformed, superseded or used.

    A run's records can be trusted only once every response is accounted for. Returns one row per
    run; the four outcome counts sum to the total response count.
    """
    responses, runs = _read_landing_tables(spark, data_dir)
    return fetches.audit_runs(fetches.summarize_pages(responses), runs)


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page ranges that each run needs to refetch.

    Failed or missing pages cause silent data loss. Returns one row per run and contiguous range of
    such pages, up to the highest page the run requested.
    """
    return fetches.find_missing_page_ranges(
        fetches.summarize_pages(LISTING_PAGES.read(spark, data_dir))
    )


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by counting each run's JSON keys and types, including undeclared keys.

    The fixed all-string schema masks new keys, missing keys and type changes; this surfaces them
    before they cause data loss. Returns one row per run, key and type.
    """
    return fetches.detect_schema_drift(LISTING_PAGES.read(spark, data_dir))


def fetch_outages(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 60, min_failures: int = 2
) -> DataFrame:
    """Find bursts of failed requests in each run.

    Clustered failures indicate an outage or rate limiting rather than a bad page. Returns one row
    per burst; a burst ends after ``max_gap_seconds`` without a failure.
    """
    return fetches.detect_outages(
        LISTING_PAGES.read(spark, data_dir), max_gap_seconds, min_failures
    )


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated across pages within a run, a sign that pagination skipped others.

    If results shift during pagination, some records are duplicated and as many are skipped. Returns
    one row per run and id, with the range of pages it appeared on.
    """
    return fetches.find_cross_page_duplicates(LISTING_PAGES.read(spark, data_dir))

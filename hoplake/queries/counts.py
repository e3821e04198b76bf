"""Brewery count aggregations by type and location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoplake.jobs import gold
from hoplake.jobs.running_counts import GROUP_COLUMNS, RunningCounts
from hoplake.jobs.star_schema import StarSchema
from hoplake.operators.joins import join_null_safe
from hoplake.plans import counts, sketches
from hoplake.plans.listings import clean_listings
from hoplake.sources.layers import gold_layer
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import BRONZE_LISTINGS, SILVER_LISTINGS


def gold_aggregate(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 31)
) -> DataFrame:
    """Write counts by type and city to the run date's gold partition and return them.

    Dashboards read this table. Rows are not deduplicated, and null keys form their own groups. The
    job also logs the largest groups and summary statistics.
    """
    path = new_path(spark, "gold")
    gold.count_listings(SILVER_LISTINGS.read(spark, data_dir), path, run_date)
    return gold_layer(spark, path).read()


def gold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries, distinct brewery types and breweries with a website.

    Useful as a sanity check against the previous run. Always returns one row; null counts as a
    distinct type.
    """
    type_counts = counts.count_by_group(
        SILVER_LISTINGS.read(spark, data_dir), ["brewery_type"]
    )
    return counts.summarize_counts(type_counts)


def gold_top_groups(
    spark: SparkSession, data_dir: str, limit: int = gold.TOP_GROUP_COUNT
) -> DataFrame:
    """Rank the largest groups of breweries by type and city.

    Shows where listings are concentrated. Ties are broken by type and location, so the ranking is
    deterministic.
    """
    return counts.rank_largest_groups(
        counts.count_by_group(SILVER_LISTINGS.read(spark, data_dir)), limit
    )


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold counts for every ingestion date in bronze and return them.

    The daily run covers only its own date; use this to populate past dates or recompute them after
    a rule change. Each date is cleaned and aggregated independently and overwrites only its own
    partition.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return gold.backfill_counts(bronze, new_path(spark, "gold")).read()


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update listing counts from bronze and return the counts before and after.

    Each id is counted once, in the group of its latest record, so only new listings and those that
    changed group affect the counts. Returns one row per type and state with listings after the
    update.
    """
    running_counts = RunningCounts(spark, new_path(spark, "running-counts"))
    running_counts.apply(SILVER_LISTINGS.read(spark, data_dir))
    counts_before = running_counts.read().withColumnRenamed(
        "breweries_qty", "qty_before"
    )
    running_counts.apply(clean_listings(BRONZE_LISTINGS.read(spark, data_dir)))
    joined = join_null_safe(
        running_counts.read(), counts_before, GROUP_COLUMNS, "left"
    ).fillna(0, "qty_before")
    return joined.select(*GROUP_COLUMNS, "qty_before", "breweries_qty")


def gold_star_schema(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 15)
) -> DataFrame:
    """Load the star schema in two batches, split at ``run_date``, and return the fact table.

    Reporting tools join on and cache the surrogate keys, so these must stay stable across loads.
    Returns one row per ingestion date, listing, type and city.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    star_schema = StarSchema(spark, new_path(spark, "star"))
    star_schema.load(bronze.filter(col("ingestion_date") < run_date))
    star_schema.load(bronze.filter(col("ingestion_date") >= run_date))
    return star_schema.read()


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up brewery counts by city, state and country, with a grand total.

    Distinct counts are not additive, so drill-down reports need every level precomputed.
    ``place_level`` and ``all_types`` distinguish subtotal nulls from nulls in the data.
    """
    return counts.roll_up_by_place(SILVER_LISTINGS.read(spark, data_dir))


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's brewery type distribution with its country's.

    Shows which types characterize a state, regardless of its size. Returns one row per state and
    type; a ``concentration`` above 1 means the type is more common there than nationwide.
    """
    return counts.compute_type_distribution(SILVER_LISTINGS.read(spark, data_dir))


def top_cities_per_state(
    spark: SparkSession, data_dir: str, per_state: int = 3
) -> DataFrame:
    """Return the top cities in each state by listing count.

    Shows how concentrated a state's breweries are. Counts distinct ids, so duplicate rows do not
    inflate a city's rank.
    """
    return counts.rank_top_cities(SILVER_LISTINGS.read(spark, data_dir), per_state)


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries with a website, phone, address and coordinates, by country and type.

    Shows whether the data is complete enough for mailing, calling or mapping. Checks only that
    values are present, not that they are well formed.
    """
    return counts.contact_coverage(SILVER_LISTINGS.read(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write id sketches per ingestion date and country, and estimate distinct counts from them.

    Sketches are mergeable, so any date range can be queried without rescanning bronze. Returns one
    row per date and country, with daily and cumulative estimates.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return sketches.estimate_ids_by_date(
        gold.summarize_ids(bronze, new_path(spark, "id-summaries")).read()
    )

"""Queries that build, maintain and serve the silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hoplake.jobs.merge import merge_loads
from hoplake.jobs.silver import clean_layer, quarantine_rejects
from hoplake.operators.cleaning import measure_rule_impact
from hoplake.plans import repairs
from hoplake.plans.listings import LISTING_RULES, clean_listings
from hoplake.plans.quality import count_cleaning_outcomes
from hoplake.schemas import PLACE, TOWN
from hoplake.sources.layers import Layer, Overwrite, bronze_layer, silver_layer
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import BRONZE_LISTINGS, SILVER_LISTINGS

RUN_DATE = date(2024, 1, 15)


def _import_silver_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Import the cleaned listings table into a new silver layer."""
    layer = silver_layer(spark, new_path(spark, "silver"))
    layer.write(SILVER_LISTINGS.read(spark, data_dir))
    return layer


def silver_clean(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean the bronze rows ingested on or after ``run_date`` and return the stored silver rows.

    The output has standardized types and places, validated coordinates and a single address. Rows
    without an id or a name are dropped, duplicates are kept, and earlier dates are not read.
    """
    bronze = bronze_layer(spark, new_path(spark, "bronze"))
    silver = silver_layer(spark, new_path(spark, "silver"))
    bronze.write(BRONZE_LISTINGS.read(spark, data_dir), rebalance=False)
    clean_layer(spark, bronze.path, silver.path, run_date)
    return silver.read()


def silver_replace_places(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 31)
) -> DataFrame:
    """Write a cleaned load with dynamic partition overwrite and count rows by place and date.

    Only the state partitions present in the load are rewritten. A listing that moved can therefore
    appear in both its old and new partitions; ``silver_upsert`` avoids this.
    """
    layer = _import_silver_layer(spark, data_dir)
    incoming = BRONZE_LISTINGS.read(spark, data_dir).filter(
        col("ingestion_date") >= run_date
    )
    layer.write(clean_listings(incoming), Overwrite.DYNAMIC)
    return (
        layer.read()
        .groupBy(*PLACE, "ingestion_date")
        .agg(count("*").alias("row_count"))
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze loads into the silver layer by id and report each listing's merge action.

    The layer keeps only the latest version of each listing, and late-arriving older rows never
    overwrite it. Returns one row per id, marked as inserted, updated or kept.
    """
    layer = _import_silver_layer(spark, data_dir)
    actions = merge_loads(BRONZE_LISTINGS.read(spark, data_dir), layer.path)
    merged = layer.read().select(
        "id", "name", "brewery_type", *TOWN, "ingestion_timestamp"
    )
    return merged.join(actions, "id", "left").fillna("kept", "merge_action")


def silver_country_scan(
    spark: SparkSession, data_dir: str, country: str = "OSTMARROW"
) -> DataFrame:
    """Read one country's listings from the silver layer using partition pruning.

    The layer is partitioned by country and state so that other countries' files can be skipped.
    State names that look numeric are read back as their original strings.
    """
    return (
        _import_silver_layer(spark, data_dir).read().filter(col("country") == country)
    )


def silver_run_counters(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each load date's rows by cleaning outcome: too old, missing id, missing name or kept.

    This explains the row count difference between the bronze and silver layers. Returns one row per
    load date, whose four outcome counts sum to ``rows_in``.
    """
    return count_cleaning_outcomes(BRONZE_LISTINGS.read(spark, data_dir), run_date)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that cleaning drops and return them with the rejection reason.

    This lets them be fixed at the source instead of being silently lost. The rows are unchanged;
    the reason states whether the id or the name was null or empty.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return quarantine_rejects(bronze, new_path(spark, "rejects")).read()


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each cleaning rule changes in each column.

    A spike in a rule's count indicates a change in the source data. Returns one row per cleaned
    column, counted over the rows that cleaning keeps.
    """
    return measure_rule_impact(BRONZE_LISTINGS.read(spark, data_dir), LISTING_RULES)


def fill_unknown_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a state for every listing whose state is unknown.

    These listings are otherwise missing from state-level reports. The proposal is the row's
    province, falling back to its city's most frequent state; ``filled_from`` records the source.
    """
    return repairs.propose_states(SILVER_LISTINGS.read(spark, data_dir))


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a city to its most frequent spelling.

    Differences in case, accents and punctuation otherwise split a city's counts. Returns one row
    per spelling and state; typos are treated as separate cities.
    """
    return repairs.map_city_spellings(SILVER_LISTINGS.read(spark, data_dir))


def type_spellings(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    """Map every unrecognized brewery type to the closest documented type.

    Each misspelling otherwise forms its own group in aggregations. Returns one row per
    unrecognized type; the proposal is null if no documented type is within ``max_edits``.
    """
    return repairs.map_type_spellings(SILVER_LISTINGS.read(spark, data_dir), max_edits)


def coordinate_repairs(
    spark: SparkSession, data_dir: str, max_km: float = 50.0, min_points: int = 5
) -> DataFrame:
    """Propose repairs for coordinates that are malformed, have the wrong sign or are swapped.

    Most invalid coordinates are real locations entered incorrectly. A candidate is proposed only
    if it is within ``max_km`` of the centre of the listing's town.
    """
    return repairs.propose_coordinates(
        SILVER_LISTINGS.read(spark, data_dir), max_km, min_points
    )


def silver_repaired(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = 1,
    max_km: float = 50.0,
    min_points: int = 5,
) -> DataFrame:
    """Apply the proposed types, city spellings, states and coordinates to the silver rows.

    This stops downstream counts and maps from dropping or misgrouping the affected listings. All
    rows are kept, and ``repaired_fields`` lists the columns changed in each.
    """
    return repairs.apply_repairs(
        SILVER_LISTINGS.read(spark, data_dir), max_edits, max_km, min_points
    )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address into house number, street name, street type and unit.

    Abbreviations are expanded so that components can be compared even when the full lines differ.
    Returns one row per silver row; missing components are null.
    """
    return repairs.address_components(SILVER_LISTINGS.read(spark, data_dir))

"""Data quality and profiling queries for the lake's layers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoplake.jobs.quality import (
    backfill_metrics,
    gate_loads,
    record_metrics,
    record_suite,
)
from hoplake.operators.check_suite import TableChecks
from hoplake.operators.profiling import profile_columns, find_frequent_values
from hoplake.operators.sampling import stratified_sample
from hoplake.operators.validation import Checks, validate
from hoplake.plans import quality
from hoplake.plans.listings import VALUE_CHECKS
from hoplake.schemas import PLACE, SOURCE_FIELDS
from hoplake.sources.layers import quality_layer
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import ALL_TABLES, BRONZE_LISTINGS, SILVER_LISTINGS

HIGH_CARDINALITY_COLUMNS = ("id", "name", "postal_code", "phone", "website_url")

_LISTING_ID_REFERENCE = ("silver_listings", "id")
LAKE_SUITE = {
    "listing_pages": TableChecks(
        ("run_id", "page"),
        ("http_status", "body"),
        {"run_id": ("fetch_runs", "run_id")},
    ),
    "bronze_listings": TableChecks(
        ("id", "ingestion_timestamp"), ("id", "name"), {"id": _LISTING_ID_REFERENCE}
    ),
    "match_reviews": TableChecks(
        ("left_id", "right_id"),
        links={"left_id": _LISTING_ID_REFERENCE, "right_id": _LISTING_ID_REFERENCE},
    ),
    "fetch_runs": TableChecks(not_null=("max_records",)),
}


def quality_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 31)
) -> DataFrame:
    """Write the silver layer's duplicate and null metrics and return them.

    The metrics are used to compare runs and never fail a run. Always returns six rows: the number
    of duplicated ids and the null counts for five columns.
    """
    path = new_path(spark, "quality")
    record_metrics(SILVER_LISTINGS.read(spark, data_dir), path, run_date)
    return quality_layer(spark, path).read()


def validate_composite_key(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    unique_keys: Sequence[str] = ("l_orderkey", "l_linenumber"),
    not_null: Sequence[str] = ("l_partkey", "l_quantity", "l_returnflag", "l_shipdate"),
) -> DataFrame:
    """Run uniqueness and not-null checks on any table in ``data_dir``.

    The checks are schema-agnostic, so they also apply to tables other than listings. Returns one
    row per check; an empty column list skips that check.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return validate(df, Checks(unique_keys, not_null))


def quality_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with an unknown type, a malformed field or out-of-range coordinates.

    Neither cleaning nor the null checks catch these. Returns one row per rule, using the standard
    metrics schema.
    """
    return validate(SILVER_LISTINGS.read(spark, data_dir), VALUE_CHECKS)


def lake_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table-level and referential integrity checks on the input tables and write the results.

    A single report covers the whole lake. It also lists skipped checks, so an accidentally omitted
    check is not mistaken for a passing one.
    """
    tables = {table.name: table.read(spark, data_dir) for table in ALL_TABLES}
    return record_suite(tables, LAKE_SUITE, new_path(spark, "check-suite")).read()


def quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metrics for every ingestion date, before and after cleaning, and return them.

    Comparing them shows which issues cleaning removes and when an issue first appeared. Returns six
    rows per layer and date; rerunning a date overwrites only that date's metrics.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return backfill_metrics(bronze, new_path(spark, "quality")).read()


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ingestion dates that pass the checks, quarantine the rest and return the results.

    This keeps bad loads from reaching consumers. A date passes if incomplete rows, duplicate ids
    and null types each make up at most 10% of its rows. Each date is published or quarantined in
    full.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return gate_loads(
        bronze, new_path(spark, "published"), new_path(spark, "quarantine")
    )


def quality_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the quality checks by country and state.

    Totals can mask a single bad or skewed partition. Returns one row per location, with its share
    of the layer and counts of ids duplicated within it or shared with other locations.
    """
    return quality.count_issues_by_place(SILVER_LISTINGS.read(spark, data_dir))


def quality_regressions(
    spark: SparkSession, data_dir: str, baseline_dates: int = 3, max_rise_pct: int = 5
) -> DataFrame:
    """Flag ingestion dates on which a field's missing-value rate spikes above its baseline.

    Static checks do not catch a field that the source stops sending. Returns one row per date and
    field, compared with the pooled rate over the previous ``baseline_dates`` dates.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return quality.detect_missing_value_spikes(bronze, baseline_dates, max_rise_pct)


def load_volume_alarms(
    spark: SparkSession,
    data_dir: str,
    baseline_dates: int = 3,
    max_change_pct: int = 50,
) -> DataFrame:
    """Flag ingestion dates on which a country's row count is unusually low or high.

    Row-level checks do not catch a truncated fetch. Returns one row per date and country, compared
    with the mean over the previous ``baseline_dates`` dates.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return quality.detect_volume_anomalies(bronze, baseline_dates, max_change_pct)


def duplicate_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting records.

    The duplicates metric reports only a count. A ``version_count`` of 1 means the rows match, so
    deduplication can keep any of them.
    """
    return quality.find_duplicate_ids(SILVER_LISTINGS.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the silver layer against the latest bronze load by id.

    Shows which listings are stale, removed from the source or not yet in silver. Returns one row
    per id present on either side.
    """
    silver = SILVER_LISTINGS.read(spark, data_dir)
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    return quality.reconcile(silver, bronze)


def postal_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the postal code formats used in each country.

    The validity flag supports only one country's format, so it rejects most valid codes from other
    countries. Returns one row per country and format, with 9 for a digit and A for a letter.
    """
    return quality.profile_postal_code_formats(SILVER_LISTINGS.read(spark, data_dir))


def postal_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes that appear in more than one state.

    A code belongs to one state, so these rows have either the wrong code or the wrong state.
    Returns one row per code and state, excluding the code's most common state.
    """
    return quality.postal_code_conflicts(SILVER_LISTINGS.read(spark, data_dir))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by country and coordinate status to show why coordinates are unusable.

    Missing, unparseable, zero, swapped and out-of-range coordinates each need a different fix.
    Returns one row per country and status.
    """
    return quality.count_coordinate_statuses(SILVER_LISTINGS.read(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column in the bronze layer.

    Useful for exploring a new source before writing rules for it. Returns one row per column, with
    its missing-value counts, exact distinct count, maximum length and most frequent value.
    """
    return profile_columns(BRONZE_LISTINGS.read(spark, data_dir), SOURCE_FIELDS)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Detect placeholder values and hot keys in bronze columns that should be nearly unique.

    These values cause false matches and skewed joins. Every value found in at least ``min_share``
    of the rows is returned, with its approximate row count.
    """
    return find_frequent_values(
        BRONZE_LISTINGS.read(spark, data_dir), HIGH_CARDINALITY_COLUMNS, min_share
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_state: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a weighted sample of ids, stratified by state, for manual review.

    Every state has the same target sample size, and ``sample_weight`` scales results back to the
    population. The sample is deterministic for a given seed.
    """
    return stratified_sample(
        SILVER_LISTINGS.read(spark, data_dir), PLACE, "id", per_state, seed
    )

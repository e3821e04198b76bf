"""Data quality reports for the bronze and silver layers."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from hoplake.functions.columns import to_wide_integer, named, percent, total
from hoplake.functions.geo import is_valid_coordinate, is_zero_coordinate
from hoplake.functions.text import character_shape, fingerprint, is_filled, is_present
from hoplake.operators.groups import find_duplicate_keys
from hoplake.operators.joins import join_lookup, join_null_safe
from hoplake.operators.profiling import find_dependency_violations
from hoplake.operators.validation import aggregate_key_metrics
from hoplake.plans.listings import (
    LISTING_CHECKS,
    LISTING_RULES,
    clean_listings,
    is_known,
    build_load_calendar,
)
from hoplake.schemas import PLACE, SOURCE_FIELDS, TOWN


def count_cleaning_outcomes(bronze: DataFrame, run_date: date) -> DataFrame:
    """Count the rows that a cleaning run skips, drops and keeps for each load date."""
    is_in_scope = col("ingestion_date") >= run_date
    has_id = is_present("id")
    has_name = is_present("name")
    return bronze.groupBy("ingestion_date").agg(
        F.count("*").alias("rows_in"),
        count_if(~is_in_scope).alias("too_old"),
        count_if(is_in_scope & ~has_id).alias("no_id"),
        count_if(is_in_scope & has_id & ~has_name).alias("no_name"),
        count_if(is_in_scope & has_id & has_name).alias("kept"),
    )


def compute_metrics_history(bronze: DataFrame) -> DataFrame:
    """Compute the standard quality metrics for each load date, before and after cleaning.

    Cleaning does not change ids, so both layers share a single scan and a single shuffle by id.
    """
    counters_by_layer = {
        "bronze": LISTING_CHECKS.counters(),
        "silver": LISTING_CHECKS.counters(
            LISTING_RULES.is_kept(), LISTING_RULES.standard_value
        ),
    }
    layer_structs = [
        struct(lit(layer).alias("datalake_layer"), *named(counters))
        for layer, counters in counters_by_layer.items()
    ]
    per_id = (
        bronze.groupBy(
            col("ingestion_date").alias("created_at"), *LISTING_CHECKS.unique_keys
        )
        .agg(array(*layer_structs).alias("layers"))
        .select("created_at", inline("layers"))
    )
    return aggregate_key_metrics(
        per_id, LISTING_CHECKS, ["datalake_layer", "created_at"]
    )


def evaluate_load_quality(bronze: DataFrame, max_pct: int) -> DataFrame:
    """Count issues per load date and check that no count exceeds ``max_pct`` percent of the rows."""
    per_id = bronze.groupBy("ingestion_date", "id").agg(
        F.count("*").alias("rows"),
        count_if(~LISTING_RULES.is_kept()).alias("invalid"),
        count_if(isnull("brewery_type")).alias("untyped"),
    )
    issue_counts = {
        "invalid_rows": F.sum("invalid"),
        "duplicate_ids": count_if(is_present("id") & (col("rows") > 1)),
        "null_types": F.sum("untyped"),
    }
    threshold_checks = [
        count * 100 <= F.sum("rows") * max_pct for count in issue_counts.values()
    ]
    return per_id.groupBy("ingestion_date").agg(
        F.sum("rows").alias("row_count"),
        *named(issue_counts),
        reduce(and_, threshold_checks).alias("published"),
    )


def detect_missing_value_spikes(
    bronze: DataFrame, baseline_dates: int, max_rise_pct: int
) -> DataFrame:
    """Compare each field's missing-value rate per load date with its rate over the preceding dates."""
    per_date = bronze.groupBy("ingestion_date").agg(
        F.count("*").alias("rows"),
        *[count_if(~is_filled(name)).alias(name) for name in SOURCE_FIELDS],
    )
    per_field = per_date.unpivot(
        ["ingestion_date", "rows"], SOURCE_FIELDS, "column_name", "missing"
    )
    date_window = Window.partitionBy("column_name").orderBy("ingestion_date")
    baseline_window = date_window.rowsBetween(-baseline_dates, -1)
    with_baseline = per_field.withColumns(
        {
            f"{name}_before": F.sum(name).over(baseline_window)
            for name in ("missing", "rows")
        }
    )
    # Use integer arithmetic: floating-point error can misclassify an increase exactly at the threshold.
    missing = to_wide_integer("missing")
    missing_before = to_wide_integer("missing_before")
    rows = to_wide_integer("rows")
    rows_before = to_wide_integer("rows_before")
    scaled_increase = missing * rows_before - missing_before * rows
    is_spike = 100 * scaled_increase > max_rise_pct * rows * rows_before
    return with_baseline.select(
        "ingestion_date",
        "column_name",
        percent("missing", "rows").alias("pct_missing"),
        percent("missing_before", "rows_before").alias("baseline_pct"),
        is_spike.eqNullSafe(True).alias("alarm"),
    )


def detect_volume_anomalies(
    bronze: DataFrame, baseline_dates: int, max_change_pct: int
) -> DataFrame:
    """Compare each country's row count per load date with its mean over the preceding load dates.

    A country missing from a load is reported with zero rows. The first date has no baseline.
    """
    calendar = broadcast(
        build_load_calendar(bronze).select("ingestion_date", "load_no")
    )
    country = LISTING_RULES.standard_value("country").alias("country")
    counts = (
        bronze.groupBy("ingestion_date", country)
        .count()
        .join(calendar, "ingestion_date")
    )
    # Each count contributes to its own load and to the baselines of the following loads.
    load_offset, count = col("age"), col("count")
    exploded = counts.withColumn("age", explode(sequence(lit(0), lit(baseline_dates))))
    totals = exploded.groupBy(
        (col("load_no") + load_offset).alias("load_no"), "country"
    ).agg(
        total(when(load_offset == 0, count)).alias("row_count"),
        total(when(load_offset > 0, count)).alias("rows_before"),
    )
    dates_before = least("load_no", lit(baseline_dates))
    rows_before = col("rows_before")
    scaled_change = col("row_count") * dates_before - rows_before
    return (
        totals.filter("load_no > 0")
        .join(calendar, "load_no")
        .select(
            "ingestion_date",
            "country",
            "row_count",
            (rows_before / dates_before).alias("baseline_rows"),
            percent(scaled_change, rows_before).alias("change_pct"),
            (100 * F.abs(scaled_change) > max_change_pct * rows_before).alias("alarm"),
        )
    )


def find_duplicate_ids(silver: DataFrame) -> DataFrame:
    """Find ids with multiple rows and report whether the rows are identical or conflicting.

    Duplicates are detected from the id column alone, so only the affected rows are compared.
    """
    row_hash = fingerprint(*SOURCE_FIELDS).alias("digest")
    hashed_rows = silver.select("id", *PLACE, "ingestion_timestamp", row_hash)
    duplicates = join_lookup(
        hashed_rows, find_duplicate_keys(silver, ["id"]), ["id"], "left_semi"
    )
    versions = duplicates.groupBy("id", *PLACE, "digest").agg(
        F.count("*").alias("rows"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    return versions.groupBy("id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("version_count"),
        count_distinct(struct(*PLACE)).alias("place_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def count_issues_by_place(silver: DataFrame) -> DataFrame:
    """Count rows, duplicate and shared ids, null types and empty names per country and state."""
    per_id = silver.groupBy("id", *PLACE).agg(
        F.count("*").alias("rows"),
        count_if(isnull("brewery_type")).alias("untyped"),
        count_if(col("name") == "").alias("unnamed"),
    )
    # Each id is already aggregated to one row per place, which bounds the window partition size.
    with_place_count = per_id.withColumn(
        "places", F.count("*").over(Window.partitionBy("id"))
    )
    per_place = with_place_count.groupBy(*PLACE).agg(
        F.sum("rows").alias("total_count"),
        count_if(col("rows") > 1).alias("duplicate_ids"),
        count_if(col("places") > 1).alias("shared_ids"),
        F.sum("untyped").alias("null_types"),
        F.sum("unnamed").alias("empty_names"),
    )
    pct_of_layer = percent("total_count", silver.agg(F.count("*")).scalar()).alias(
        "pct_of_layer"
    )
    return per_place.select(
        *PLACE,
        "total_count",
        pct_of_layer,
        "duplicate_ids",
        "shared_ids",
        "null_types",
        "empty_names",
    )


def profile_postal_code_formats(silver: DataFrame) -> DataFrame:
    """Count the rows per country and postal code format, and how many are flagged valid."""
    format_counts = silver.groupBy(
        "country", character_shape("postal_code").alias("shape")
    ).agg(
        F.count("*").alias("row_count"),
        count_if("fl_valid_postal_code").alias("flagged_valid"),
        F.min("postal_code").alias("example_code"),
    )
    # Use a join instead of a window: malformed codes make the number of formats per country unbounded.
    country_totals = silver.groupBy("country").agg(F.count("*").alias("in_country"))
    pct_of_country = percent("row_count", "in_country").alias("pct_of_country")
    return join_null_safe(format_counts, country_totals, ["country"]).select(
        "country", "shape", "row_count", "flagged_valid", pct_of_country, "example_code"
    )


def postal_code_conflicts(silver: DataFrame) -> DataFrame:
    """Find the states in which a postal code appears other than its most frequent state.

    Unknown countries and states are excluded, as are placeholder codes such as ``00000``.
    """
    has_postal_code = col("postal_code").rlike(r"[\p{L}\p{Nd}&&[^0]]")
    valid_rows = silver.filter(
        is_known("country") & is_known("state") & has_postal_code
    )
    conflicts = find_dependency_violations(
        valid_rows, ["country", "postal_code"], "state"
    )
    return conflicts.withColumnRenamed("usual_value", "usual_state")


def count_coordinate_statuses(silver: DataFrame) -> DataFrame:
    """Count the rows per country by coordinate status: ``ok`` or the reason validation failed."""
    latitude = col("valid_latitude")
    longitude = col("valid_longitude")
    status = (
        when(~(is_filled("latitude") & is_filled("longitude")), "missing")
        .when(latitude.isNull() | longitude.isNull(), "unparsed")
        .when(is_zero_coordinate(latitude, longitude), "zero")
        .when(is_valid_coordinate(latitude, longitude), "ok")
        .when(is_valid_coordinate(longitude, latitude), "swapped")
        .otherwise("out_of_range")
    )
    counts = silver.groupBy("country", status.alias("status")).agg(
        F.count("*").alias("row_count")
    )
    country_total = F.sum("row_count").over(Window.partitionBy("country"))
    return counts.withColumn("pct_of_country", percent("row_count", country_total))


def reconcile(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Check for each id whether the silver layer matches the latest bronze load date.

    Both sides are unioned and counted per version to avoid joining or collecting an id's rows.
    """
    version_columns = ["id", "name", "brewery_type", *TOWN]
    is_latest_load = (
        col("ingestion_date") == bronze.agg(F.max("ingestion_date")).scalar()
    )
    bronze_rows = clean_listings(bronze.filter(is_latest_load)).select(
        *version_columns, lit(True).alias("is_raw")
    )
    silver_rows = silver.select(*version_columns, lit(False).alias("is_raw"))
    versions = (
        bronze_rows.unionByName(silver_rows)
        .groupBy(version_columns)
        .agg(count_if("is_raw").alias("raw"), count_if(~col("is_raw")).alias("stored"))
    )
    status = (
        when(F.sum("stored") == 0, "only_bronze")
        .when(F.sum("raw") == 0, "only_silver")
        .when(F.min(least("raw", "stored")) > 0, "agrees")
        .otherwise("differs")
    )
    return versions.groupBy("id").agg(
        F.sum("raw").alias("bronze_rows"),
        F.sum("stored").alias("silver_rows"),
        status.alias("status"),
    )

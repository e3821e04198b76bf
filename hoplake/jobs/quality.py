"""Jobs that write data quality metrics, and a quality gate that quarantines failing loads."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit

from hoplake.operators.check_suite import TableChecks, run_suite
from hoplake.operators.validation import Checks, validate
from hoplake.plans.listings import LISTING_CHECKS
from hoplake.plans.quality import evaluate_load_quality, compute_metrics_history
from hoplake.sources.layers import Layer, Overwrite, bronze_layer, quality_layer
from hoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_FAULT_PCT = 10


def record_metrics(
    df: DataFrame,
    quality_path: str,
    run_date: date,
    overwrite: Overwrite = Overwrite.STATIC,
    checked_layer: str = "silver",
    checks: Checks = LISTING_CHECKS,
) -> list[Row]:
    """Run the checks, then write and return their metrics. Violations never fail the job."""
    audit_columns = {"datalake_layer": lit(checked_layer), "created_at": lit(run_date)}
    metrics = materialize(validate(df, checks).withColumns(audit_columns))
    quality_layer(df.sparkSession, quality_path).write(
        metrics, overwrite, rebalance=False
    )
    results = metrics.drop(*audit_columns).collect()
    for result in results:
        log.info("%s in %s: %d of %d rows (%.2f%%)", *result)
    return results


def record_suite(
    tables: Mapping[str, DataFrame], suite: Mapping[str, TableChecks], path: str
) -> Layer:
    """Run a check suite and write its report, including skipped checks."""
    report = run_suite(tables, suite)
    layer = Layer(report.sparkSession, path, report.schema)
    layer.write(report)
    return layer


def backfill_metrics(bronze: DataFrame, quality_path: str) -> Layer:
    """Write metrics for each ingestion date in ``bronze``, preserving other partitions."""
    layer = quality_layer(bronze.sparkSession, quality_path)
    layer.write(compute_metrics_history(bronze), Overwrite.DYNAMIC, rebalance=False)
    return layer


def gate_loads(
    bronze: DataFrame,
    published_path: str,
    quarantine_path: str,
    max_fault_pct: int = MAX_FAULT_PCT,
) -> DataFrame:
    """Publish ingestion dates with an error rate within ``max_fault_pct``; quarantine the rest.

    Each partition directory is moved into place as a unit, so a date is never partially published.
    If a date's result changes on a rerun, it is removed from its previous location. Returns the
    gate result and the final published row count for each date.
    """
    spark = bronze.sparkSession
    published = bronze_layer(spark, published_path)
    quarantine = bronze_layer(spark, quarantine_path)
    gate_results = materialize(evaluate_load_quality(bronze, max_fault_pct))
    has_passed = published.partition_filter(gate_results.filter("published"))
    published.write(bronze.filter(has_passed), Overwrite.DYNAMIC, rebalance=False)
    quarantined_count = quarantine.write(
        bronze.filter(~has_passed), Overwrite.DYNAMIC, rebalance=False
    )
    published.clear_partitions(gate_results.filter("NOT published"))
    quarantine.clear_partitions(gate_results.filter("published"))
    if quarantined_count:
        log.warning("Held back %d rows in %s", quarantined_count, quarantine_path)
    published_counts = (
        published.read()
        .groupBy("ingestion_date")
        .agg(count("*").alias("published_rows"))
    )
    return gate_results.join(published_counts, "ingestion_date", "left").fillna(
        0, "published_rows"
    )

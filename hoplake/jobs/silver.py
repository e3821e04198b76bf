"""Jobs that clean bronze data and write the silver layer."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from hoplake import schemas
from hoplake.operators.cleaning import CleaningRules, clean, get_rejected_rows
from hoplake.plans.listings import LISTING_RULES
from hoplake.sources.layers import Layer, Overwrite, bronze_layer, silver_layer

log = logging.getLogger(__name__)

_REJECTED_SCHEMA = schemas.schema(schemas.BRONZE, reason=StringType())


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the rows read from bronze and written to silver."""

    rows_read: int
    rows_kept: int


def clean_layer(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_date: date,
    overwrite: Overwrite = Overwrite.STATIC,
    rules: CleaningRules = LISTING_RULES,
) -> CleaningReport:
    """Clean the bronze rows ingested on or after ``run_date`` and write them to silver.

    Earlier bronze partitions are not scanned. The output is partitioned by country and state, and
    a dynamic overwrite preserves partitions that receive no new rows.
    """
    bronze = (
        bronze_layer(spark, bronze_path)
        .read()
        .filter(col("ingestion_date") >= run_date)
    )
    report = CleaningReport(
        rows_read=bronze.count(),
        rows_kept=silver_layer(spark, silver_path).write(
            clean(bronze, rules), overwrite
        ),
    )
    log.info(
        "Kept %d of %d raw rows in %s", report.rows_kept, report.rows_read, silver_path
    )
    return report


def quarantine_rejects(
    bronze: DataFrame, path: str, overwrite: Overwrite = Overwrite.STATIC
) -> Layer:
    """Write the rows rejected by cleaning, with their reasons, partitioned by ingestion date."""
    quarantine = Layer(bronze.sparkSession, path, _REJECTED_SCHEMA, ("ingestion_date",))
    rejected_count = quarantine.write(
        get_rejected_rows(bronze, LISTING_RULES), overwrite
    )
    log.info("Put %d rejected rows in %s", rejected_count, path)
    return quarantine

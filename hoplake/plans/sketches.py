"""Estimate distinct listings over any date range from HyperLogLog sketches instead of raw rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from hoplake.functions.text import is_present
from hoplake.plans.listings import LISTING_RULES

# 2**14 registers: at most about 8 KB per sketch, with a standard error of 0.8 percent.
_LOG2_REGISTERS = 14


def build_id_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog sketch of ``ids`` per load date and country."""
    return (
        bronze.filter(is_present("id"))
        .groupBy(
            "ingestion_date", LISTING_RULES.standard_value("country").alias("country")
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _LOG2_REGISTERS).alias("ids"),
        )
    )


def estimate_ids_by_date(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct id counts per country and load date."""
    cumulative_sketch = hll_union_agg("ids").over(
        Window.partitionBy("country").orderBy("ingestion_date")
    )
    return sketches.select(
        "ingestion_date",
        "country",
        "row_count",
        hll_sketch_estimate("ids").alias("ids_on_date"),
        hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
    )


def estimate_ids_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct ``ids`` per country from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(col("ingestion_date").between(start_date, end_date))
        .groupBy("country")
        .agg(hll_sketch_estimate(hll_union_agg("ids")).alias("ids"))
    )

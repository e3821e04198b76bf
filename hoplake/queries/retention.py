"""Queries that populate a lake, apply retention or erasure, and reconcile the row counts."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hoplake.jobs.gold import count_listings
from hoplake.jobs.lake import LakePaths
from hoplake.jobs.retention import erase_listings, expire_loads
from hoplake.operators.joins import join_null_safe
from hoplake.schemas import PLACE
from hoplake.sources.layers import bronze_layer, gold_layer, silver_layer
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import BRONZE_LISTINGS, SILVER_LISTINGS

RUN_DATE = date(2024, 1, 31)


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    retention_days: int = 14,
) -> DataFrame:
    """Expire old bronze partitions and count the retained, archived and deleted rows per date.

    Every load repeats most listings, so old loads use a lot of storage for little value. Only the
    latest rows of listings absent from all later loads are archived.
    """
    layer = bronze_layer(spark, new_path(spark, "bronze"))
    archive = bronze_layer(spark, new_path(spark, "archive"))
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    layer.write(bronze, rebalance=False)
    expire_loads(spark, layer.path, archive.path, run_date, retention_days)

    dfs_by_metric = {
        "rows_before": bronze,
        "kept_rows": layer.read(),
        "archived_rows": archive.read(),
    }
    counts = [
        _count_rows(df, ["ingestion_date"], name) for name, df in dfs_by_metric.items()
    ]
    counts_by_date = reduce(
        lambda left, right: left.join(right, "ingestion_date", "left"), counts
    ).fillna(0)
    return counts_by_date.withColumn(
        "deleted_rows", expr("rows_before - kept_rows - archived_rows")
    )


def lake_erase_listings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    brewery_type: str = "closed",
) -> DataFrame:
    """Erase listings that had ``brewery_type`` on ``run_date`` and count each layer before and after.

    Erasure must remove a listing from every partition it ever appeared in without affecting other
    data. Returns one row per ingestion date for bronze, and per country and state for silver and
    gold.
    """
    paths = LakePaths.under(new_path(spark, "lake"))
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    silver = silver_layer(spark, paths.silver)
    bronze_layer(spark, paths.bronze).write(bronze, rebalance=False)
    silver.write(SILVER_LISTINGS.read(spark, data_dir))
    count_listings(silver.read(), paths.gold, run_date)

    should_erase = (col("ingestion_date") == run_date) & (
        col("brewery_type") == brewery_type
    )
    report = erase_listings(bronze.filter(should_erase), paths, run_date)

    counts_before = _union_layer_counts(
        "rows_before",
        bronze=report.bronze_before,
        silver=report.silver_before,
        gold=_sum_by_place(report.gold_before),
    )
    counts_after = _union_layer_counts(
        "rows_after",
        bronze=_count_rows(
            bronze_layer(spark, paths.bronze).read(), ["ingestion_date"], "rows"
        ),
        silver=_sum_by_place(report.silver_after),
        gold=_sum_by_place(gold_layer(spark, paths.gold).read()),
    )
    join_keys = ["layer", "ingestion_date", *PLACE]
    joined = join_null_safe(counts_before, counts_after, join_keys, "left").fillna(
        0, "rows_after"
    )
    return joined.select(*join_keys, "rows_before", "rows_after")


def _count_rows(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(name))


def _sum_by_place(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PLACE).agg(F.sum("breweries_qty").alias("rows"))


def _union_layer_counts(name: str, **layer_counts: DataFrame) -> DataFrame:
    """Union the per-layer counts, adding a ``layer`` column and renaming ``rows`` to ``name``."""
    labelled_dfs = [
        df.withColumn("layer", lit(layer)) for layer, df in layer_counts.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    return combined.withColumnRenamed("rows", name)

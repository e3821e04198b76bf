"""Jobs that enforce data retention and process listing erasure requests."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, some

from hoplake.functions.text import normalize_text, is_present
from hoplake.jobs.lake import LakePaths
from hoplake.operators.joins import join_lookup
from hoplake.plans.counts import count_by_group
from hoplake.sources.folders import Folder
from hoplake.sources.layers import Layer, bronze_layer, gold_layer, silver_layer
from hoplake.sources.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)


class ErasureIncomplete(RuntimeError):
    """Raised when a working copy left by an interrupted job still contains erased rows."""


@dataclass(frozen=True)
class ErasureReport:
    """Counts materialized during an erasure. Reading them does not rescan any layer.

    ``bronze_before`` and ``silver_before`` hold each partition's row count in ``rows``, and
    ``gold_before`` holds the previous gold counts for the run date. ``silver_after`` holds the
    counts by brewery type and city, computed by rereading silver after the erasure.
    """

    bronze_before: DataFrame
    silver_before: DataFrame
    gold_before: DataFrame
    silver_after: DataFrame


def expire_loads(
    spark: SparkSession,
    bronze_path: str,
    archive_path: str,
    run_date: date,
    retention_days: int,
) -> int:
    """Clear only the bronze partitions dated more than ``retention_days`` before ``run_date``.

    Expired rows that are the latest for their ID are archived first to preserve each listing's
    last state. Safe to rerun after a failure, because already archived rows are skipped and
    partitions are cleared oldest first. Returns the number of rows archived.
    """
    layer = bronze_layer(spark, bronze_path)
    archive = bronze_layer(spark, archive_path)
    layer.prepare()
    archive.prepare()
    bronze = layer.read()
    has_expired = col("ingestion_date") < run_date - timedelta(days=retention_days)
    max_exprs = [
        F.max(name).alias(name) for name in ("ingestion_timestamp", "ingestion_date")
    ]
    last_seen = (
        bronze.filter(is_present("id"))
        .groupBy("id")
        .agg(*max_exprs)
        .filter(has_expired)
    )
    expired = bronze.filter(has_expired)
    latest_rows = join_lookup(
        expired, last_seen, last_seen.columns, "left_semi"
    ).select(bronze.columns)

    archived_count = archive.append(
        latest_rows.exceptAll(archive.in_partitions(archive.read(), expired))
    )
    layer.clear_partitions(expired)
    log.info("Archived %d rows of %s in %s", archived_count, bronze_path, archive_path)
    return archived_count


def erase_listings(
    ids: DataFrame,
    paths: LakePaths,
    run_date: date,
    extra_bronze_paths: Sequence[str] = (),
) -> ErasureReport:
    """Erase the listings in the ``id`` column of ``ids`` from bronze, silver and gold.

    Matching ignores case and surrounding spaces. Only bronze and silver partitions with a match
    are rewritten, and the gold counts for ``run_date`` only if they disagree with silver. Safe to
    rerun after a failure. This job does not delete working copies owned by earlier jobs, so it
    raises ``ErasureIncomplete`` if one contains a match.

    ``extra_bronze_paths`` lists other raw layers to erase from, such as an archive or a quarantine.
    """
    spark = ids.sparkSession
    if missing_paths := [
        path for path in extra_bronze_paths if not Folder(spark, path).exists()
    ]:
        raise FileNotFoundError(
            f"Nothing was erased, as these layers do not exist: {missing_paths}"
        )
    erasure_keys = materialize(
        ids.select(normalize_text("id").alias("match")).filter("match != ''").distinct()
    )
    silver = silver_layer(spark, paths.silver)
    layers = [
        *(bronze_layer(spark, path) for path in (paths.bronze, *extra_bronze_paths)),
        silver,
    ]
    bronze_before, *_, silver_before = [
        _erase_from(layer, erasure_keys) for layer in layers
    ]
    gold_before, silver_after = _recompute_gold_counts(
        silver, gold_layer(spark, paths.gold), run_date
    )

    copies = [copy for layer in layers for copy in layer.working_copies()]
    stale_paths = [
        copy.folder.path
        for copy in copies
        if _flag_erased_rows(copy.rows, erasure_keys).filter("goes").head()
    ]
    if stale_paths:
        raise ErasureIncomplete(
            f"Delete these leftover copies to complete the erasure: {stale_paths}"
        )
    return ErasureReport(bronze_before, silver_before, gold_before, silver_after)


def _flag_erased_rows(df: DataFrame, erasure_keys: DataFrame) -> DataFrame:
    with_join_key = df.withColumn("match", normalize_text("id"))
    flagged = join_lookup(
        with_join_key, erasure_keys.withColumn("goes", lit(True)), ["match"], "left"
    )
    return flagged.fillna(False, "goes")


def _erase_from(layer: Layer, erasure_keys: DataFrame) -> DataFrame:
    """Rewrite partitions to remove matching rows, and return every partition's prior row count."""
    layer.prepare()
    flagged = _flag_erased_rows(layer.read(), erasure_keys)
    partition_flags = some("goes").alias("touched"), every("goes").alias("emptied")
    partitions, metrics = materialize_and_measure(
        flagged.groupBy(*layer.partition_by).agg(
            count("*").alias("rows"), *partition_flags
        ),
        touched=count_if("touched"),
        emptied=count_if("emptied"),
    )
    if metrics.touched:
        retained_rows = layer.in_partitions(
            flagged, partitions.filter("touched")
        ).filter("NOT goes")
        with layer.staged(layer.declared_columns(retained_rows)) as staged:
            if metrics.emptied:
                staged.note_emptied(partitions.filter("emptied"))
            staged.publish(layer.rebalanced(staged.rows))
    log.info("Erased listings from %d partitions of %s", metrics.touched, layer.path)
    return partitions.select(*layer.partition_by, "rows")


def _recompute_gold_counts(
    silver: Layer, gold: Layer, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Reconcile the gold counts for ``run_date`` with silver, and return the old and new counts."""
    gold.prepare()
    old_counts = materialize(gold.read().filter(col("ingestion_date") == run_date))
    new_counts = count_by_group(silver.read()).withColumn(
        "ingestion_date", lit(run_date)
    )
    new_counts = materialize(gold.declared_columns(new_counts))
    if _rows_differ(new_counts, old_counts):
        gold.replace_partitions(new_counts, old_counts)
    return old_counts, new_counts


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    """Return whether any row appears in only one of the two DataFrames."""
    combined = left.withColumn("side", lit(0)).unionByName(
        right.withColumn("side", lit(1))
    )
    is_unmatched = (F.min("side") == F.max("side")).alias("is_lone")
    return (
        not combined.groupBy(*left.columns)
        .agg(is_unmatched)
        .filter("is_lone")
        .isEmpty()
    )

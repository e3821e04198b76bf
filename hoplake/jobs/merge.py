"""Job that upserts new rows into the silver layer by key."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, unix_micros, when

from hoplake import schemas
from hoplake.operators.groups import first_per_group
from hoplake.plans.listings import clean_listings
from hoplake.schemas import PLACE, TOWN
from hoplake.sources.layers import silver_layer
from hoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Descending sort order for deduplicating by ID: keep the latest row, or the existing one on a tie.
_PRECEDENCE_COLUMNS = (
    "ingestion_timestamp",
    "is_stored",
    "name",
    "brewery_type",
    *TOWN,
)


def merge_loads(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Clean the bronze rows and upsert them into silver, keeping the latest record per ID.

    Changes are detected from IDs and timestamps alone. In unaffected partitions, no other columns
    are read and no files are rewritten. Safe to rerun after a failure. Returns the ``id`` and
    ``merge_action`` of each inserted or updated listing.
    """
    layer = silver_layer(bronze.sparkSession, silver_path)
    layer.prepare()
    existing = layer.read()
    incoming = clean_listings(bronze)
    changes = materialize(_detect_changes(existing, incoming))
    actions = changes.filter("merge_action IS NOT NULL").select("id", "merge_action")

    affected_rows = layer.in_partitions(existing, changes)
    with layer.staged(
        _get_latest_records(affected_rows, incoming.join(actions, "id", "left_semi"))
    ) as staged:
        staged.note_emptied(
            changes.select(*PLACE).subtract(staged.rows.select(*PLACE).distinct())
        )
        rows_written = staged.publish(layer.rebalanced(staged.rows))
    log.info("Rewrote %d rows of %s", rows_written, silver_path)
    return actions.distinct()


def _detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the partitions that may gain or lose a row for each ``id``.

    ``merge_action`` is null unless an incoming row takes precedence.
    """
    # Rank by timestamp. Existing rows get odd ranks, so they take precedence on ties.
    rank = 2 * unix_micros("ingestion_timestamp") + col("is_stored").cast("int")
    partition_stats = (
        _union_with_source_flag(existing, incoming)
        .groupBy("id", *PLACE)
        .agg(count_if("is_stored").alias("stored_here"), F.max(rank).alias("rank"))
    )
    id_window = Window.partitionBy("id")
    with_id_stats = partition_stats.withColumns(
        {
            "stored_rows": F.sum("stored_here").over(id_window),
            "top_rank": F.max("rank").over(id_window),
        }
    )
    action = when(col("stored_rows") > 0, "updated").otherwise("inserted")
    return (
        with_id_stats.withColumn("merge_action", when(col("top_rank") % 2 == 0, action))
        .filter("merge_action IS NOT NULL OR stored_rows > 1")
        .filter("stored_here > 0 OR rank = top_rank")
        .select("id", *PLACE, "merge_action")
    )


def _union_with_source_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )


def _get_latest_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    # Break ties on the remaining columns so that the result is deterministic across retries.
    tiebreakers = [
        name
        for name in schemas.SILVER.names
        if name not in ("id", *_PRECEDENCE_COLUMNS)
    ]
    sort_order = [desc(name) for name in (*_PRECEDENCE_COLUMNS, *tiebreakers)]
    return first_per_group(
        _union_with_source_flag(existing, incoming), ["id"], sort_order
    )

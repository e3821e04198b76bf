"""Jobs that write aggregates to the gold layer."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, lit

from hoplake.plans.counts import (
    GROUP_KEYS,
    count_by_group,
    summarize_counts,
    rank_largest_groups,
)
from hoplake.plans.listings import clean_listings
from hoplake.plans.sketches import build_id_sketches
from hoplake.sources.layers import Layer, Overwrite, gold_layer
from hoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

TOP_GROUP_COUNT = 5


@dataclass(frozen=True)
class CountReport:
    """The number of groups written, the largest groups, and summary metrics."""

    groups: int
    largest: list[Row]
    total_breweries: int
    brewery_types: int
    with_website: int


def count_listings(
    silver: DataFrame,
    gold_path: str,
    run_date: date,
    overwrite: Overwrite = Overwrite.STATIC,
) -> CountReport:
    """Write listing counts by brewery type and city to the ``run_date`` partition.

    Each file is sorted by count, descending. Silver is scanned only once because all report
    metrics are derived from the materialized counts.
    """
    counts = materialize(count_by_group(silver))
    dated_counts = counts.withColumn(
        "ingestion_date", lit(run_date)
    ).sortWithinPartitions("ingestion_date", desc("breweries_qty"))
    report = CountReport(
        groups=gold_layer(silver.sparkSession, gold_path).write(
            dated_counts, overwrite, rebalance=False
        ),
        largest=rank_largest_groups(counts, TOP_GROUP_COUNT).collect(),
        **summarize_counts(counts).first().asDict(),
    )
    log.info("Counted into %s: %s", gold_path, report)
    return report


def backfill_counts(bronze: DataFrame, gold_path: str) -> Layer:
    """Overwrite the gold partition for each ingestion date in ``bronze``.

    Dates that produce no counts are cleared. Other partitions are left unchanged.
    """
    layer = gold_layer(bronze.sparkSession, gold_path)
    counts = materialize(
        count_by_group(clean_listings(bronze), ["ingestion_date", *GROUP_KEYS])
    )
    group_count = layer.replace_partitions(counts, bronze)
    log.info("Backfilled %d groups into %s", group_count, gold_path)
    return layer


def summarize_ids(bronze: DataFrame, path: str) -> Layer:
    """Write ID sketches for each ingestion date in ``bronze``, preserving other partitions."""
    sketches = build_id_sketches(bronze)
    layer = Layer(bronze.sparkSession, path, sketches.schema, ("ingestion_date",))
    layer.write(sketches, Overwrite.DYNAMIC)
    return layer

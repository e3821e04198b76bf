"""SCD Type 2 listing history: full rebuilds, incremental updates and point-in-time queries.

A late-arriving row can split a version that spans many loads, so incremental updates rely on an
observations layer stored with the table. It holds the tracked values of each ID in each load.
"""

import logging
from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    TimestampType,
)

from hoplake import schemas
from hoplake.functions.columns import utc_date
from hoplake.plans.history import TRACKED_FIELDS, extract_snapshots, build_scd2_versions
from hoplake.sources.folders import Folder
from hoplake.sources.keyed_table import KeyedTable
from hoplake.sources.layers import Layer
from hoplake.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

_TRACKED_SCHEMA = schemas.schema(**dict.fromkeys(TRACKED_FIELDS, StringType()))
_OBSERVATIONS_SCHEMA = schemas.schema(
    id=StringType(),
    ingestion_timestamp=TimestampType(),
    tracked=_TRACKED_SCHEMA,
    seen_on=DateType(),
)
_VERSIONS_SCHEMA = schemas.schema(
    schemas.schema(id=StringType(), version_no=IntegerType()),
    _TRACKED_SCHEMA,
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    is_current=BooleanType(),
    closed_on=DateType(),
)


def store_versions(bronze: DataFrame, path: str) -> Layer:
    """Write SCD2 versions from ``bronze`` to a plain layer that cannot be updated incrementally."""
    layer = Layer(bronze.sparkSession, path, _VERSIONS_SCHEMA, ("closed_on",))
    rows_written = layer.write(
        _with_closing_date(build_scd2_versions(extract_snapshots(bronze)))
    )
    log.info("Stored %d listing versions in %s", rows_written, path)
    return layer


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, keyed by ``id`` and partitioned by version end date."""
    return KeyedTable(spark, path, _VERSIONS_SCHEMA, ("id",), ("closed_on",))


def rebuild_history(bronze: DataFrame, path: str) -> KeyedTable:
    """Rebuild the history table from all loads in ``bronze``."""
    table = history_table(bronze.sparkSession, path)
    observations = _sightings_layer(table)
    observations.write(_dated_observations(bronze))
    table.replace(_with_closing_date(build_scd2_versions(observations.read())))
    return table


def extend_history(bronze: DataFrame, path: str) -> KeyedTable:
    """Update the history incrementally, handling late, partial and replayed batches.

    Only IDs with new observations are recomputed, starting at the earliest new observation, and
    only IDs whose versions changed are upserted. Safe to rerun after a failure.
    """
    table = history_table(bronze.sparkSession, path)
    if table.version < 0:
        return rebuild_history(bronze, path)
    observations = _sightings_layer(table)
    incoming = materialize(_dated_observations(bronze))
    new_rows, (earliest_micros,) = materialize_and_measure(
        incoming.join(
            observations.in_partitions(observations.read(), incoming),
            _OBSERVATIONS_SCHEMA.names,
            "left_anti",
        ),
        earliest=unix_micros(F.min("ingestion_timestamp")),
    )
    if earliest_micros is None:
        return table

    since = timestamp_micros(lit(earliest_micros))
    replay_rows = (
        _filter_observed_since(observations, since)
        .join(new_rows, "id", "left_semi")
        .unionByName(new_rows)
    )
    existing = materialize(table.read().join(new_rows, "id", "left_semi"))
    recomputed = materialize(_recompute_versions(existing, replay_rows, since))
    changed_versions = recomputed.subtract(existing)
    upserts, upsert_count = materialize_and_count(
        recomputed.join(changed_versions, "id", "left_semi")
    )
    if upsert_count:
        table.upsert(upserts)
    observations.append(new_rows)
    log.info("Rewrote %d listing versions in %s", upsert_count, path)
    return table


def follow_raw_layer(bronze: Layer, path: str) -> KeyedTable:
    """Update the history, scanning only the bronze partitions whose file listing has changed."""
    root = Folder(bronze.spark, bronze.path)
    checkpoint_dir = Folder(bronze.spark, f"{path}/applied")
    dates_by_marker = {}
    for name in root.names():
        column, _, date_str = name.partition("=")
        if column in bronze.partition_by:
            fingerprint = sha256("/".join(root.child(name).names()).encode())
            dates_by_marker[f"{date_str}-{fingerprint.hexdigest()}"] = (
                date.fromisoformat(date_str)
            )
    pending_markers = dates_by_marker.keys() - set(checkpoint_dir.names())
    is_pending = col("ingestion_date").isin(
        [dates_by_marker[marker] for marker in pending_markers]
    )
    table = extend_history(bronze.read().filter(is_pending), path)
    for marker in pending_markers:
        checkpoint_dir.mark(marker)
    return table


def as_of(history: Layer | KeyedTable, timestamp: datetime) -> DataFrame:
    """Return each listing's version as of ``timestamp``, pruning partitions closed earlier."""
    as_of_ts = lit(timestamp)
    ends_later = (col("closed_on") >= utc_date(as_of_ts)) & (col("valid_to") > as_of_ts)
    return history.read().filter(
        (col("valid_from") <= as_of_ts) & (isnull("closed_on") | ends_later)
    )


def _sightings_layer(table: KeyedTable) -> Layer:
    return Layer(
        table.spark, f"{table.path}/sightings", _OBSERVATIONS_SCHEMA, ("seen_on",)
    )


def _dated_observations(bronze: DataFrame) -> DataFrame:
    return extract_snapshots(bronze).withColumn(
        "seen_on", utc_date("ingestion_timestamp")
    )


def _filter_observed_since(observations: Layer, since: Column) -> DataFrame:
    pruned = observations.read().filter(col("seen_on") >= utc_date(since))
    return pruned.filter(col("ingestion_timestamp") >= since)


def _recompute_versions(
    existing: DataFrame, observations: DataFrame, since: Column
) -> DataFrame:
    """Keep the ``existing`` history before ``since`` and rebuild the rest from ``observations``."""
    is_closed = (col("valid_to") < since).eqNullSafe(True)
    open_versions = existing.filter((col("valid_from") < since) & ~is_closed)
    deduplicated = observations.groupBy("id", "ingestion_timestamp").agg(
        F.max("tracked").alias("tracked")
    )
    return existing.filter(is_closed).unionByName(
        _with_closing_date(build_scd2_versions(deduplicated, open_versions))
    )


def _with_closing_date(df: DataFrame) -> DataFrame:
    return df.withColumn("closed_on", utc_date("valid_to"))

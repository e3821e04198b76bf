"""Queries that track listing changes across loads."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoplake.jobs.history import as_of, extend_history, rebuild_history, store_versions
from hoplake.plans import history
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import BRONZE_LISTINGS


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids added, removed or changed on each ingestion date.

    The source provides only full snapshots; this derives a change feed for downstream consumers.
    Returns one row per date and affected id, with the names of the changed fields.
    """
    return history.build_change_feed(BRONZE_LISTINGS.read(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each listing's versions with their validity periods (SCD Type 2).

    Silver holds only the current state. A new version starts when the name, type, city, phone or
    website changes; being absent from a load does not close a version.
    """
    layer = store_versions(
        BRONZE_LISTINGS.read(spark, data_dir), new_path(spark, "history")
    )
    return layer.read().drop("closed_on")


def history_incremental(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 15)
) -> DataFrame:
    """Merge the loads on or after ``run_date`` into the history table and return all versions.

    This lets a daily run read only new loads and write only changed listings. The result matches
    ``listing_history``, even with late-arriving rows for an already processed load.
    """
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    path = new_path(spark, "history")
    is_new_load = col("ingestion_date") >= run_date
    rebuild_history(bronze.filter(~is_new_load), path)
    return extend_history(bronze.filter(is_new_load), path).read().drop("closed_on")


def listings_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 1, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the listings.

    Useful for reproducing past reports. The result has one row per id seen by ``moment``, with the
    version valid at that time.
    """
    layer = store_versions(
        BRONZE_LISTINGS.read(spark, data_dir), new_path(spark, "history")
    )
    return as_of(layer, moment).drop("closed_on")


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing transitions from one brewery type to another.

    Shows planned breweries opening and active ones closing. Returns one row per pair of types;
    loads with a missing type are skipped rather than counted as transitions.
    """
    return history.type_transitions(BRONZE_LISTINGS.read(spark, data_dir))


def listing_moves(spark: SparkSession, data_dir: str, min_km: float = 1.0) -> DataFrame:
    """Detect changes in a listing's coordinates between loads and report the distance moved.

    The previous and new cities help distinguish relocations from coordinate errors. Returns one row
    per change of more than ``min_km``.
    """
    return history.detect_relocations(BRONZE_LISTINGS.read(spark, data_dir), min_km)


def listing_presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive ingestion dates on which each id was present.

    A short gap indicates that pagination skipped the id; an id that never returns was delisted.
    Returns one row per id and contiguous range.
    """
    return history.compute_presence_spans(BRONZE_LISTINGS.read(spark, data_dir))


def gold_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each state's listing count between ingestion dates.

    Shows the trend in the daily counts. Returns one row per date and state with listings on that
    date or the previous one, so states that drop to zero are included.
    """
    return history.compute_state_growth(BRONZE_LISTINGS.read(spark, data_dir))


def load_drift(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("brewery_type", "country", "state"),
) -> DataFrame:
    """Measure distribution drift in ``columns`` between consecutive ingestion dates.

    A load's distribution can shift even when its volume and completeness look normal. Returns one
    row per date and column, with the value whose share changed most.
    """
    return history.compute_value_drift(BRONZE_LISTINGS.read(spark, data_dir), columns)


def best_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the most complete record for each listing across all loads.

    A field missing from one load does not overwrite its earlier value. Returns one row per id, with
    the latest non-blank value of each field.
    """
    return history.get_best_known_records(BRONZE_LISTINGS.read(spark, data_dir))

"""Streaming queries that process all available input and return the contents of the sink."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.sources.layers import silver_layer
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import BRONZE_LISTINGS, LISTING_PAGES
from hoplake.streaming import layers, listings, monitors
from hoplake.streaming.sinks import await_streams


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_path(spark, "stream")
    return f"{root}/output", f"{root}/checkpoint"


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed response to a bronze layer exactly once.

    Records become available before their fetch run finishes. Returns one row per record in every
    usable response; unusable responses are written to a dead-letter directory next to the layer.
    """
    path, checkpoint = _new_stream_paths(spark)
    responses = LISTING_PAGES.stream(spark, data_dir)
    await_streams(*layers.ingest(responses, path, f"{path}_unusable", checkpoint))
    return layers.streamed_bronze_layer(spark, path).read()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze rows as they arrive and append them to a silver layer.

    Applies the same rules as ``silver_clean`` without waiting for the daily batch. Late data is
    always accepted, and restarts neither lose nor duplicate rows.
    """
    path, checkpoint = _new_stream_paths(spark)
    await_streams(
        layers.clean(BRONZE_LISTINGS.stream(spark, data_dir), path, checkpoint)
    )
    return silver_layer(spark, path).read()


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distinct listing counts per ingestion date, type and state.

    Dashboards can track a load in progress. Each id is counted once per group, even when its
    duplicates arrive in different micro-batches.
    """
    path, checkpoint = _new_stream_paths(spark)
    await_streams(
        listings.keep_daily_counts(
            BRONZE_LISTINGS.stream(spark, data_dir), path, checkpoint
        )
    )
    return listings.daily_counts_layer(spark, path).read()


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table with the latest record for each listing.

    Applications can look up a listing without scanning every load. Returns one row per id, with
    when and how often it was seen; a late-arriving older row updates only those statistics.
    """
    path, checkpoint = _new_stream_paths(spark)
    await_streams(
        listings.keep_latest_listings(
            BRONZE_LISTINGS.stream(spark, data_dir), path, checkpoint
        )
    )
    return listings.latest_listings_table(spark, path).read()


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain duplicate and null metrics for each load.

    Bad loads can be detected while still in progress. Returns six rows per ingestion timestamp;
    duplicate ids are detected across micro-batches.
    """
    path, checkpoint = _new_stream_paths(spark)
    await_streams(
        monitors.keep_load_metrics(
            BRONZE_LISTINGS.stream(spark, data_dir), path, checkpoint
        )
    )
    return monitors.load_metrics_layer(spark, path).read().drop("day")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain failure, throttling and retry counts for each run in ten-minute windows.

    A fetch that is throttled or stuck on one page can be stopped early. Returns one row per run and
    window; late responses are counted in their event-time window.
    """
    path, checkpoint = _new_stream_paths(spark)
    await_streams(
        monitors.keep_fetch_health(
            LISTING_PAGES.stream(spark, data_dir), path, checkpoint
        )
    )
    return monitors.fetch_health_layer(spark, path).read().drop("day")

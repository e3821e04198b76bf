"""Streaming health metrics for loads and fetches.

Both streams count every row twice: under its own key, and under a null rollup key for the whole
load or window. Counts never decrease, so the maximum recorded by any batch is the current value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, TimestampType

from hoplake import schemas
from hoplake.functions.columns import named, utc_date
from hoplake.operators.validation import unpivot_metrics
from hoplake.plans.fetches import HTTP_THROTTLED, is_http_ok
from hoplake.plans.listings import LISTING_CHECKS
from hoplake.sources.layers import Layer
from hoplake.streaming.sinks import write_summary_stream
from hoplake.streaming.state import (
    is_new_key,
    is_newly_duplicated_key,
    with_batch_time,
    with_optional_watermark,
)

HEALTH_WINDOW = "10 minutes"

_LOAD_METRICS_SCHEMA = schemas.schema(
    schemas.schema(ingestion_timestamp=TimestampType()), schemas.METRICS, day=DateType()
)
_FETCH_HEALTH_SCHEMA = schemas.schema(
    run_id=LongType(),
    window_start=TimestampType(),
    **dict.fromkeys(
        ("responses", "failures", "throttled", "pages", "max_attempts"), LongType()
    ),
    day=DateType(),
)


def load_metrics_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of data quality metrics per load, partitioned by UTC date."""
    return Layer(spark, path, _LOAD_METRICS_SCHEMA, ("day",))


def fetch_health_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of metrics per run and window, partitioned by the window's UTC date."""
    return Layer(spark, path, _FETCH_HEALTH_SCHEMA, ("day",))


def keep_load_metrics(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the standard duplicate and null metrics for each load."""
    load_keys = ["day", "ingestion_timestamp"]
    counters = LISTING_CHECKS.counters()
    per_key_df = (
        with_optional_watermark(bronze, "ingestion_timestamp", max_lateness)
        .transform(with_batch_time)
        .withColumn("day", utc_date("ingestion_timestamp"))
        .withColumn("key", _explode_rollup_key(struct(*LISTING_CHECKS.unique_keys)))
        .groupBy(*load_keys, "key")
        .agg(*named(counters), is_newly_duplicated_key().alias("is_newly_repeated"))
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        duplicates = count_if(isnotnull("key") & col("is_newly_repeated")).alias(
            "duplicates"
        )
        return batch_df.groupBy(load_keys).agg(
            duplicates, *map(_max_with_alias, counters)
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        duplicates = F.sum("duplicates").alias("duplicates")
        return partials_df.groupBy(load_keys).agg(
            duplicates, *map(_max_with_alias, counters)
        )

    def unpivot_totals(totals_df: DataFrame) -> DataFrame:
        return unpivot_metrics(totals_df, LISTING_CHECKS, load_keys)

    layer = load_metrics_layer(bronze.sparkSession, path)
    return write_summary_stream(
        per_key_df,
        layer,
        aggregate_batch,
        merge_partials,
        checkpoint,
        interval,
        unpivot_totals,
    )


def keep_fetch_health(
    responses: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain response, failure, throttling and retry metrics per run and ``HEALTH_WINDOW``."""
    window_keys = ["day", "run_id", "window_start"]
    counters = {
        "responses": count("*"),
        "failures": count_if(~is_http_ok()),
        "throttled": count_if(col("http_status") == HTTP_THROTTLED),
    }
    per_page_df = (
        with_optional_watermark(responses, "fetched_at", max_lateness)
        .transform(with_batch_time)
        .withColumn("page", _explode_rollup_key(col("page")))
        .groupBy(window("fetched_at", HEALTH_WINDOW), "run_id", "page")
        .agg(*named(counters), is_new_key().alias("is_new"))
        .withColumns(
            {"window_start": col("window.start"), "day": utc_date("window.start")}
        )
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        is_page = isnotnull("page")
        return batch_df.groupBy(window_keys).agg(
            *map(_max_with_alias, counters),
            count_if(is_page & col("is_new")).alias("pages"),
            F.max(when(is_page, col("responses"))).alias("max_attempts"),
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        page_count = F.sum("pages").alias("pages")
        return partials_df.groupBy(window_keys).agg(
            page_count, *map(_max_with_alias, [*counters, "max_attempts"])
        )

    layer = fetch_health_layer(responses.sparkSession, path)
    return write_summary_stream(
        per_page_df, layer, aggregate_batch, merge_partials, checkpoint, interval
    )


def _explode_rollup_key(key: Column) -> Column:
    return explode(array(key, lit(None)))


def _max_with_alias(name: str) -> Column:
    return F.max(name).alias(name)

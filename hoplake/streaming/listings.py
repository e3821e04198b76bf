"""Listing tables maintained incrementally from the bronze stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from hoplake import schemas
from hoplake.functions.columns import utc_midnight
from hoplake.plans.history import TRACKED_FIELDS
from hoplake.plans.listings import clean_listings
from hoplake.sources.keyed_table import KeyedTable
from hoplake.sources.layers import Layer
from hoplake.streaming.sinks import write_summary_stream, upsert_into
from hoplake.streaming.state import is_new_key, with_batch_time, with_optional_watermark

_DAILY_GROUP_COLUMNS = ("ingestion_date", "brewery_type", *schemas.PLACE)
_DAILY_COUNTS_SCHEMA = StructType(
    [schemas.GOLD[name] for name in (*_DAILY_GROUP_COLUMNS, "breweries_qty")]
)
_LATEST_LISTINGS_SCHEMA = schemas.schema(
    **dict.fromkeys(("id", *TRACKED_FIELDS), StringType()),
    first_seen=TimestampType(),
    last_seen=TimestampType(),
    times_seen=LongType(),
)


def daily_counts_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer of distinct listing counts per type and location, by ingestion date."""
    return Layer(spark, path, _DAILY_COUNTS_SCHEMA, ("ingestion_date",))


def latest_listings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest record for each listing id."""
    return KeyedTable(spark, path, _LATEST_LISTINGS_SCHEMA, ("id",))


def keep_daily_counts(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Count distinct ids per ingestion date, type and location across micro-batches.

    Streaming state identifies the ids new to each group, and each batch records only their count.
    """
    listings_df = clean_listings(bronze).withColumn(
        "midnight", utc_midnight("ingestion_date")
    )
    per_id_df = (
        with_optional_watermark(listings_df, "midnight", max_lateness)
        .transform(with_batch_time)
        .groupBy("midnight", *_DAILY_GROUP_COLUMNS, "id")
        .agg(is_new_key().alias("is_new"))
    )
    count_col = "breweries_qty"

    def count_new_ids(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.filter("is_new")
            .groupBy(*_DAILY_GROUP_COLUMNS)
            .agg(count("*").alias(count_col))
        )

    def sum_counts(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*_DAILY_GROUP_COLUMNS).agg(
            F.sum(count_col).alias(count_col)
        )

    layer = daily_counts_layer(bronze.sparkSession, path)
    return write_summary_stream(
        per_id_df, layer, count_new_ids, sum_counts, checkpoint, interval
    )


def keep_latest_listings(
    bronze: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each id's latest tracked values, first and last seen times, and occurrence count.

    Streaming state holds one entry per id, so it grows with the table rather than the input.
    """
    per_id_df = (
        clean_listings(bronze)
        .withColumnRenamed("ingestion_timestamp", "last_seen")
        .groupBy("id")
        .agg(
            F.max(struct("last_seen", *TRACKED_FIELDS)).alias("latest"),
            F.min("last_seen").alias("first_seen"),
            count("*").alias("times_seen"),
        )
    )
    latest_df = per_id_df.select("id", "latest.*", "first_seen", "times_seen")
    table = latest_listings_table(bronze.sparkSession, path)
    return upsert_into(latest_df, table, checkpoint, interval)

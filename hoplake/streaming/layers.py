"""Streaming queries that append to the bronze and silver layers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from hoplake import schemas
from hoplake.operators.conform import add_ingestion_columns
from hoplake.plans.fetches import parse_response_records, get_unusable_responses
from hoplake.plans.listings import clean_listings
from hoplake.sources.layers import Layer, bronze_layer, silver_layer
from hoplake.streaming.sinks import append_to

_LINEAGE_SCHEMA = schemas.schema(fetch_id=LongType(), record_no=IntegerType())


def streamed_bronze_layer(spark: SparkSession, path: str) -> Layer:
    """Return a bronze layer with lineage columns for the source response and record position."""
    return replace(
        bronze_layer(spark, path),
        schema=schemas.schema(_LINEAGE_SCHEMA, schemas.BRONZE),
    )


def unusable_layer(spark: SparkSession, path: str) -> Layer:
    """Return the quarantine layer for unusable responses, partitioned by rejection reason."""
    return Layer(
        spark, path, schemas.schema(schemas.RESPONSES, reason=StringType()), ("reason",)
    )


def ingest(
    responses: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start ``ingest_records`` and ``set_unusable_aside``; each response goes to one of them."""
    return (
        ingest_records(responses, bronze_path, f"{checkpoint}/records", interval),
        set_unusable_aside(
            responses, quarantine_path, f"{checkpoint}/unusable", interval
        ),
    )


def ingest_records(
    responses: DataFrame, bronze_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append records from usable responses to bronze, with the request time as ingestion time."""
    records_df = add_ingestion_columns(
        parse_response_records(responses, schemas.LISTING), col("fetched_at")
    )
    layer = streamed_bronze_layer(responses.sparkSession, bronze_path)
    return append_to(records_df, layer, checkpoint, interval)


def set_unusable_aside(
    responses: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Quarantine failed and malformed responses so that none are silently dropped."""
    layer = unusable_layer(responses.sparkSession, path)
    return append_to(get_unusable_responses(responses), layer, checkpoint, interval)


def clean(
    bronze: DataFrame, silver_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Apply the batch job's cleaning rules and append to silver, partitioned by country and state."""
    layer = silver_layer(bronze.sparkSession, silver_path)
    return append_to(
        layer.rebalanced(clean_listings(bronze)), layer, checkpoint, interval
    )

"""Explicit schemas for the input tables and the four layers.

Reads from the lake never use schema inference, which fails on an empty layer and parses
partition values such as ``state=01`` as numbers.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Listing fields returned by the source API, in table column order.
SOURCE_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

PLACE = ("country", "state")
TOWN = (*PLACE, "city")

LISTING = schema(**dict.fromkeys(SOURCE_FIELDS, StringType()))

FETCH_RUNS = schema(
    run_id=LongType(), started_at=TimestampType(), max_records=LongType()
)

RESPONSES = schema(
    fetch_id=LongType(),
    run_id=LongType(),
    page=IntegerType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

MATCH_REVIEWS = schema(
    review_id=LongType(),
    left_id=StringType(),
    right_id=StringType(),
    is_same=BooleanType(),
)

BRONZE = schema(LISTING, ingestion_timestamp=TimestampType(), ingestion_date=DateType())

SILVER = schema(
    BRONZE,
    fl_valid_postal_code=BooleanType(),
    valid_longitude=DoubleType(),
    valid_latitude=DoubleType(),
    valid_address=StringType(),
)

GOLD = schema(
    brewery_type=StringType(),
    country=StringType(),
    state=StringType(),
    city=StringType(),
    breweries_qty=LongType(),
    ingestion_date=DateType(),
)

METRICS = schema(
    metric=StringType(),
    column_or_keys=StringType(),
    invalid_count=LongType(),
    total_count=LongType(),
    pct_invalid=DoubleType(),
)

QUALITY = schema(METRICS, datalake_layer=StringType(), created_at=DateType())

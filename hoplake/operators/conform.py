"""Schema enforcement for loosely structured tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from hoplake.functions.columns import utc_date


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by exact name: drop extra ones, add missing ones as null.

    Mismatched types are cast, and nested values are serialized to JSON for string fields.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    # Names such as "Phone" and "phone" are ambiguous to Spark, so alias columns by position.
    aliases = {name: f"column_{position}" for position, name in enumerate(df.columns)}

    def conform_column(field: StructField) -> Column:
        if field.name not in source_types:
            return lit(None).cast(field.dataType)
        value = col(aliases[field.name])
        is_nested = isinstance(
            source_types[field.name], ArrayType | MapType | StructType
        )
        if is_nested and field.dataType == StringType():
            return to_json(value)
        return value.cast(field.dataType)

    columns = [conform_column(field).alias(field.name) for field in schema]
    return df.toDF(*aliases.values()).select(columns)


def add_ingestion_columns(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Add ingestion metadata: ``ingestion_timestamp`` and its UTC date, ``ingestion_date``."""
    return df.withColumns(
        {"ingestion_timestamp": loaded_at, "ingestion_date": utc_date(loaded_at)}
    )

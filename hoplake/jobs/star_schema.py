"""Star schema for reporting: a fact table of counts with listing, type and place dimensions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull
from pyspark.sql.types import DateType, LongType, StringType

from hoplake import schemas
from hoplake.operators.groups import rank_in_group
from hoplake.operators.joins import join_lookup
from hoplake.plans.listings import clean_listings
from hoplake.sources.layers import Layer
from hoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maps each dimension's surrogate key to its natural key columns.
DIMENSIONS = {
    "listing_key": ("id",),
    "type_key": ("brewery_type",),
    "place_key": schemas.TOWN,
}

_DIMENSION_COLUMNS = [
    name for natural_key in DIMENSIONS.values() for name in natural_key
]
_FACT_SCHEMA = schemas.schema(
    ingestion_date=DateType(),
    **dict.fromkeys(DIMENSIONS, LongType()),
    breweries_qty=LongType(),
)


@dataclass(frozen=True)
class StarSchema:
    """One fact table and three dimension tables under ``path``.

    Dimensions are append-only, so their surrogate keys are stable.
    """

    spark: SparkSession
    path: str

    @property
    def facts(self) -> Layer:
        return Layer(
            self.spark, f"{self.path}/facts", _FACT_SCHEMA, ("ingestion_date",)
        )

    def dimension(self, key: str) -> Layer:
        schema = schemas.schema(
            **{key: LongType()}, **dict.fromkeys(DIMENSIONS[key], StringType())
        )
        return Layer(self.spark, f"{self.path}/{key.removesuffix('_key')}s", schema)

    def load(self, bronze: DataFrame) -> None:
        """Append new dimension members, then overwrite the facts for the dates in ``bronze``.

        This order preserves referential integrity and makes an interrupted load safe to rerun.
        """
        grouped = clean_listings(bronze).groupBy("ingestion_date", *_DIMENSION_COLUMNS)
        fact_rows = counts = materialize(grouped.agg(count("*").alias("breweries_qty")))
        for key, natural_key in DIMENSIONS.items():
            join_key = struct(*natural_key).alias("member")
            key_lookup = self._extended(key, counts).select(key, join_key)
            fact_rows = join_lookup(
                fact_rows.select("*", join_key), key_lookup, ["member"]
            ).drop("member")
        rows_written = self.facts.replace_partitions(
            materialize(fact_rows.drop(*_DIMENSION_COLUMNS)), bronze
        )
        log.info("Stored %d facts in %s", rows_written, self.path)

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        df = self.facts.read()
        for key in DIMENSIONS:
            df = join_lookup(df, self.dimension(key).read(), [key])
        return df.select(
            "ingestion_date", *DIMENSIONS, *_DIMENSION_COLUMNS, "breweries_qty"
        )

    def _extended(self, key: str, df: DataFrame) -> DataFrame:
        layer = self.dimension(key)
        natural_key = DIMENSIONS[key]
        layer.prepare()
        (max_key,) = layer.read().agg(zeroifnull(F.max(key))).first()
        new_members = materialize(
            df.select(*natural_key).distinct().subtract(layer.read().drop(key))
        )
        if not new_members.isEmpty():
            layer.append(
                rank_in_group(new_members, [], natural_key, key).withColumn(
                    key, col(key) + max_key
                )
            )
        return layer.read()

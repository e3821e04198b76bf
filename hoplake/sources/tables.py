"""The input tables, each stored as ``NAME.parquet`` (a file or a folder) in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoplake import schemas

# Cap the micro-batch size so that a restart reprocesses only a small part of a backlog.
FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class Table:
    """An input table: its name within a directory and the schema it is read with."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        # The file stream source rejects a single file's path but accepts a glob that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")

    def append(self, rows: DataFrame, data_dir: str) -> None:
        """Append ``rows``, conformed to the schema. The table must be a folder or not exist yet."""
        rows.to(self.schema).write.parquet(self.path(data_dir), mode="append")


FETCH_RUNS = Table("fetch_runs", schemas.FETCH_RUNS)
LISTING_PAGES = Table("listing_pages", schemas.RESPONSES)
BRONZE_LISTINGS = Table("bronze_listings", schemas.BRONZE)
SILVER_LISTINGS = Table("silver_listings", schemas.SILVER)
MATCH_REVIEWS = Table("match_reviews", schemas.MATCH_REVIEWS)

ALL_TABLES = (
    FETCH_RUNS,
    LISTING_PAGES,
    BRONZE_LISTINGS,
    SILVER_LISTINGS,
    MATCH_REVIEWS,
)

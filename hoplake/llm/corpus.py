"""Corpus table I/O and the row keys shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from hoplake.session import settings
from hoplake.sources.scratch import new_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1

_SMALL_FILE_BYTES = 64 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so it uses all cores instead of one task."""
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) == 1:
        file = df.select(
            df.metadataColumn("_metadata")["file_size"].alias("size")
        ).first()
        if file and file.size <= _SMALL_FILE_BYTES:
            return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def row_key(default_id: int) -> Column:
    """Build an (``id``, ``text_hash``) key that distinguishes rows with duplicate or null ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(default_id))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash"))


def fold_index(n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    Unlike a checkpoint, the result supports column pruning. Upstream shuffle files are cleaned up
    immediately, since nothing will be recomputed from them.
    """
    spark = df.sparkSession
    path = new_path(spark, label)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

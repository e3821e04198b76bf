"""Deterministic stratified sampling and round-robin sharding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from hoplake.operators.groups import top_per_group
from hoplake.operators.joins import join_null_safe

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, per_stratum: int, seed: int
) -> DataFrame:
    """Sample up to ``per_stratum`` distinct keys uniformly from each stratum.

    The keys with the lowest seeded hashes are selected, so the sample is independent of row order
    and partitioning. ``sample_weight`` is how many keys of the stratum each sampled key represents.
    """
    population = df.select(*strata, key).distinct()
    stratum_sizes = population.groupBy(*strata).agg(count("*").alias("stratum_size"))
    seeded_hash = xxhash64(lit(seed), *strata, key)
    sample = top_per_group(
        population, strata, [seeded_hash, key], per_stratum, "pick"
    ).drop("pick")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return join_null_safe(sample, stratum_sizes, strata).withColumn(
        "sample_weight", weight
    )


def assign_round_robin_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign ``shard_no`` round-robin, so that even duplicate rows are spread across shards.

    No shuffle is needed: each partition assigns its own rows, starting from a shard offset by its
    partition id. The assignment depends on row order, so the same task should write the result.
    """
    row_no = monotonically_increasing_id() % _IDS_PER_TASK
    return df.withColumn(
        "shard_no", ((spark_partition_id() + row_no) % num_shards).cast("int")
    )

"""Equi-join helpers: null-safe joins, size-aware broadcast joins and salted joins for hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    explode,
    floor,
    getbit,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from hoplake.functions.columns import total
from hoplake.operators.hot_keys import HotKeys, find_hot_keys
from hoplake.sources.scratch import materialize_and_measure

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

# A bitmap of this size takes 32 MB, split into rows the size of Spark's bitmap aggregate output.
BITMAP_BITS = 2**28
_BITS_PER_ROW = 32_768

_ROW_OVERHEAD_BYTES = 48
_ROWS_PER_CHUNK = 4_096


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that this side of a join is not broadcast.

    Spark estimates an exploded table at its size before the explode, so it could otherwise
    broadcast far more data than its threshold allows.
    """
    return rows.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi or anti) join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Broadcast a small ``lookup`` to avoid shuffling ``rows``; use a salted join for a large one.

    The lookup is materialized and its size in bytes is measured in the same pass. For a narrow
    lookup with fixed-width columns, pass an upper bound as ``lookup_rows`` to skip that step.
    """
    if lookup_rows is None:
        row_bytes = (
            octet_length(struct(*lookup.columns).cast("string")) + _ROW_OVERHEAD_BYTES
        )
        lookup, metrics = materialize_and_measure(lookup, size=total(row_bytes))
        can_broadcast = metrics.size <= MAX_BROADCAST_BYTES
    else:
        can_broadcast = lookup_rows <= MAX_BROADCAST_ROWS
    if can_broadcast:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, never_broadcast(lookup), keys, how)


def anti_join_ids(
    rows: DataFrame, excluded_ids: DataFrame, key: str, id_span: int
) -> DataFrame:
    """Anti-join on a unique integer ``key``, avoiding a full shuffle of the wide ``rows``.

    ``excluded_ids`` is broadcast as a fixed-size bitmap, regardless of its row count. The bitmap is
    exact if ``id_span`` (maximum id minus minimum id) is below ``BITMAP_BITS``. Otherwise ids can
    collide, so only the rows whose bit is set are read again and verified with a shuffle join.
    """
    slot = pmod(key, lit(BITMAP_BITS))
    bucket = floor(slot / _BITS_PER_ROW).alias("_bitmap_row")
    bit = slot % _BITS_PER_ROW
    bitmap = excluded_ids.groupBy(bucket).agg(bitmap_construct_agg(bit).alias("_bits"))
    byte = substr("_bits", (bit / 8).cast("int") + 1, lit(1))
    is_set = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    with_bitmap = rows.select("*", bucket).join(
        broadcast(bitmap), "_bitmap_row", "left"
    )
    unmatched = with_bitmap.filter(~is_set).select(rows.columns)
    if id_span < BITMAP_BITS:
        return unmatched
    candidates = with_bitmap.filter(is_set).select(rows.columns)
    return unmatched.unionByName(
        candidates.join(never_broadcast(excluded_ids), key, "left_anti")
    )


def join_salted(
    skewed: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left (outer, semi or anti) join, salting the hot keys of ``skewed``.

    Rows with a hot key are salted by a hash of their content, so task retries are deterministic,
    and the matching rows in ``few`` are replicated for every salt value. Duplicate rows are
    collapsed into chunks of one row and a count, then expanded after the join. Without hot keys
    this is a plain join. If ``hot`` is omitted, detection takes an extra scan of the key columns
    of ``skewed``.
    """
    hot = find_hot_keys(skewed, keys) if hot is None else hot
    if not hot:
        return skewed.join(few, list(keys), how)
    # More than a few salts per shuffle partition would add replication without reducing skew.
    max_salts = 4 * int(skewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(4 * max(hot.tasks.values()), max_salts)
    regular_df = skewed.filter(~hot.match()).withColumns(
        {"_lane": lit(0), "_repeats": lit(1)}
    )
    salted = regular_df.unionByName(
        _split_into_salted_chunks(skewed.filter(hot.match()), num_salts)
    )
    last_salt = when(hot.match(), num_salts - 1).otherwise(0)
    replicated = few.withColumn("_lane", explode(sequence(lit(0), last_salt)))
    joined = salted.join(replicated, [*keys, "_lane"], how)
    expanded = joined.withColumn("_lane", explode(array_repeat("_lane", "_repeats")))
    return expanded.drop("_lane", "_repeats")


def _split_into_salted_chunks(rows: DataFrame, num_salts: int) -> DataFrame:
    """Collapse duplicates into bounded chunks with a count (``_repeats``) and salt (``_lane``)."""
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_repeats"))
    remaining = explode(sequence("_repeats", lit(1), lit(-_ROWS_PER_CHUNK)))
    # Spark cannot hash map columns, so cast the row to a string first.
    row_string = struct(*rows.columns).cast("string")
    return counts.withColumn("_repeats", remaining).withColumns(
        {
            "_lane": pmod(xxhash64(row_string, "_repeats"), num_salts).cast("int"),
            "_repeats": least("_repeats", lit(_ROWS_PER_CHUNK)).cast("int"),
        }
    )

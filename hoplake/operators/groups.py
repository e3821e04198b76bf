"""Skew-resistant group operations that never load a large group into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hoplake.functions.columns import ColumnOrName, named
from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_lookup, join_null_safe
from hoplake.sources.scratch import materialize

BLOCK_LENGTH = 1 << 16


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    aggregate_hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to all of its rows. ``df`` is read more than once.

    Regular groups use a window, which takes one shuffle. Rows with hot keys are not shuffled: they
    go through partial aggregation, using ``aggregate_hot`` if given, and the results (one row for
    each of a bounded number of keys) are joined back with a broadcast join.
    """
    hot_keys = find_hot_keys(df, keys)
    window = Window.partitionBy(*keys)
    regular_df = df.filter(~hot_keys.match()).withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if not hot_keys:
        return regular_df
    hot_df = df.filter(hot_keys.match())
    if aggregate_hot:
        hot_aggregates = aggregate_hot(hot_df)
    else:
        hot_aggregates = hot_df.groupBy(*keys).agg(*named(aggregates))
    return regular_df.unionByName(
        join_null_safe(hot_df, broadcast(hot_aggregates), keys)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").drop("count")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so a large
    group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Each task shuffles at most one row per group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Number the rows of each group from 1 in ``rank_col`` and add ``group_size``.

    A plain window would sort each group in a single task. Instead, a range-partitioned sort splits
    the group into one slice per partition, and the window only sums the slice lengths.
    """
    position_cols = {
        "_task": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    slices = sorted_df.groupBy(*keys, "_task").agg(
        F.min("_place").alias("start"), count("*").alias("length")
    )
    window = Window.partitionBy(*keys)
    slice_key = struct(*keys, "_task").alias("_slice")
    rows_before = F.sum("length").over(window.orderBy("_task")) - col("length")
    offsets = slices.select(
        slice_key,
        (rows_before - col("start")).alias("_offset"),
        F.sum("length").over(window).alias("group_size"),
    )
    return join_lookup(sorted_df.select("*", slice_key), offsets, ["_slice"]).select(
        *df.columns, (col("_place") + col("_offset") + 1).alias(rank_col), "group_size"
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    output_col: str,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``output_col``: ``value_col`` aggregated over the group's preceding rows, null if none.

    ``position_col`` must be an integer column that is unique within a group, and ``agg_func`` an
    aggregate that can be applied to its own results, such as ``sum`` or ``max``. Positions are
    split into blocks; one window runs over the block totals and another within each block. For
    32-bit positions, no window partition exceeds about 65,536 rows, regardless of group size.
    """

    def running_aggregate(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(order_col))
        return agg_func(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = [*keys, "_block"]
    with_blocks = df.withColumns(
        {"_block": floor(col(position_col) / block_length), output_col: col(value_col)}
    )
    block_totals = with_blocks.groupBy(block_keys).agg(
        agg_func(output_col).alias(output_col)
    )
    # Carry the aggregate of earlier blocks in as an extra row, whose null position sorts first.
    carry_rows = block_totals.withColumn(output_col, running_aggregate(keys, "_block"))
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, running_aggregate(block_keys, position_col))
        .filter(col(position_col).isNotNull())
        .drop("_block")
    )


def with_lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    bin_widths: Sequence[float],
) -> DataFrame:
    """Add ``group_size`` and an exact ``median_COLUMN`` for each of the non-null ``columns``.

    For even-sized groups, the median is the lower middle value. Spark's exact percentile holds all
    values of a group in one task, so it is only used for regular groups. For hot keys, a histogram
    finds the bin containing the median, each subsequent entry of ``bin_widths`` narrows that bin,
    and only the distinct values of the final bin are sorted.
    """

    def compute_histogram_medians(hot_df: DataFrame) -> DataFrame:
        values = hot_df.unpivot(list(keys), list(columns), "column", "value")
        medians = _narrow_to_median(values, [*keys, "column"], bin_widths)
        pivoted = (
            medians.groupBy(*keys, "group_size")
            .pivot("column", list(columns))
            .max("bin")
        )
        return pivoted.withColumnsRenamed({name: f"median_{name}" for name in columns})

    aggregates = {
        f"median_{name}": expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")
        for name in columns
    }
    return with_group_aggregates(
        df, keys, {"group_size": count("*"), **aggregates}, compute_histogram_medians
    )


def _narrow_to_median(
    values: DataFrame, keys: list[str], bin_widths: Sequence[float]
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the median of ``value`` in ``bin``."""
    window = Window.partitionBy(*keys)
    count_below = (
        col("below") + F.sum("count").over(window.orderBy("bin")) - col("count")
    )
    group_size = coalesce("group_size", F.sum("count").over(window))
    contains_median = (ceil(col("group_size") / 2) - col("below")).between(
        1, col("count")
    )

    values = values.withColumns({"below": lit(0), "group_size": lit(None).cast("long")})
    bin_exprs = [floor(col("value") / width) for width in bin_widths]
    for bin_expr in [*bin_exprs, col("value")]:
        binned = values.withColumn("bin", bin_expr)
        histogram = binned.groupBy(*keys, "below", "group_size", "bin").count()
        cumulative = histogram.withColumns(
            {"below": count_below, "group_size": group_size}
        )
        median_bins = materialize(cumulative.filter(contains_median).drop("count"))
        values = join_null_safe(
            binned.drop("below", "group_size"), broadcast(median_bins), [*keys, "bin"]
        )
    return median_bins

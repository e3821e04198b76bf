"""String column profiling: exact statistics, frequent values and functional dependency checks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    spark_partition_id,
    trim,
    when,
    zeroifnull,
)

from hoplake.functions.columns import most_frequent, frequency_sort_key, total
from hoplake.functions.text import is_filled
from hoplake.operators.groups import with_group_aggregates
from hoplake.sources.scratch import materialize

_MERGE_BUCKETS = 64


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null, blank, filled and distinct counts, maximum length and mode.

    All columns share one scan and one shuffle of their distinct values.
    """
    names = df.sparkSession.range(1).select(posexplode(lit(list(columns))))
    values = df.select(posexplode(array(*columns)).alias("pos", "value"))
    value_counts = values.groupBy("pos", "value").agg(F.count("*").alias("rows"))

    value = F.col("value")
    count = F.col("rows")
    filled = is_filled("value")
    # Add a placeholder row per column so that every column is reported even for empty input.
    grouped = value_counts.unionByName(
        names.select("pos"), allowMissingColumns=True
    ).groupBy("pos")
    return grouped.agg(
        lit(list(columns))[F.col("pos")].alias("column_name"),
        total(when(value.isNull(), count)).alias("null_count"),
        total(when(trim(value) == "", count)).alias("blank_count"),
        total(when(filled, count)).alias("filled_count"),
        count_if(filled).alias("distinct_count"),
        F.max(when(filled, length(value))).alias("max_length"),
        most_frequent(when(filled, value), count).alias("top_value"),
        zeroifnull(F.max(when(filled, count))).alias("top_count"),
    ).drop("pos")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's non-null values with a relative frequency of at least ``min_support``.

    Values below half that threshold are never reported, and the count error is under an eighth of
    it. Each task keeps one fixed-size sketch per column, and the sketches are merged in two stages,
    so no single task receives all the values or all the sketches.
    """
    report_threshold = 0.75 * min_support
    top_k = math.ceil(2 / min_support) + 1
    # A sketch that tracks n values has a count error of at most 3.5 / n of the rows.
    max_tracked = lit(math.ceil(3.5 * 8 / min_support))

    def sketch_agg(operation: str, col: str) -> Column:
        return call_function(
            f"approx_top_k_{operation}", F.col(col), max_tracked
        ).alias(col)

    bucket_sketches = df.groupBy(spark_partition_id() % _MERGE_BUCKETS).agg(
        F.count("*").alias("rows"),
        *[sketch_agg("accumulate", name) for name in columns],
    )
    merged = (
        bucket_sketches.unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), sketch_agg("combine", "sketch"))
    )
    top_values = call_function("approx_top_k_estimate", F.col("sketch"), lit(top_k))
    estimates = inline(top_values).alias("frequent_value", "estimated_rows")
    return (
        merged.select("column_name", estimates, "total_rows")
        .filter(F.col("frequent_value").isNotNull())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * report_threshold)
    )


def find_dependency_violations(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Find values that violate the functional dependency of the non-null ``column`` on ``keys``.

    Returns one row per key and value other than the key's most frequent value, with its
    ``row_count``, the most frequent value (``usual_value``) and that value's ``usual_count``.
    """
    counts = materialize(df.groupBy(*keys, column).agg(F.count("*").alias("row_count")))
    mode_agg = {"usual": F.min(frequency_sort_key(column, "row_count"))}
    return (
        with_group_aggregates(counts, keys, mode_agg)
        .filter(F.col(column) != F.col("usual.value"))
        .withColumns(
            {"usual_value": F.col("usual.value"), "usual_count": -F.col("usual.rank")}
        )
        .drop("usual")
    )

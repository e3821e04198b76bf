"""Test joins that mitigate key skew and avoid shuffling wide rows."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from hoplake.operators.joins import BITMAP_BITS, join_salted, anti_join_ids
from hoplake.session import settings
from tests.support import create_df, collect_sorted_tuples

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_salted_join_distributes_identical_hot_key_rows_across_tasks(spark):
    skewed_df = spark.range(400_100).select(
        greatest(col("id") - 399_999, lit(0)).alias("key")
    )
    lookup_df = create_df(spark, "key long, value string", [(0, "hot"), (1, "cold")])

    with settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], "left").withColumn(
            "task", spark_partition_id()
        )
        counts = collect_sorted_tuples(joined_df.groupBy("value", "task").count())

    totals = {
        value: sum(n for v, _, n in counts if v == value)
        for value in ("hot", "cold", None)
    }
    assert totals == {"hot": 400_000, "cold": 1, None: 99}
    assert max(count for *_, count in counts) < 150_000


@pytest.mark.parametrize("far", [70_000, 3 * BITMAP_BITS + 7])
def test_anti_join_is_exact_despite_bitmap_collisions(spark, far):
    ids = [-9, -1, 0, 7, 8, 255, 32_767, 32_768, far]
    df, excluded_df = (
        create_df(spark, "key long", [(n,) for n in keys]) for keys in (ids, ids[1::2])
    )

    assert collect_sorted_tuples(anti_join_ids(df, excluded_df, "key", far + 9)) == [
        (n,) for n in ids[::2]
    ]

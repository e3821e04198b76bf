"""Tests that joins and group operations give the same results with and without skew handling."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    format_string,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from hoplake.operators import joins
from hoplake.operators.groups import (
    aggregate_preceding,
    rank_in_group,
    top_per_group,
    with_group_aggregates,
    with_lower_medians,
)
from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_lookup, join_null_safe, join_salted
from hoplake.session import settings
from tests.support import executed_plan, create_df, collect_sorted_tuples

NO_AUTO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def values() -> dict[str | None, list[float]]:
    """Return values by key, skewed so that two keys (one of them null) hold most of the rows."""
    rng = random.Random(3)
    sizes = {"hot": 200, None: 61, "pair": 2, "one": 1, "few": 3}
    return {
        key: [
            rng.choice([-1.5, 0.25, 0.25 + 1e-12, rng.gauss(0, 2)]) for _ in range(size)
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, values):
    pairs = [(key, value) for key, group in values.items() for value in group]
    return create_df(spark, "key string, value double", pairs)


def test_hot_keys_are_detected_by_sampling(spark):
    key = when(col("id") < 100_000, -1).otherwise(col("id")).alias("key")
    df = spark.range(300_000).select(key)

    detected_keys = find_hot_keys(df, ["key"], min_rows=20_000)

    assert collect_sorted_tuples(df.filter(detected_keys.match()).distinct()) == [(-1,)]
    assert not find_hot_keys(df, ["key"], min_rows=200_000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, hot_keys, how):
    right_df = create_df(
        spark, "key string, partner int", [("hot", 1), ("hot", 2), ("one", 3)]
    )

    assert collect_sorted_tuples(
        join_salted(rows, right_df, ["key"], how)
    ) == collect_sorted_tuples(rows.join(right_df, "key", how))


def test_salted_join_matches_keys_of_different_types(spark, hot_keys):
    left_df = spark.range(500).select(lit(7).cast("int").alias("key"), "id")
    right_df = create_df(spark, "key bigint", [(7,), (2**40,)])

    assert join_salted(left_df, right_df, ["key"]).count() == 500


def test_salted_join_distributes_hot_key_across_partitions(spark, hot_keys):
    left_df = create_df(
        spark, "key bigint, id int", [(7, number) for number in range(2_000)]
    )
    right_df = spark.range(10).toDF("key")
    no_aqe_config = {"spark.sql.adaptive.enabled": "false"}

    with settings(spark, NO_AUTO_BROADCAST_CONFIG | no_aqe_config):
        joined_df = join_salted(left_df, right_df, ["key"])
        partition_sizes = collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )

    assert len(partition_sizes) > 4
    assert max(partition_sizes)[0] < 2_000 / 3


def test_lookup_is_broadcast_only_within_row_limit(spark, rows):
    lookup_df = create_df(spark, "key string, partner int", [("hot", 1)])

    with settings(spark, NO_AUTO_BROADCAST_CONFIG):
        broadcast_join_df = join_lookup(rows, lookup_df, ["key"], lookup_rows=1)
        shuffle_join_df = join_lookup(
            rows, lookup_df, ["key"], lookup_rows=joins.MAX_BROADCAST_ROWS + 1
        )

        assert "Broadcast" in executed_plan(broadcast_join_df)
        assert "Broadcast" not in executed_plan(shuffle_join_df)
        assert collect_sorted_tuples(broadcast_join_df) == collect_sorted_tuples(
            shuffle_join_df
        )


def test_lookup_above_byte_limit_is_not_broadcast(spark, rows):
    def make_lookup(text_bytes: int):
        text = repeat(col("id").cast("string"), text_bytes // 8).alias("text")
        return spark.range(8).select(format_string("key %d", "id").alias("key"), text)

    with settings(spark, NO_AUTO_BROADCAST_CONFIG):
        assert "Broadcast" in executed_plan(
            join_lookup(rows, make_lookup(800), ["key"])
        )
    shuffle_join_df = join_lookup(rows, make_lookup(joins.MAX_BROADCAST_BYTES), ["key"])
    assert "Broadcast" not in executed_plan(shuffle_join_df)


def test_null_safe_join_matches_null_keys(spark, rows, values):
    right_df = create_df(spark, "key string, partner int", [(None, 1)])

    assert join_null_safe(rows, right_df, ["key"]).count() == len(values[None])


def test_group_aggregates_are_added_to_every_row(rows, values, either_route):
    aggregates = {"size": count("*"), "least": F.min("value")}

    result_df = with_group_aggregates(rows, ["key"], aggregates)

    assert collect_sorted_tuples(result_df, "key", "value") == collect_sorted_tuples(
        rows
    )
    assert set(collect_sorted_tuples(result_df, "key", "size", "least")) == {
        (key, len(group), min(group)) for key, group in values.items()
    }


def test_lower_medians_are_exact(rows, values, either_route):
    input_df = rows.withColumn("mirror", -col("value"))

    result_df = with_lower_medians(
        input_df, ["key"], ["value", "mirror"], bin_widths=[1, 1e-3]
    )

    assert result_df.count() == rows.count()
    assert set(
        collect_sorted_tuples(
            result_df, "key", "group_size", "median_value", "median_mirror"
        )
    ) == {
        (key, len(group), statistics.median_low(group), -statistics.median_high(group))
        for key, group in values.items()
    }


def test_top_per_group_applies_limit_before_shuffle(rows, values):
    top_df = top_per_group(rows, ["key"], [desc("value")], 2, "place")

    assert set(collect_sorted_tuples(top_df)) == {
        (key, value, rank)
        for key, group in values.items()
        for rank, value in enumerate(sorted(group, reverse=True)[:2], 1)
    }
    assert "2, Partial" in executed_plan(top_df)


def test_group_ranks_are_consecutive_across_partitions(spark, rows, values):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_in_group(rows, ["key"], [desc("value")], "place")

    assert set(collect_sorted_tuples(ranked_df)) == {
        (key, value, rank, len(group))
        for key, group in values.items()
        for rank, value in enumerate(sorted(group, reverse=True), 1)
    }
    assert (
        len(
            set(
                collect_sorted_tuples(
                    ranked_df.filter("key = 'hot'").select(spark_partition_id())
                )
            )
        )
        > 2
    )


def test_running_totals_accumulate_across_block_boundaries(spark):
    rng = random.Random(5)
    records = [
        (key, pos, rng.randrange(9))
        for key in "ab"
        for pos in rng.sample(range(-40, 90), 45)
    ]
    expected = []
    running_totals = defaultdict(lambda: None)
    for key, pos, size in sorted(records):
        expected.append((key, pos, running_totals[key]))
        running_totals[key] = (running_totals[key] or 0) + size

    df = create_df(spark, "key string, at int, size int", records)
    result_df = aggregate_preceding(
        df, ["key"], "at", "size", F.sum, "before", block_length=8
    )

    assert collect_sorted_tuples(result_df, "key", "at", "before") == expected

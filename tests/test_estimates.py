"""Check that sketches, samples and shard sizes stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, floor, length, lit

from hoplake.jobs.bronze import write_shards
from hoplake.jobs.gold import summarize_ids
from hoplake.operators.profiling import find_frequent_values
from hoplake.operators.sampling import stratified_sample
from hoplake.plans import maps, sketches
from hoplake.queries import counts, ingestion, quality
from hoplake.queries.maps import approx_place_extents
from hoplake.sources.tables import BRONZE_LISTINGS
from tests.support import create_df, is_located, table, collect_sorted_tuples


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_distinct_listings_is_close_to_exact_counts(spark, data_dir):
    ids = defaultdict(list)
    for row in table(data_dir, "bronze_listings"):
        if row["id"]:
            country = (
                "UNKNOWN"
                if row["country"] is None
                else row["country"].strip(" ").upper()
            )
            ids[row["ingestion_date"], country or None].append(row["id"])

    result = counts.approx_distinct_listings(spark, data_dir).collect()

    assert Counter((row.ingestion_date, row.country) for row in result) == Counter(
        ids.keys()
    )
    for day, country, row_count, daily_estimate, cumulative_estimate in result:
        cumulative_ids = {
            key
            for (d, c), keys in ids.items()
            if c == country and d <= day
            for key in keys
        }
        assert row_count == len(ids[day, country])
        assert (daily_estimate, cumulative_estimate) == (
            approx_count(len(set(ids[day, country]))),
            approx_count(len(cumulative_ids)),
        )


def test_id_sketches_are_compact_and_support_date_range_estimates(spark, tmp_path):
    # Four dates of 100,000 ids each, with 50% overlap between consecutive dates.
    day_offset = floor(col("id") / 100_000).cast("int")
    bronze_df = spark.range(400_000).select(
        (col("id") - day_offset * 50_000).cast("string").alias("id"),
        lit("A").alias("country"),
        date_add(lit(date(2024, 1, 1)), day_offset).alias("ingestion_date"),
    )

    sketches_df = summarize_ids(bronze_df, str(tmp_path)).read()

    estimates_df = sketches.estimate_ids_between(
        sketches_df, date(2024, 1, 2), date(2024, 1, 4)
    )
    assert collect_sorted_tuples(estimates_df) == [("A", approx_count(200_000))]
    assert sketches_df.agg(F.max(length("ids"))).first()[0] < 20_000


def assert_frequent_items(
    result: list, columns: dict[str, list], min_support: float
) -> None:
    estimates = {(row.column_name, row.frequent_value): row for row in result}
    assert len(estimates) == len(result)
    for name, values in columns.items():
        for value, count in Counter(values).items():
            estimate = estimates.pop((name, value), None)
            if value is None or count < min_support / 2 * len(values):
                assert estimate is None
            elif estimate or count >= min_support * len(values):
                assert estimate.total_rows == len(values)
                assert abs(estimate.estimated_rows - count) <= min_support / 2 * len(
                    values
                )
    assert not estimates


def test_bronze_frequent_values_are_within_error_bounds(spark, data_dir):
    rows = table(data_dir, "bronze_listings")
    columns = {
        name: [row[name] for row in rows] for name in quality.HIGH_CARDINALITY_COLUMNS
    }

    assert_frequent_items(
        quality.approx_frequent_values(spark, data_dir).collect(), columns, 0.005
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        [str(number) for number in range(150_000)] + [None] * 20_000 + ["rare"] * 499
    )
    values += [f"common {number}" for number in range(29)] * 1_000 + [""] * 501
    random.Random(2).shuffle(values)
    df = create_df(spark, "value string", [(value,) for value in values]).repartition(8)

    assert_frequent_items(
        find_frequent_values(df, ["value"], 0.005).collect(), {"value": values}, 0.005
    )


def assert_quantiles(row, axis: str, values: list[float]) -> None:
    values, rank_tolerance = sorted(values), 0.01 * len(values) + 1
    estimates = [row[f"{axis}_{name}"] for name in maps.EXTENT_QUANTILES]
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, maps.EXTENT_QUANTILES.values()):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_place_extents_are_input_values_near_exact_quantiles(spark, data_dir):
    listings_by_state = defaultdict(list)
    for row in filter(is_located, table(data_dir, "silver_listings")):
        listings_by_state[row["country"], row["state"]].append(row)

    result = approx_place_extents(spark, data_dir).collect()

    assert Counter((row.country, row.state) for row in result) == Counter(
        listings_by_state.keys()
    )
    for row in result:
        listings = listings_by_state[row.country, row.state]
        assert row.located_rows == len(listings)
        assert_quantiles(
            row, "lat", [listing["valid_latitude"] for listing in listings]
        )
        assert_quantiles(
            row, "lon", [listing["valid_longitude"] for listing in listings]
        )


def test_review_sample_selects_up_to_twenty_ids_per_state(spark, data_dir):
    strata = defaultdict(set)
    for row in table(data_dir, "silver_listings"):
        strata[row["country"], row["state"]].add(row["id"])

    sampled_ids = defaultdict(list)
    for row in quality.review_sample(spark, data_dir).collect():
        ids = strata[row.country, row.state]
        assert (row.stratum_size, row.sample_weight) == (
            len(ids),
            len(ids) / min(20, len(ids)),
        )
        sampled_ids[row.country, row.state].append(row.id)

    for stratum, ids in strata.items():
        assert (
            len(sampled_ids[stratum])
            == len(ids & set(sampled_ids[stratum]))
            == min(20, len(ids))
        )


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark):
    population_df = spark.range(10_000).select(
        floor(col("id") / 100).alias("stratum"), "id"
    )
    with_duplicates_df = population_df.union(
        population_df.filter("id % 100 < 50")
    ).repartition(5)

    def sample_ids(df, seed: int) -> list[tuple]:
        return collect_sorted_tuples(
            stratified_sample(df, ["stratum"], "id", 20, seed), "id"
        )

    sampled_ids = sample_ids(population_df, 42)
    assert (
        sampled_ids
        == sample_ids(with_duplicates_df, 42)
        != sample_ids(population_df, 43)
    )
    assert (
        0.45 < sum(key % 100 < 50 for (key,) in sampled_ids) / len(sampled_ids) < 0.55
    )


def test_shards_are_balanced_and_all_reported(spark, data_dir):
    total = len(table(data_dir, "bronze_listings"))

    shard_ids, sizes, totals = zip(
        *collect_sorted_tuples(ingestion.bronze_even_shards(spark, data_dir))
    )

    assert (shard_ids, sum(sizes), set(totals)) == (tuple(range(16)), total, {total})
    assert sizes == pytest.approx([total / 16] * 16, rel=0.1, abs=20)


def test_write_shards_preserves_rows_and_distributes_duplicates(
    spark, awkward_dir, tmp_path
):
    raw_df = BRONZE_LISTINGS.read(spark, awkward_dir)
    duplicates_df = (
        raw_df.orderBy(raw_df.columns)
        .limit(1)
        .withColumn("n", explode(lit(list(range(900)))))
    )
    bronze_df = raw_df.union(duplicates_df.drop("n"))

    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            write_shards(bronze_df, str(tmp_path), 3), "row_count"
        )
    ]

    assert max(sizes) - min(sizes) <= 20
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), *bronze_df.columns
    ) == collect_sorted_tuples(bronze_df)

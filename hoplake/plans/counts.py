"""Counts and shares of cleaned listings. Values are grouped as stored, including nulls."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from hoplake.functions.columns import percent, total
from hoplake.functions.text import is_filled, is_present
from hoplake.operators.groups import top_per_group, with_group_aggregates
from hoplake.operators.joins import join_null_safe
from hoplake.schemas import PLACE, TOWN

GROUP_KEYS = ("brewery_type", *TOWN)


def count_by_group(silver: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Count all rows (``breweries_qty``) and rows with a website (``with_website``) per group."""
    return silver.groupBy(*keys).agg(
        count("*").alias("breweries_qty"),
        count_if(is_present("website_url")).alias("with_website"),
    )


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Total the breweries, types and websites in ``count_by_group`` output that includes the type."""
    type_counts = counts.groupBy("brewery_type").agg(
        F.sum("breweries_qty").alias("breweries"),
        F.sum("with_website").alias("websites"),
    )
    return type_counts.agg(
        total("breweries").alias("total_breweries"),
        count("*").alias("brewery_types"),
        total("websites").alias("with_website"),
    )


def rank_largest_groups(counts: DataFrame, limit: int) -> DataFrame:
    """Return the largest ``count_by_group`` groups with a ``group_rank``, breaking ties by key."""
    sort_struct = struct(-col("breweries_qty"), *GROUP_KEYS, "breweries_qty")
    top_groups = counts.orderBy(desc("breweries_qty"), *GROUP_KEYS).limit(limit)
    sorted_groups = top_groups.agg(
        sort_array(collect_list(sort_struct)).alias("leaders")
    )
    return sorted_groups.select(posexplode("leaders").alias("place", "leader")).select(
        (col("place") + 1).alias("group_rank"),
        *[f"leader.{name}" for name in (*GROUP_KEYS, "breweries_qty")],
    )


def roll_up_by_place(silver: DataFrame) -> DataFrame:
    """Count rows and distinct ids at city, state, country and world level, by type and overall.

    An id with a single row counts once at every level, so those ids are pre-aggregated before the
    eight grouping sets expand the rows. Only duplicated ids need a distinct count.
    """
    with_id_counts = with_group_aggregates(
        silver.select("id", *GROUP_KEYS), ["id"], {"copies": count("*")}
    )
    repeated_id = when(col("copies") > 1, col("id")).alias("repeated_id")
    base_counts = with_id_counts.groupBy(*GROUP_KEYS, repeated_id).agg(
        count("*").alias("rows"), count_if(col("copies") == 1).alias("single_ids")
    )
    place_levels = [TOWN[:depth] for depth in range(len(TOWN) + 1)]
    grouping_sets = [
        [*place_keys, *type_keys]
        for place_keys in place_levels
        for type_keys in (["brewery_type"], [])
    ]
    rollup_level = grouping("country") + grouping("state") + grouping("city")
    subtotals = base_counts.groupingSets(grouping_sets, *GROUP_KEYS).agg(
        lit(["city", "state", "country", "world"])[rollup_level].alias("place_level"),
        (grouping("brewery_type") == 1).alias("all_types"),
        F.sum("rows").alias("breweries_qty"),
        (F.sum("single_ids") + count_distinct("repeated_id")).alias("listings"),
    )
    return subtotals.select(
        "place_level", "all_types", *TOWN, "brewery_type", "breweries_qty", "listings"
    )


def compute_type_distribution(silver: DataFrame) -> DataFrame:
    """Compute each type's share of its state and of its country, and the ratio of the two."""

    def total_over(*keys: str) -> Column:
        return F.sum("breweries_qty").over(Window.partitionBy(*keys))

    counts = silver.groupBy(*PLACE, "brewery_type").agg(
        count("*").alias("breweries_qty")
    )
    shares = counts.withColumn("country_rows", total_over("country")).select(
        *counts.columns,
        (col("breweries_qty") / total_over(*PLACE)).alias("state_share"),
        (total_over("country", "brewery_type") / col("country_rows")).alias(
            "country_share"
        ),
    )
    return shares.withColumn("concentration", col("state_share") / col("country_share"))


def rank_top_cities(silver: DataFrame, cities_per_state: int) -> DataFrame:
    """Return each state's top cities by distinct id count, with their share of the state total."""
    with_city = silver.filter(is_present("city"))
    city_counts = with_city.groupBy(*TOWN).agg(count_distinct("id").alias("listings"))
    top_cities = top_per_group(
        city_counts, PLACE, [desc("listings"), "city"], cities_per_state, "city_rank"
    )
    state_totals = city_counts.groupBy(*PLACE).agg(F.sum("listings").alias("in_state"))
    pct_of_state = percent("listings", "in_state").alias("pct_of_state")
    return join_null_safe(top_cities, state_totals, PLACE).select(
        *PLACE, "city_rank", "city", "listings", pct_of_state
    )


def contact_coverage(silver: DataFrame) -> DataFrame:
    """Count rows with a website, phone, address, coordinates and all four, per country and type."""
    coverage_conditions = {
        "with_website": is_filled("website_url"),
        "with_phone": is_filled("phone"),
        "with_address": is_filled("valid_address"),
        "with_coordinates": isnotnull("valid_latitude") & isnotnull("valid_longitude"),
    }
    coverage = silver.groupBy("country", "brewery_type").agg(
        count("*").alias("breweries_qty"),
        *[
            count_if(condition).alias(name)
            for name, condition in coverage_conditions.items()
        ],
        count_if(reduce(and_, coverage_conditions.values())).alias("complete_rows"),
    )
    return coverage.withColumn(
        "pct_complete", percent("complete_rows", "breweries_qty")
    )

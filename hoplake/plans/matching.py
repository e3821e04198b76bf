"""Entity resolution: find duplicate and related listings with different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
)

from hoplake.functions.columns import named
from hoplake.functions.text import (
    normalize_text,
    is_filled,
    is_present,
    phone_digits,
    web_host,
)
from hoplake.operators.components import connected_components
from hoplake.operators.groups import with_group_aggregates
from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_salted, never_broadcast
from hoplake.operators.similar_text import find_similar_pairs
from hoplake.schemas import PLACE
from hoplake.sources.scratch import materialize, materialize_and_measure

# Ids that share a name are all paired with each other, so this is far below the usual hot key threshold.
_HOT_NAME_IDS = 500

# A duplicate row looks like a shared name and goes through about this many shuffles, yielding no pair.
_SHUFFLES_PER_REPEAT = 5


def _has_town() -> Column:
    return is_present("country") & is_present("state") & is_filled("city")


def get_listing_names(silver: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Return each ``town`` and ``name`` an ``id`` is listed under, with city and name normalized.

    With ``distinct=False``, duplicates are kept and no shuffle is needed.
    """
    town = struct(*PLACE, normalize_text("city").alias("city")).alias("town")
    valid_listings = silver.filter(_has_town() & is_filled("name"))
    listing_names = valid_listings.select(
        town, normalize_text("name").alias("name"), "id"
    )
    return listing_names.distinct() if distinct else listing_names


def _materialize_listing_names(silver: DataFrame) -> DataFrame:
    """Materialize ``get_listing_names``, deduplicating if duplicates cost more than a full shuffle."""
    listing_names, counts = materialize_and_measure(
        get_listing_names(silver, distinct=False),
        total=count("*"),
        distinct=approx_count_distinct(struct("town", "name", "id")),
    )
    if (counts.total - counts.distinct) * _SHUFFLES_PER_REPEAT > counts.total:
        return materialize(listing_names.distinct())
    return listing_names


def _with_town_hash(listing_names: DataFrame) -> DataFrame:
    return listing_names.withColumn("town_hash", F.hash("town"))


def find_near_duplicates(silver: DataFrame, max_edits: int) -> DataFrame:
    """Find id pairs in the same town with names within edit distance ``max_edits``, ignoring case.

    Fuzzy matching runs on distinct names, with the town hash as the blocking key. Ids and towns are
    joined back only for matching names, and pairs caused by hash collisions are then filtered out.
    """
    join_keys = ["town_hash", "name"]
    listing_names = _with_town_hash(_materialize_listing_names(silver))
    name_counts = materialize(
        listing_names.groupBy(*join_keys).agg(count("*").alias("rows"))
    )
    self_pair_columns = {"left": col("name"), "right": col("name"), "distance": lit(0)}
    exact_pairs = name_counts.filter("rows > 1").select(
        "town_hash", *named(self_pair_columns)
    )
    pairs = materialize(
        find_similar_pairs(name_counts, ["town_hash"], "name", max_edits).unionByName(
            exact_pairs
        )
    )

    hot_keys = find_hot_keys(listing_names, join_keys, _HOT_NAME_IDS)
    exploded_name = explode(array_distinct(array("left", "right")))
    paired_names = pairs.select("town_hash", exploded_name.alias("name"))
    matched = join_salted(
        listing_names,
        never_broadcast(paired_names),
        join_keys,
        "left_semi",
        hot=hot_keys,
    )
    matched = _with_town_hash(materialize(matched.drop("town_hash").distinct()))
    for side in ("left", "right"):
        ids = matched.withColumnsRenamed(
            {"id": f"{side}_bearer", "town": f"{side}_town"}
        )
        pairs_by_name = pairs.withColumnRenamed(side, "name")
        pairs = join_salted(ids, pairs_by_name, join_keys, hot=hot_keys).drop("name")
    id_columns = ("left_bearer", "right_bearer")
    same_town_distance = when(col("left_town") == col("right_town"), col("distance"))
    return (
        pairs.filter(
            "left_bearer < right_bearer OR (left_bearer > right_bearer AND distance > 0)"
        )
        .groupBy(
            least(*id_columns).alias("left_id"), greatest(*id_columns).alias("right_id")
        )
        .agg(F.min(same_town_distance).alias("name_distance"))
        .filter("name_distance IS NOT NULL")
    )


def filter_unreviewed_pairs(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``pairs`` not reviewed in either order. Each pair must have the smaller id first."""
    join_keys = ["left_id", "right_id"]
    reviewed = (
        reviews.select(least(*join_keys), greatest(*join_keys))
        .toDF(*join_keys)
        .distinct()
    )
    return pairs.join(reviewed, join_keys, "left_anti")


def cluster_linked_listings(silver: DataFrame) -> DataFrame:
    """Cluster ids that are transitively linked by shared phone numbers or addresses.

    Ids that share a key are linked to their minimum id rather than pairwise, so the graph has at
    most one edge per key occurrence.
    """
    address = array(*PLACE, normalize_text("city"), normalize_text("valid_address"))
    match_keys = array(
        array(phone_digits("phone")),
        when(_has_town() & is_filled("valid_address"), address),
    )
    id_keys = silver.select("id", explode(match_keys).alias("key"))
    id_keys = materialize(id_keys.filter("key[0] IS NOT NULL"))
    edges = with_group_aggregates(id_keys, ["key"], {"least": F.min("id")}).select(
        "id", "least"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "id")
    return (
        silver.select("id")
        .distinct()
        .join(clusters, "id", "left")
        .select(
            "id",
            coalesce("component", "id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def find_shared_hosts(silver: DataFrame) -> DataFrame:
    """Find website hosts shared by at least two ids across at least two towns."""
    return (
        silver.groupBy(web_host("website_url").alias("host"))
        .agg(
            count_distinct("id").alias("listings"),
            count_distinct(struct(*PLACE, lower("city"))).alias("cities"),
            F.min("name").alias("example_name"),
        )
        .filter("host IS NOT NULL AND listings > 1 AND cities > 1")
    )


def find_conflicting_verdicts(reviews: DataFrame) -> DataFrame:
    """Find non-match verdicts whose two ids are transitively connected by match verdicts.

    Each such cycle has at least one incorrect label, which would mislead a model trained on it.
    """
    clusters = connected_components(
        reviews.filter("is_same").select("left_id", "right_id")
    )
    clusters = materialize(clusters)
    non_matches = reviews.filter("NOT is_same AND left_id != right_id").drop("is_same")
    left = clusters.toDF("left_id", "cluster_id", "cluster_size")
    right = clusters.select("node", "component").toDF("right_id", "right_cluster")
    with_left_cluster = join_salted(
        non_matches, left, ["left_id"], hot=find_hot_keys(non_matches, ["left_id"])
    )
    joined = join_salted(
        with_left_cluster,
        right,
        ["right_id"],
        hot=find_hot_keys(non_matches, ["right_id"]),
    )
    return joined.filter("cluster_id = right_cluster").select(
        *non_matches.columns, "cluster_id", "cluster_size"
    )

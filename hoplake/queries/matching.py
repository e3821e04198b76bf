"""Entity resolution queries that find duplicate and related listings."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.jobs.masters import store_master_records
from hoplake.plans import matching
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import MATCH_REVIEWS, SILVER_LISTINGS


def near_duplicate_listings(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find pairs of ids in the same city by fuzzy name matching.

    A business entered twice has two ids, so the duplicates metric misses it. Every pair within an
    edit distance of ``max_edits`` is found, regardless of city size.
    """
    return matching.find_near_duplicates(
        SILVER_LISTINGS.read(spark, data_dir), max_edits
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids linked by shared phone numbers and addresses.

    This detects a business listed under different names. Returns one row per id; each cluster is
    identified by its minimum id, and unlinked ids form singleton clusters.
    """
    return matching.cluster_linked_listings(SILVER_LISTINGS.read(spark, data_dir))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the website hosts shared by listings in multiple cities.

    These hosts belong to chains or platforms, so they are weak evidence that two listings match.
    Returns one row per host.
    """
    return matching.find_shared_hosts(SILVER_LISTINGS.read(spark, data_dir))


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled "different" that are transitively linked by "same" labels.

    Each such cycle contains an incorrect label that would mislead the match model. Returns one row
    per contradicted review.
    """
    return matching.find_conflicting_verdicts(MATCH_REVIEWS.read(spark, data_dir))


def master_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listings that reviewers confirmed as matches into one master record per business.

    A business with several ids is then counted once. The id-to-business mapping is written
    alongside the master records.
    """
    reviews = MATCH_REVIEWS.read(spark, data_dir)
    silver = SILVER_LISTINGS.read(spark, data_dir)
    return store_master_records(
        reviews, silver, new_path(spark, "masters"), new_path(spark, "businesses")
    )

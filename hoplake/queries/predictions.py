"""Queries that train and apply models on the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.models.anomalies import rank_anomalies
from hoplake.models.brewery_type import train_and_predict_types
from hoplake.models.same_listing import (
    train_and_score_matches,
    score_duplicate_candidates,
)
from hoplake.sources.scratch import new_path
from hoplake.sources.tables import MATCH_REVIEWS, SILVER_LISTINGS


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a brewery type classifier and predict a type for every id.

    Listings without a type cause the known types to be undercounted. The model is saved for later
    loads, and its accuracy on held-out ids is logged.
    """
    silver = SILVER_LISTINGS.read(spark, data_dir)
    return train_and_predict_types(silver, new_path(spark, "type-model")).predictions


def predict_same_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a match model on manually labelled pairs and score every review pair.

    Scores can resolve pending reviews or prioritize them by uncertainty. The model is saved for
    future pairs, and its precision and recall on held-out labels are logged.
    """
    reviews = MATCH_REVIEWS.read(spark, data_dir)
    silver = SILVER_LISTINGS.read(spark, data_dir)
    return train_and_score_matches(
        reviews, silver, new_path(spark, "match-model")
    ).predictions


def duplicate_proposals(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Score unreviewed candidate pairs with similar names using the trained match model.

    Name similarity alone also matches branches of a chain. Pairs with a high ``same_probability``
    should be merged, while those near 0.5 benefit most from manual review. Indistinguishable
    listings are represented by their minimum id, and the rest are paired only with that id.
    """
    reviews = MATCH_REVIEWS.read(spark, data_dir)
    silver = SILVER_LISTINGS.read(spark, data_dir)
    training_result = train_and_score_matches(
        reviews, silver, new_path(spark, "match-model")
    )
    return score_duplicate_candidates(training_result.model, reviews, silver, max_edits)


def listing_anomaly_scores(
    spark: SparkSession, data_dir: str, review_pct: float = 1.0
) -> DataFrame:
    """Rank listings that pass the rule-based checks by anomaly score within their country.

    Rules catch only anticipated errors. Returns one row per listing, with the sum of its feature
    rarity scores and the top contributing feature. The most anomalous ``review_pct`` percent in
    each country are flagged ``for_review``.
    """
    return rank_anomalies(SILVER_LISTINGS.read(spark, data_dir), review_pct)

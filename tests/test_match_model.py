"""Tests for the listing match model: holdout accuracy, label leakage and model persistence."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from hoplake import schemas
from hoplake.models.same_listing import (
    train_and_score_matches,
    score_duplicate_candidates,
    score_pairs,
)
from hoplake.queries import matching, predictions
from hoplake.sources.tables import MATCH_REVIEWS, SILVER_LISTINGS
from tests.support import (
    find_connected_components,
    create_df,
    make_listing,
    table,
    collect_sorted_tuples,
)

SCORE_COLUMNS = ("review_id", "same_probability", "predicted_same")


@pytest.fixture(scope="module")
def silver(spark, sample_dir):
    return SILVER_LISTINGS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def reviews(spark, sample_dir):
    return MATCH_REVIEWS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("matches") / "model")


@pytest.fixture(scope="module")
def learned(reviews, silver, model_path):
    return train_and_score_matches(reviews, silver, model_path)


def test_holdout_accuracy_precision_and_recall(reviews, learned):
    holdout_df = learned.predictions.filter("data_split = 'test'").join(
        reviews, "review_id"
    )

    confusion = Counter(collect_sorted_tuples(holdout_df, "predicted_same", "is_same"))

    true_positives = confusion[True, True]
    assert (true_positives + confusion[False, False]) / confusion.total() >= 0.85
    assert learned.precision == pytest.approx(
        true_positives / (true_positives + confusion[True, False])
    )
    assert learned.recall == pytest.approx(
        true_positives / (true_positives + confusion[False, True])
    )


def test_scores_are_independent_of_pair_order_and_holdout_labels(
    reviews, silver, learned, tmp_path
):
    label = when(col("review_id") % 5 == 0, ~col("is_same")).otherwise(col("is_same"))
    modified_df = reviews.select("review_id", "right_id", "left_id", label).toDF(
        *reviews.columns
    )

    rescored_df = train_and_score_matches(
        modified_df.repartition(5), silver, str(tmp_path / "model")
    ).predictions

    assert collect_sorted_tuples(rescored_df, *SCORE_COLUMNS) == collect_sorted_tuples(
        learned.predictions, *SCORE_COLUMNS
    )


def test_saved_model_reproduces_scores_on_unlabeled_pairs(
    reviews, silver, learned, model_path
):
    scored_df = score_pairs(reviews.drop("is_same"), silver, model_path)

    assert collect_sorted_tuples(scored_df, *SCORE_COLUMNS) == collect_sorted_tuples(
        learned.predictions, *SCORE_COLUMNS
    )


def test_every_pair_is_assigned_a_split_and_scored_unless_unmatched(
    spark, data_dir, hot_keys
):
    ids = {row["id"] for row in table(data_dir, "silver_listings")}

    def get_expected_split(pair: dict) -> str:
        if not {pair["left_id"], pair["right_id"]} <= ids:
            return "unmatched"
        if pair["is_same"] is None:
            return "open"
        return "train" if pair["review_id"] % 5 else "test"

    rows = predictions.predict_same_listing(spark, data_dir).collect()

    expected = [
        (pair["review_id"], get_expected_split(pair))
        for pair in table(data_dir, "match_reviews")
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all((row.data_split == "unmatched") == (row[2] is None) for row in rows)


@pytest.mark.parametrize("verdict", [True, False, None])
def test_training_handles_single_class_or_missing_labels(spark, tmp_path, verdict):
    listings_df = create_df(
        spark, schemas.SILVER, [make_listing("a"), make_listing("b")]
    )
    pairs_df = create_df(
        spark, schemas.MATCH_REVIEWS, [(1, "a", "b", verdict), (2, "b", "a", None)]
    )

    result = train_and_score_matches(pairs_df, listings_df, str(tmp_path / "model"))

    assert (
        collect_sorted_tuples(result.predictions, "predicted_same") == [(verdict,)] * 2
    )


def test_proposals_and_reviews_connect_all_near_duplicates(spark, data_dir):
    reviewed_pairs = {
        frozenset((pair["left_id"], pair["right_id"]))
        for pair in table(data_dir, "match_reviews")
    }
    near_duplicates = collect_sorted_tuples(
        matching.near_duplicate_listings(spark, data_dir)
    )

    proposals = collect_sorted_tuples(predictions.duplicate_proposals(spark, data_dir))

    unreviewed_pairs = {
        pair for pair in near_duplicates if set(pair[:2]) not in reviewed_pairs
    }
    assert {row[:3] for row in proposals} <= unreviewed_pairs
    reviewed_edges = [pair[:2] for pair in set(near_duplicates) - unreviewed_pairs]
    components = find_connected_components(
        [*reviewed_edges, *(row[:2] for row in proposals)]
    )
    assert components == find_connected_components(pair[:2] for pair in near_duplicates)
    assert all(0 <= probability <= 1 for *_, probability, _ in proposals)


def test_proposals_distinguish_duplicates_from_branch_locations(
    spark, reviews, learned
):
    def make_location(number: int) -> dict:
        return {
            "city": "Aby",
            "valid_address": f"{number} {'Mill' if number == 1 else 'Elm'} Road",
            "postal_code": f"1234{number}",
            "phone": f"555010{number}",
            "valid_latitude": 40 + number / 10,
            "valid_longitude": 12.0,
        }

    rows = [
        make_listing("a", **make_location(1)),
        make_listing("again", **make_location(1)),
        make_listing("branch", **make_location(2)),
    ]

    proposals_df = score_duplicate_candidates(
        learned.model, reviews, create_df(spark, schemas.SILVER, rows), 2
    )

    assert collect_sorted_tuples(
        proposals_df, "left_id", "right_id", "predicted_same"
    ) == [
        ("a", "again", True),
        ("a", "branch", False),
    ]


def test_identical_listings_are_paired_only_with_the_lowest_id(spark, reviews, learned):
    rows = [
        make_listing(f"{number:04}", city="Aby", phone="5550100")
        for number in range(5_000)
    ]

    proposals_df = score_duplicate_candidates(
        learned.model, reviews, create_df(spark, schemas.SILVER, rows), 2
    )

    assert collect_sorted_tuples(proposals_df, "left_id", "right_id") == [
        ("0000", row["id"]) for row in rows[1:]
    ]

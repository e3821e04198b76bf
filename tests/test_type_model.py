"""Test the brewery type classifier for held-out accuracy, label leakage and model persistence."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from hoplake import schemas
from hoplake.models.brewery_type import (
    examples,
    train_and_predict_types,
    predict_types,
    train,
)
from hoplake.operators import joins
from hoplake.queries import predictions
from hoplake.sources.tables import SILVER_LISTINGS
from tests.support import create_df, make_listing, table, collect_sorted_tuples

PREDICTION_COLUMNS = ("id", "predicted_type", "confidence")


@pytest.fixture(scope="module")
def silver(spark, sample_dir):
    return SILVER_LISTINGS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("types") / "model")


@pytest.fixture(scope="module")
def learned(silver, model_path):
    return train_and_predict_types(silver, model_path)


def test_held_out_accuracy_beats_majority_class_baseline(learned):
    rows = learned.predictions.collect()
    test_rows = [row for row in rows if row.data_split == "test"]
    train_label_counts = Counter(
        row.known_type for row in rows if row.data_split == "train"
    )
    ((majority_class, _),) = train_label_counts.most_common(1)

    accuracy = sum(row.predicted_type == row.known_type for row in test_rows) / len(
        test_rows
    )
    baseline_accuracy = sum(
        row.known_type == majority_class for row in test_rows
    ) / len(test_rows)

    assert learned.test_accuracy == pytest.approx(accuracy)
    assert accuracy >= baseline_accuracy + 0.15


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    silver, learned, tmp_path
):
    relabelled_type = when(col("id").rlike("[012]$"), "OTHER").otherwise(
        col("brewery_type")
    )
    relabelled_df = silver.withColumn("brewery_type", relabelled_type).repartition(5)

    predictions_df = train_and_predict_types(
        relabelled_df, str(tmp_path / "model")
    ).predictions

    assert collect_sorted_tuples(
        predictions_df, *PREDICTION_COLUMNS
    ) == collect_sorted_tuples(learned.predictions, *PREDICTION_COLUMNS)


def test_saved_model_reproduces_predictions_on_unlabelled_data(
    silver, learned, model_path
):
    unlabelled_df = silver.withColumn("brewery_type", lit(None).cast("string"))

    predictions_df = predict_types(unlabelled_df, model_path)

    assert collect_sorted_tuples(
        predictions_df, *PREDICTION_COLUMNS
    ) == collect_sorted_tuples(learned.predictions, *PREDICTION_COLUMNS)


def test_predicts_a_training_label_for_every_id(spark, data_dir):
    ids = {row["id"] for row in table(data_dir, "silver_listings")}

    rows = predictions.predict_brewery_type(spark, data_dir).collect()

    train_labels = {row.known_type for row in rows if row.data_split == "train"}
    assert sorted(row.id for row in rows) == sorted(ids)
    assert all(
        row.predicted_type in train_labels and 0 <= row.confidence <= 1 for row in rows
    )


@pytest.mark.parametrize(("labelled_id", "expected"), [("a0", None), ("a9", "MICRO")])
def test_handles_zero_or_one_training_label(spark, tmp_path, labelled_id, expected):
    listings_df = create_df(
        spark,
        schemas.SILVER,
        [make_listing(labelled_id), make_listing("b", brewery_type="")],
    )

    result = train_and_predict_types(listings_df, str(tmp_path / "model"))

    assert (
        collect_sorted_tuples(result.predictions, "predicted_type") == [(expected,)] * 2
    )


def test_large_label_set_and_vocabulary_are_not_truncated(spark, tmp_path):
    def make_labelled_listing(id_suffix: str, label: int, term_ids) -> dict:
        name = " ".join(f"word{label}x{term_id}" for term_id in term_ids)
        return make_listing(
            f"{label}-{id_suffix}", name=name, brewery_type=f"TYPE {label}"
        )

    rows = [
        make_labelled_listing(id_suffix, label, range(200))
        for label in range(110)
        for id_suffix in "abc"
    ]
    rows += [
        make_labelled_listing(f"{n}0", label, [n])
        for label in range(110)
        for n in (0, 99, 199)
    ]

    result = train_and_predict_types(
        create_df(spark, schemas.SILVER, rows), str(tmp_path / "model")
    )

    assert result.test_accuracy == 1


def create_mixed_frequency_listings(spark, ids: int, types: int):
    """Create synthetic listings whose names combine a universal, a frequent and a rare term."""
    rows = [
        make_listing(
            f"{n}-a",
            name=f"Brewing oak{n % 7} elk{n // 3}",
            brewery_type=f"TYPE {n % types}",
        )
        for n in range(ids)
    ]
    # This name is out of vocabulary, so all types with equal priors tie.
    rows.append(make_listing("tie", name="Unheard", brewery_type=None))
    rows += [make_listing(f"{n}-b", name="elk0", brewery_type=None) for n in range(20)]
    return create_df(spark, schemas.SILVER, rows)


@pytest.mark.parametrize(
    "broadcast_bytes", [2**26, 2**16], ids=["small model", "large model"]
)
def test_scoring_does_not_shuffle_cross_product_of_ids_and_types(
    spark, tmp_path, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    listings_df = create_mixed_frequency_listings(spark, ids=3_000, types=30)
    path = str(tmp_path / "model")
    train(examples(listings_df).filter("data_split = 'train'")).write.parquet(path)

    predictions_df = predict_types(listings_df, path)
    num_ids = len(predictions_df.collect())

    predictions_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert num_ids <= sum(map(float, shuffle_row_counts)) < 10 * num_ids


@pytest.mark.parametrize(
    ("types", "broadcast_bytes"), [(32, 2**26), (70, 2**26), (33, 0)]
)
def test_predictions_match_scores_computed_from_saved_weights(
    spark, tmp_path, monkeypatch, hot_keys, types, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    listings_df = create_mixed_frequency_listings(spark, ids=3 * types, types=types)

    result = train_and_predict_types(listings_df, str(tmp_path / "model.parquet"))

    weights = defaultdict(dict)
    for row in table(str(tmp_path), "model"):
        weights[row["type"]][row["term"]] = row["weight"]
    expected = []
    for row in examples(listings_df).collect():
        scores = {
            label: sum(term_weights.get(term, 0) for term in row.terms)
            for label, term_weights in weights.items()
        }
        best_label = max(sorted(scores), key=scores.get)
        softmax_denominator = sum(
            round(math.exp(score - scores[best_label]), 7) for score in scores.values()
        )
        expected.append(
            (row.id, best_label, pytest.approx(1 / softmax_denominator, rel=1e-12))
        )
    assert collect_sorted_tuples(result.predictions, *PREDICTION_COLUMNS) == sorted(
        expected
    )

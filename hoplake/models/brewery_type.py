"""Brewery type classification from name tokens and the number of missing fields.

The model is naive Bayes, stored as a table with one weight per observed (term, type) pair and
applied with a join. Neither the vocabulary nor the set of types has to fit on one machine. Because
the model is built from integer counts, it is deterministic regardless of partitioning.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    concat,
    exp,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log1p,
    nullif,
    right,
    struct,
    transform,
    when,
)

from hoplake.functions.text import empty_to_null, is_filled, distinct_words
from hoplake.operators.groups import rank_in_group
from hoplake.operators.joins import join_lookup, join_salted, never_broadcast
from hoplake.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

# Smoothing pseudo-count per term, distributed according to the class priors. Rare terms therefore
# carry little weight, and a term never seen with a type neither favours it nor rules it out.
PRIOR_IDS = 10

# Ids that end in one of these characters are held out as the test set.
TEST_ID_ENDINGS = ("0", "1", "2")

# Breweries still in planning tend to be missing all of these fields.
_COMPLETENESS_FIELDS = ("valid_address", "phone", "website_url", "latitude")
_MISSING_COUNT_TERMS = [
    f"gaps:{count}" for count in range(len(_COMPLETENESS_FIELDS) + 1)
]
# Bias term added to every id. Its weights are the class log priors.
_WILDCARD = ""

# Number of types whose weights are pivoted into a single row during scoring.
_TYPES_PER_BLOCK = 32
# A term seen with more types than this is common. There are few such terms, but they occur often.
_SMALL_TYPE_COUNT = 4
# Weights and odds are summed as fixed-point integers at these scales, so order does not matter.
_WEIGHT_SCALE = 10**5
_ODDS_SCALE = 10**7


@dataclass(frozen=True)
class TypePredictions:
    """Predictions for every id, and the accuracy on the test set."""

    predictions: DataFrame
    test_accuracy: float | None


def examples(silver: DataFrame) -> DataFrame:
    """Return each id's ``known_type``, ``data_split`` and the ``terms`` of its latest record."""
    missing_count = sum(
        (~is_filled(name)).cast("int") for name in _COMPLETENESS_FIELDS
    ).alias("gaps")
    per_id = silver.groupBy("id").agg(
        F.min(empty_to_null("brewery_type")).alias("known_type"),
        F.max(struct("ingestion_timestamp", "name", missing_count)).alias("latest"),
    )
    split = (
        when(isnull("known_type"), "unlabelled")
        .when(right("id", lit(1)).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    extra_terms = array(lit(_MISSING_COUNT_TERMS)[col("latest.gaps")], lit(_WILDCARD))
    terms = concat(distinct_words("latest.name"), extra_terms)
    return per_id.select(
        "id", split.alias("data_split"), "known_type", terms.alias("terms")
    )


def train(labelled: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``term`` and ``type`` pair from labelled ``examples``."""
    labelled = labelled.withColumnRenamed("known_type", "type")
    prior = (F.count("*") / labelled.count()).alias("share")
    by_term_and_type = labelled.select(explode("terms").alias("term"), "type").groupBy(
        "term", "type"
    )
    counts = join_lookup(
        by_term_and_type.count(), labelled.groupBy("type").agg(prior), ["type"]
    )
    term_weight = log1p(col("count") / (PRIOR_IDS * col("share")))
    weight = when(col("term") == _WILDCARD, F.log("share")).otherwise(term_weight)
    # Store weights as decimals so their sums do not depend on row order.
    return counts.select("term", "type", weight.cast("decimal(8, 5)").alias("weight"))


def predict(model: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to ``examples``; null if the model is empty.

    Every type is scored for every id. Both inputs are scanned more than once.
    """
    ranked = rank_in_group(model.select("type").distinct(), [], ["type"], "rank")
    types, type_count = materialize_and_count(
        ranked.selectExpr("type", "rank - 1 AS type_no")
    )
    indexed_model = join_lookup(model, types, ["type"]).select(
        "term",
        floor(col("type_no") / _TYPES_PER_BLOCK).alias("block"),
        (col("type_no") % _TYPES_PER_BLOCK).alias("slot"),
        (col("weight") * _WEIGHT_SCALE).cast("int").alias("weight"),
    )
    best_types = join_lookup(
        _select_best_types(_compute_scores(indexed_model, listings, type_count)),
        types,
        ["type_no"],
    )
    predictions = best_types.select(
        "id", col("type").alias("predicted_type"), "confidence"
    )
    return listings.drop("terms").join(predictions, "id", "left")


def _compute_scores(
    model: DataFrame, listings: DataFrame, type_count: int
) -> DataFrame:
    """Sum term weights by slot into a ``scores`` array per ``id`` and ``block`` of types.

    Weights of common terms are pivoted to one row per term and block and joined as a lookup, so
    they are partially aggregated before the shuffle. Only the remaining terms, which have few
    weights each, need a shuffle join with the model.
    """
    slots = [
        f"slot_{slot}" for slot in range(min(max(type_count, 1), _TYPES_PER_BLOCK))
    ]
    slot_weights = {
        name: when(col("slot") == n, col("weight")) for n, name in enumerate(slots)
    }
    slot_sums = [F.sum(name).alias(name) for name in slots]

    common_terms = (
        model.groupBy("term")
        .count()
        .filter(col("count") > _SMALL_TYPE_COUNT)
        .select("term")
    )
    common_weights = join_lookup(model, common_terms, ["term"])
    pivoted = (
        common_weights.withColumns(slot_weights)
        .groupBy("term", "block")
        .agg(*slot_sums)
    )

    terms = listings.select("id", explode("terms").alias("term"))
    joined = join_lookup(terms, pivoted, ["term"], "left")
    rare_terms = joined.filter(isnull("block")).select("id", "term")
    rare_weights = join_salted(
        rare_terms, never_broadcast(model), ["term"]
    ).withColumns(slot_weights)
    term_weights = joined.filter(isnotnull("block")).unionByName(
        rare_weights.drop("slot", "weight")
    )

    # With a single block the output is partitioned by id, which avoids a shuffle in the next step.
    block = col("block") if type_count > _TYPES_PER_BLOCK else lit(0).alias("block")
    summed = term_weights.groupBy("id", block).agg(*slot_sums)
    return summed.select("id", "block", array(*slots).alias("scores"))


def _select_best_types(scores: DataFrame) -> DataFrame:
    """Return each id's top-scoring ``type_no`` (lowest on ties) and its softmax probability."""
    max_score = F.max(array_max("scores")).over(Window.partitionBy("id"))
    slot = nullif(array_position("scores", col("top")), lit(0)) - 1
    odds = transform("scores", lambda score: exp((score - col("top")) / _WEIGHT_SCALE))
    block_odds = aggregate(
        array_compact(odds),
        lit(0).cast("long"),
        lambda acc, x: acc + floor(x * _ODDS_SCALE + 0.5),
    )
    return (
        scores.withColumn("top", max_score)
        .groupBy("id")
        .agg(
            F.min(col("block") * _TYPES_PER_BLOCK + slot).alias("type_no"),
            (1 / (F.sum(block_odds) / _ODDS_SCALE)).alias("confidence"),
        )
    )


def train_and_predict_types(silver: DataFrame, model_path: str) -> TypePredictions:
    """Fit on the training set, save to the new directory ``model_path`` and score every id."""
    listings = materialize(examples(silver))
    train(listings.filter("data_split = 'train'")).write.parquet(model_path)
    is_correct = (col("predicted_type") == col("known_type")).cast("int")
    predictions, (accuracy,) = materialize_and_measure(
        predict(silver.sparkSession.read.parquet(model_path), listings),
        accuracy=avg(when(col("data_split") == "test", is_correct)),
    )
    log.info("Accuracy of the type model on the test ids: %s", accuracy)
    return TypePredictions(predictions, accuracy)


def predict_types(silver: DataFrame, model_path: str) -> DataFrame:
    """Score the ids of a new load with the model saved by ``train_and_predict_types``."""
    return predict(
        silver.sparkSession.read.parquet(model_path), materialize(examples(silver))
    )

"""Entity resolution: predict whether two listings are the same business at the same site.

Each pair is represented by an agreement vector of symmetric comparisons, such as "same phone".
Manually labelled pairs are counted by agreement pattern and a logistic regression is fitted to the
counts, so the cost per iteration is independent of the number of labels.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    bit_xor,
    col,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    get,
    isnull,
    levenshtein,
    lit,
    lower,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hoplake.functions.geo import great_circle_km
from hoplake.functions.text import (
    empty_to_null,
    phone_digits,
    plain_form,
    web_host,
    distinct_words,
)
from hoplake.operators.addresses import split_address
from hoplake.operators.groups import first_per_group, with_group_aggregates
from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_lookup, join_salted
from hoplake.plans.maps import COORDINATES, is_located
from hoplake.plans.matching import (
    get_listing_names,
    find_near_duplicates,
    filter_unreviewed_pairs,
)
from hoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Every fifth review is held out for the test set.
TEST_EVERY = 5
SAME_SITE_KM = 0.25

_MATCH_FIELDS = (
    "name",
    "valid_address",
    "city",
    "postal_code",
    "phone",
    "website_url",
    *COORDINATES,
)
_PROBABILITY_DECIMALS = 6


@dataclass(frozen=True)
class MatchModel:
    """Coefficients for the log-odds of a match: an intercept and a weight per agreement feature."""

    intercept: float
    weights: list[float]

    def probability(self, agreement: Column) -> Column:
        terms = zip_with(
            agreement, lit(self.weights), lambda feature, weight: feature * weight
        )
        log_odds = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return F.round(1 / (1 + exp(-log_odds)), _PROBABILITY_DECIMALS)

    def save(self, spark: SparkSession, path: str) -> None:
        values = [lit(value).alias(name) for name, value in vars(self).items()]
        spark.range(1, numPartitions=1).select(values).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchModel":
        return cls(**spark.read.parquet(path).first().asDict())


@dataclass(frozen=True)
class MatchScores:
    """The fitted model (None without training data), its predictions and its test set metrics."""

    model: MatchModel | None
    predictions: DataFrame
    precision: float | None
    recall: float | None


def add_pair_features(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    """Add the ``agreement`` vector of ``left_id`` and ``right_id``; null if either is not found."""
    pair_ids = pairs.select(
        explode(array("left_id", "right_id")).alias("id")
    ).distinct()
    profiles = materialize(
        _normalize_match_fields(
            _get_latest_match_fields(silver.join(pair_ids, "id", "left_semi"))
        )
    )
    enriched = pairs
    for side in ("left", "right"):
        join_key = f"{side}_id"
        hot_keys = find_hot_keys(pairs, [join_key])
        enriched = join_salted(
            enriched, profiles.toDF(join_key, side), [join_key], "left", hot_keys
        )
    left, right = col("left"), col("right")
    agreement = when(
        left.isNotNull() & right.isNotNull(), _agreement_features(left, right)
    )
    return enriched.select(*pairs.columns, agreement.alias("agreement"))


def _get_latest_match_fields(silver: DataFrame) -> DataFrame:
    latest = first_per_group(
        silver, ["id"], [desc("ingestion_timestamp"), *_MATCH_FIELDS]
    )
    return materialize(latest.select("id", *_MATCH_FIELDS))


def _normalize_match_fields(listings: DataFrame) -> DataFrame:
    """Normalize each id's fields for comparison; fields without a usable value become null."""
    normalized_city = empty_to_null(plain_form("city")).alias("plain_city")
    cities = listings.select("city").distinct().select("city", normalized_city)
    listings = join_lookup(listings, cities, ["city"], "left")
    profile = struct(
        array_remove(distinct_words("name"), "the").alias("words"),
        lower("street_name").alias("street"),
        "house_number",
        col("plain_city").alias("city"),
        empty_to_null(substring_index("postal_code", "-", 1)).alias("postal_area"),
        phone_digits("phone").alias("phone"),
        web_host("website_url").alias("host"),
        when(is_located(), struct(*COORDINATES)).alias("position"),
    )
    return split_address(listings, "valid_address").select("id", profile)


def _agreement_features(left: Column, right: Column) -> Column:
    """One-hot encode each comparison as (agrees, disagrees); both are 0 if its result is null."""

    def is_fuzzy_match(a: Column, b: Column, max_edits: int) -> Column:
        return levenshtein(a, b, max_edits) >= 0

    def one_hot_encode(agrees: Column) -> Column:
        return array(agrees.eqNullSafe(True), agrees.eqNullSafe(False))

    name_tokens = left["words"], right["words"]
    exact_match_fields = (
        "street",
        "house_number",
        "city",
        "postal_area",
        "phone",
        "host",
    )
    coordinates = [
        side["position"][name] for side in (left, right) for name in COORDINATES
    ]
    comparisons = array(
        is_fuzzy_match(
            *[array_join(tokens, " ") for tokens in name_tokens], max_edits=3
        ),
        *[
            is_fuzzy_match(*[get(tokens, i) for tokens in name_tokens], max_edits=2)
            for i in (0, 1)
        ],
        *[left[field] == right[field] for field in exact_match_fields],
        great_circle_km(*coordinates) <= SAME_SITE_KM,
    )
    return flatten(transform(comparisons, one_hot_encode)).cast("array<double>")


def train(labelled_pairs: DataFrame) -> MatchModel | None:
    """Fit a model on ``agreement`` features and ``is_same`` labels; return None for empty input."""
    # Ten comparisons with three outcomes each and two labels give at most about 120,000 patterns.
    pattern_counts = materialize(labelled_pairs.groupBy("agreement", "is_same").count())
    if pattern_counts.isEmpty():
        return None
    examples = pattern_counts.withColumns(
        {
            "features": array_to_vector(col("agreement")),
            "label": col("is_same").cast("int"),
        }
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=1e-4
    )
    fitted = regression.fit(examples)
    return MatchModel(fitted.intercept, fitted.coefficients.toArray().tolist())


def predict(model: MatchModel | None, pairs: DataFrame) -> DataFrame:
    """Add ``same_probability`` and ``predicted_same``; null without features or a model."""
    probability = (
        model.probability(col("agreement")) if model else lit(None).cast("double")
    )
    scored = pairs.withColumn("same_probability", probability)
    return scored.withColumn("predicted_same", col("same_probability") >= 0.5)


def train_and_score_matches(
    reviews: DataFrame, silver: DataFrame, model_path: str
) -> MatchScores:
    """Fit on the training set, save the model to a new directory and score every review."""
    split = (
        when(isnull("agreement"), "unmatched")
        .when(isnull("is_same"), "open")
        .when(col("review_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    pairs = materialize(
        add_pair_features(reviews, silver).withColumn("data_split", split)
    )
    model = train(pairs.filter("data_split = 'train'"))
    if model is not None:
        model.save(reviews.sparkSession, model_path)
    scored = predict(model, pairs)

    true_positives = count_if(col("predicted_same") & col("is_same"))
    metrics = [
        try_divide(true_positives, count_if(name))
        for name in ("predicted_same", "is_same")
    ]
    precision, recall = scored.filter("data_split = 'test'").agg(*metrics).first()
    log.info(
        "The match model on the test reviews: precision %s, recall %s",
        precision,
        recall,
    )
    predictions = scored.select(
        "review_id", "data_split", "same_probability", "predicted_same"
    )
    return MatchScores(model, predictions, precision, recall)


def score_pairs(pairs: DataFrame, silver: DataFrame, model_path: str) -> DataFrame:
    """Score new ``left_id``/``right_id`` pairs with the model from ``train_and_score_matches``."""
    return _score(MatchModel.load(pairs.sparkSession, model_path), pairs, silver)


def score_duplicate_candidates(
    model: MatchModel | None, reviews: DataFrame, silver: DataFrame, max_edits: int
) -> DataFrame:
    """Score unreviewed pairs with near-duplicate names in the same town.

    Ids with identical match fields and names would produce a quadratic number of pairs with the
    same scores. To avoid this, each is paired only with the minimum id of its group, which
    represents the group in all other pairs.
    """
    duplicate_groups = _group_identical_listings(silver)
    representatives = duplicate_groups.filter("id = leader")
    exact_pairs = duplicate_groups.filter("id != leader").select("leader", "id", lit(0))
    pairs = find_near_duplicates(
        silver.join(representatives, "id", "left_semi"), max_edits
    ).union(exact_pairs)
    candidates = materialize(filter_unreviewed_pairs(pairs, reviews))
    return _score(model, candidates, silver)


def _group_identical_listings(silver: DataFrame) -> DataFrame:
    """Map each ``id`` with a name and town to ``leader``, the minimum id of identical listings."""
    names_hash = bit_xor(xxhash64("town", "name")).alias("names")
    listings = (
        get_listing_names(silver)
        .groupBy("id")
        .agg(names_hash)
        .join(_get_latest_match_fields(silver), "id")
    )
    fingerprint = sha2(to_json(struct("names", *_MATCH_FIELDS)), 256).alias("likeness")
    fingerprints = materialize(listings.select("id", fingerprint))
    return materialize(
        with_group_aggregates(fingerprints, ["likeness"], {"leader": F.min("id")})
    )


def _score(model: MatchModel | None, pairs: DataFrame, silver: DataFrame) -> DataFrame:
    return predict(model, add_pair_features(pairs, silver)).drop("agreement")

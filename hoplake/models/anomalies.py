"""Anomaly ranking for listings that pass all validation rules but are outliers in their country.

Each listing is mapped to a few coarse categorical features, such as its postal code pattern or map
tile. The model is the frequency of each feature value per country. A value's ``surprise`` is the
log2 ratio of the country's most frequent value's count to its own count. A listing's score is the
sum over its features, so every score is explainable.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    struct,
    substring_index,
    trim,
    upper,
    when,
)

from hoplake.functions.text import character_shape, is_filled, web_host
from hoplake.operators.groups import (
    rank_in_group,
    find_duplicate_keys,
    with_group_aggregates,
)
from hoplake.operators.joins import join_lookup
from hoplake.plans.listings import LISTING_CHECKS, UNKNOWN, VALUE_CHECKS
from hoplake.plans.maps import COORDINATES, is_located
from hoplake.sources.scratch import materialize

TILE_DEGREES = 10

_LISTING_COLUMNS = ("country", "id", "name")
_FEATURE_KEYS = ("country", "trait")


def _feature_columns() -> dict[str, Column]:
    def text_pattern(name: str) -> Column:
        masked = regexp_replace(trim(name), r"[\p{L}\p{M}]++(?: [\p{L}\p{M}]++)*+", "A")
        return regexp_replace(masked, "[0-9]+", "9")

    tile = [floor(col(name) / TILE_DEGREES) * TILE_DEGREES for name in COORDINATES]
    has_coordinates = isnotnull("valid_latitude") & isnotnull("valid_longitude")
    tld = coalesce(substring_index(web_host("website_url"), ".", -1), lit("no host"))
    return {
        "name_length": F.pow(lit(2), ceil(log2(length("name")))).cast("long"),
        "name_symbols": regexp_replace("name", r"[\p{L}\p{M}\p{Nd} .,&'-]+", ""),
        "address_form": text_pattern("valid_address"),
        "city_form": text_pattern("city"),
        "postal_code_form": character_shape("postal_code"),
        "phone_digits": regexp_count("phone", lit("[0-9]")),
        "website_domain": when(is_filled("website_url"), tld),
        "province_is_state": upper("state_province") == col("state"),
        "map_tile": when(is_located(), concat_ws(",", *tile)).when(
            has_coordinates, "off the map"
        ),
    }


def filter_valid_listings(silver: DataFrame) -> DataFrame:
    """Return rows with a known country that pass the duplicate, null and value checks."""
    rules = [*LISTING_CHECKS.rules.values(), *VALUE_CHECKS.rules.values()]
    is_valid = reduce(
        and_, (~rule.is_broken(col(rule.column)).eqNullSafe(True) for rule in rules)
    )
    candidates = silver.filter(is_valid & (col("country") != UNKNOWN))
    return join_lookup(
        candidates, find_duplicate_keys(silver, ["id"]), ["id"], "left_anti"
    )


def extract_features(listings: DataFrame) -> DataFrame:
    """Return each listing's ``country``, ``id`` and ``name``, and one string column per feature."""
    feature_columns = [
        coalesce(value.cast("string"), lit("missing")).alias(name)
        for name, value in _feature_columns().items()
    ]
    return listings.select(*_LISTING_COLUMNS, *feature_columns)


def _unpivot_features(features: DataFrame) -> DataFrame:
    return features.unpivot(list(_LISTING_COLUMNS), None, "trait", "value")


def fit_frequency_model(features: DataFrame) -> DataFrame:
    """Compute the ``surprise`` of every observed value per country and feature."""
    counts = materialize(
        _unpivot_features(features).groupBy(*_FEATURE_KEYS, "value").count()
    )
    counts_with_max = with_group_aggregates(
        counts, _FEATURE_KEYS, {"commonest": F.max("count")}
    )
    return counts_with_max.select(
        *_FEATURE_KEYS, "value", expr("log2(commonest / count) AS surprise")
    )


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the ``anomaly_score`` of each listing that ``model`` was fitted on.

    The result includes the feature and value that contribute most to the score.
    """
    contributions = join_lookup(
        _unpivot_features(features), model, [*_FEATURE_KEYS, "value"]
    )
    top_contributor = F.max(struct("surprise", "trait", "value"))
    # Sum as decimals so the result does not depend on row order.
    total = F.sum(col("surprise").cast("decimal(12, 9)"))
    return contributions.groupBy(*_LISTING_COLUMNS).agg(
        F.round(total, 3).cast("double").alias("anomaly_score"),
        top_contributor["trait"].alias("oddest_trait"),
        top_contributor["value"].alias("oddest_value"),
    )


def rank_anomalies(silver: DataFrame, review_pct: float) -> DataFrame:
    """Score valid listings and assign an ``anomaly_rank`` per country, highest score first.

    The top ``review_pct`` percent per country are flagged ``for_review``, unless they score zero.
    """
    features = materialize(extract_features(filter_valid_listings(silver)))
    scored = score(features, fit_frequency_model(features))
    ranked = rank_in_group(
        scored, ["country"], [desc("anomaly_score"), "id"], "anomaly_rank"
    )
    is_top_ranked = col("anomaly_rank") <= ceil(col("group_size") * review_pct / 100)
    has_positive_score = col("anomaly_score") > 0
    return ranked.withColumn("for_review", is_top_ranked & has_positive_score).drop(
        "group_size"
    )

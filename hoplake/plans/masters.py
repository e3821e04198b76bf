"""Build master records from listings that reviews have confirmed as the same business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from hoplake.functions.text import is_present
from hoplake.operators.components import connected_components
from hoplake.operators.joins import join_lookup, join_salted
from hoplake.schemas import TOWN
from hoplake.sources.scratch import materialize

_PAIR_ID_COLUMNS = ("left_id", "right_id")
# Fields whose master values are selected independently. The three town fields are selected as a unit.
_INDEPENDENT_FIELDS = ("name", "brewery_type", "phone", "website_url")


def get_latest_verdicts(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the latest ``is_same`` verdict per pair of distinct ids in ``silver``, smaller id first."""
    verdicts = (
        reviews.filter("is_same IS NOT NULL AND left_id != right_id")
        .groupBy(
            least(*_PAIR_ID_COLUMNS).alias("left_id"),
            greatest(*_PAIR_ID_COLUMNS).alias("right_id"),
        )
        .agg(max_by("is_same", "review_id").alias("is_same"))
    )
    verdicts = materialize(verdicts)
    reviewed_ids = verdicts.select(explode(array(*_PAIR_ID_COLUMNS))).distinct()
    orphan_ids = materialize(reviewed_ids.subtract(silver.select("id").distinct()))
    for id_column in _PAIR_ID_COLUMNS:
        verdicts = join_lookup(
            verdicts, orphan_ids.toDF(id_column), [id_column], "left_anti"
        )
    return verdicts


def assign_business_ids(verdicts: DataFrame, silver: DataFrame) -> DataFrame:
    """Map each ``id`` to a ``business_id``: the minimum id in its component of confirmed matches."""
    components = connected_components(
        verdicts.filter("is_same").select(*_PAIR_ID_COLUMNS)
    )
    ids = (
        silver.select("id")
        .distinct()
        .join(components.withColumnRenamed("node", "id"), "id", "left")
    )
    return ids.select("id", coalesce("component", "id").alias("business_id"))


def build_master_records(
    businesses: DataFrame, verdicts: DataFrame, silver: DataFrame
) -> DataFrame:
    """Build one row per business, setting each field to the value shared by the most ids.

    Ties are broken by most recent ingestion, then by smallest value. ``disputed`` flags businesses
    that contain a pair of ids reviewed as a non-match.
    """
    non_matches = verdicts.filter("NOT is_same")
    for id_column in _PAIR_ID_COLUMNS:
        non_matches = join_salted(
            non_matches,
            businesses.toDF(id_column, f"{id_column}_business"),
            [id_column],
        )
    disputes = non_matches.filter("left_id_business = right_id_business").selectExpr(
        "left_id_business AS business_id", "true AS disputed"
    )
    return (
        businesses.groupBy("business_id")
        .agg(count("*").alias("id_count"))
        .join(disputes.distinct(), "business_id", "left")
        .fillna(False, "disputed")
        .join(_select_most_common_values(businesses, silver), "business_id")
    )


def _select_most_common_values(businesses: DataFrame, silver: DataFrame) -> DataFrame:
    def build_candidate(field: str, *columns: str) -> Column:
        is_blank = (~is_present(columns[-1])).alias("is_blank")
        return struct(
            lit(field).alias("field"), is_blank, array(*columns).alias("value")
        )

    def select_top_value(field: str, is_eligible: Column) -> Column:
        sort_key = struct("is_blank", -col("ids"), -col("latest"), "value")
        return F.min(when((col("field") == field) & is_eligible, sort_key))["value"]

    candidates = array(
        *(build_candidate(field, field) for field in _INDEPENDENT_FIELDS),
        build_candidate("town", *TOWN),
    )
    candidate_keys = ["field", "is_blank", "value"]
    values_per_id = (
        silver.select("id", "ingestion_timestamp", inline(candidates))
        .groupBy("id", *candidate_keys)
        .agg(unix_micros(F.max("ingestion_timestamp")).alias("latest"))
    )
    value_counts = (
        join_salted(materialize(values_per_id), businesses, ["id"])
        .groupBy("business_id", *candidate_keys)
        .agg(count("*").alias("ids"), F.max("latest").alias("latest"))
    )
    field_aggs = [
        select_top_value(field, ~col("is_blank"))[0].alias(field)
        for field in _INDEPENDENT_FIELDS
    ]
    town_aggs = [
        select_top_value("town", lit(True))[index].alias(name)
        for index, name in enumerate(TOWN)
    ]
    return value_counts.groupBy("business_id").agg(*field_aggs, *town_aggs)

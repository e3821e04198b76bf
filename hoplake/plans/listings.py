"""The rules for brewery listings that every job and report shares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    posexplode,
    size,
    sort_array,
    struct,
)

from hoplake.functions.columns import ColumnOrName, as_column
from hoplake.functions.text import is_present
from hoplake.operators.cleaning import CleaningRules, clean
from hoplake.operators.validation import Checks, matches, one_of, within

UNKNOWN = "UNKNOWN"

# The long form of a postal code: five digits, a hyphen and four digits.
LONG_POSTAL_CODE = "[0-9]{5}-[0-9]{4}"

# The kinds of brewery that the directory documents, as cleaning spells them.
BREWERY_TYPES = (
    "BAR",
    "BREWPUB",
    "CLOSED",
    "CONTRACT",
    "LARGE",
    "MICRO",
    "NANO",
    "PLANNING",
    "PROPRIETOR",
    "REGIONAL",
    "TAPROOM",
)

# How a raw listing becomes a cleaned one.
LISTING_RULES = CleaningRules(
    required=("id", "name"),
    trimmed=(
        "name",
        "brewery_type",
        "city",
        "state_province",
        "postal_code",
        "country",
        "phone",
        "website_url",
        "state",
        "street",
    ),
    upper_cased=("brewery_type", "country", "state"),
    defaults={"country": UNKNOWN, "state": UNKNOWN},
    flags={"fl_valid_postal_code": ("postal_code", LONG_POSTAL_CODE)},
    decimals={"valid_longitude": "longitude", "valid_latitude": "latitude"},
    first_of={"valid_address": ("address_1", "street", "address_2", "address_3")},
)

# The standard quality checks on listings.
LISTING_CHECKS = Checks(
    unique_keys=("id",), not_null=("id", "name", "country", "state", "brewery_type")
)

# Checks on the values that cleaning lets through unexamined.
VALUE_CHECKS = Checks(
    values=(
        one_of("brewery_type", BREWERY_TYPES),
        matches("id", r"[!-~]+"),
        matches("phone", r"[-+(). ]*(?:[0-9][-(). ]*){7,15}"),
        matches("website_url", r"(?i)https?://[!-~]+"),
        within("valid_latitude", -90, 90),
        within("valid_longitude", -180, 180),
    )
)


def clean_listings(bronze: DataFrame) -> DataFrame:
    """Raw listings as the cleaned layer stores them. Columns that go unused cost nothing."""
    return clean(bronze, LISTING_RULES)


def is_known(place: ColumnOrName) -> Column:
    """A cleaned country or state names a place: it is neither missing nor ``UNKNOWN``."""
    return is_present(place) & (as_column(place) != UNKNOWN)


def build_load_calendar(bronze: DataFrame) -> DataFrame:
    """One row per ``ingestion_date`` with its ``row_count`` and its place among the load dates.

    ``load_no`` counts from 0 up to ``loads`` - 1; the other columns describe the neighbouring load
    dates. With at most one row per calendar day it is always safe to broadcast.
    """
    per_date = bronze.groupBy("ingestion_date").agg(count("*").alias("row_count"))
    ordered = per_date.agg(sort_array(collect_list(struct("*"))).alias("dates"))
    previous, following = (get("dates", col("load_no") + step) for step in (-1, 1))
    return ordered.select("dates", posexplode("dates").alias("load_no", "load")).select(
        "load.*",
        "load_no",
        size("dates").alias("loads"),
        previous["ingestion_date"].alias("previous_date"),
        previous["row_count"].alias("previous_row_count"),
        following["ingestion_date"].alias("next_date"),
    )

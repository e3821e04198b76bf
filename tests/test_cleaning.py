"""Tests for cleaning rules and schema conformance on generic, non-brewery tables."""

from dataclasses import replace

from pyspark.sql.types import StructType

from hoplake.operators.cleaning import (
    CleaningRules,
    clean,
    measure_rule_impact,
    get_rejected_rows,
)
from hoplake.operators.conform import conform_to_schema
from tests.support import create_df, collect_sorted_tuples

RULES = CleaningRules(
    required=["key"],
    trimmed=["key", "place", "second"],
    upper_cased=["place"],
    defaults={"place": "NOWHERE"},
    flags={"has_digit": ("first", "[0-9]")},
    first_of={"line": ["first", "second"]},
)
SCHEMA = "key string, place string, first string, second string"
ROWS = [
    (" a ", " straße\t ", " x1 ", "y"),
    ("b", None, None, " y "),
    (" ", "  ", "", "y"),
    ("", "dropped", None, None),
    (None, "dropped", None, None),
]


def test_checks_required_columns_before_trimming_and_derives_columns_after(spark):
    cleaned_df = clean(create_df(spark, SCHEMA, ROWS), RULES)

    assert collect_sorted_tuples(cleaned_df, "key", "place", "has_digit", "line") == [
        ("", None, False, ""),
        ("a", "STRASSE\t", True, " x1 "),
        ("b", "NOWHERE", None, "y"),
    ]


def test_blank_as_missing_fills_blank_values_with_default(spark):
    cleaned_df = clean(
        create_df(spark, SCHEMA, ROWS), replace(RULES, blank_as_missing=True)
    )

    assert collect_sorted_tuples(cleaned_df, "place") == [
        ("NOWHERE",),
        ("NOWHERE",),
        ("STRASSE\t",),
    ]


def test_rejected_rows_match_rows_dropped_by_cleaning(spark):
    rejected_df = get_rejected_rows(create_df(spark, SCHEMA, ROWS), RULES)

    assert collect_sorted_tuples(rejected_df, "key", "place", "reason") == [
        (None, "dropped", "null_key"),
        ("", "dropped", "empty_key"),
    ]


def test_empty_rules_leave_rows_unchanged(spark):
    df = create_df(spark, SCHEMA, ROWS)

    assert collect_sorted_tuples(clean(df, CleaningRules())) == collect_sorted_tuples(
        df
    )
    assert get_rejected_rows(df, CleaningRules()).isEmpty()


def test_rule_impact_is_measured_on_retained_rows(spark):
    assert collect_sorted_tuples(
        measure_rule_impact(create_df(spark, SCHEMA, ROWS), RULES)
    ) == [
        ("key", 3, 2, 1, 0, 0),
        ("place", 3, 2, 1, 1, 1),
        ("second", 3, 1, 0, 0, 0),
    ]


def test_conform_matches_names_case_sensitively_and_casts_to_string(spark):
    raw_df = spark.sql(
        "SELECT 'other' AS Phone, true AS phone, 12 AS id, array(1, 2) AS tags, 0 AS `extra.x`"
    )
    schema = StructType.fromDDL("id string, name string, phone string, tags string")

    conformed_df = conform_to_schema(raw_df, schema)

    assert conformed_df.dtypes == [(name, "string") for name in schema.names]
    assert collect_sorted_tuples(conformed_df) == [("12", None, "true", "[1,2]")]

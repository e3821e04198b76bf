"""Test queries on small synthetic tables using hand-computed results instead of reference code."""

from datetime import date

import pytest

from hoplake.queries import catalog
from tests import awkward_tables
from tests.support import make_listing, collect_sorted_tuples


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            catalog()[name](spark, awkward_tables.write(tmp_path, tables))
        )

    return run_query


def test_rollup_distinguishes_null_values_from_subtotals(query):
    rows = [
        make_listing("a", city="Aby"),
        make_listing("a", city="Aby"),
        make_listing("b", brewery_type=None),
    ]

    assert query("gold_rollup", silver_listings=rows) == [
        ("city", False, "A", "X", None, None, 1, 1),
        ("city", False, "A", "X", "Aby", "MICRO", 2, 1),
        ("city", True, "A", "X", None, None, 1, 1),
        ("city", True, "A", "X", "Aby", None, 2, 1),
        ("country", False, "A", None, None, None, 1, 1),
        ("country", False, "A", None, None, "MICRO", 2, 1),
        ("country", True, "A", None, None, None, 3, 2),
        ("state", False, "A", "X", None, None, 1, 1),
        ("state", False, "A", "X", None, "MICRO", 2, 1),
        ("state", True, "A", "X", None, None, 3, 2),
        ("world", False, None, None, None, None, 1, 1),
        ("world", False, None, None, None, "MICRO", 2, 1),
        ("world", True, None, None, None, None, 3, 2),
    ]


def test_reconciliation_compares_distinct_cleaned_values_from_latest_load(query):
    bronze = [
        make_listing("stale", 1),
        make_listing("new", 2),
        make_listing("nameless", 2, name=""),
    ]
    bronze += [
        make_listing("same", 2, brewery_type=" micro"),
        make_listing("same", 2),
        make_listing("split", 2),
    ]
    silver = [
        make_listing("stale"),
        make_listing("same"),
        make_listing("split"),
        make_listing("split", city="Aby"),
    ]

    assert query(
        "layer_reconciliation", bronze_listings=bronze, silver_listings=silver
    ) == [
        ("new", 1, 0, "only_bronze"),
        ("same", 2, 1, "agrees"),
        ("split", 1, 2, "differs"),
        ("stale", 0, 1, "only_silver"),
    ]


def test_detects_changes_between_consecutive_load_dates(query):
    rows = [make_listing("a", 1), make_listing("b", 1), make_listing("c", 1)]
    rows += [
        make_listing("a", 5),
        make_listing("a", 5),
        make_listing("b", 5, name="Elk Ales ", city=""),
    ]
    rows += [
        make_listing("a", 6),
        make_listing("a", 6, phone="1"),
        make_listing("c", 6),
        make_listing("", 6),
    ]
    jan_1, jan_5, jan_6 = (date(2024, 1, day) for day in (1, 5, 6))

    assert query("load_changes", bronze_listings=rows) == [
        (jan_5, jan_1, "b", "changed", "name,city"),
        (jan_5, jan_1, "c", "removed", None),
        (jan_6, jan_5, "a", "changed", "phone"),
        (jan_6, jan_5, "b", "removed", None),
        (jan_6, jan_5, "c", "added", None),
    ]


def test_master_record_uses_most_frequent_values_across_ids(query):
    silver = [make_listing("a", name="Old", phone="")] * 3 + [
        make_listing("alone", name="", city="")
    ]
    silver += [
        make_listing("b", name="New", phone="2"),
        make_listing("c", 9, name="New", phone="3"),
    ]
    silver += [make_listing("c", name="", state=None, city="Aby")]
    decisions = [
        ("b", "a", True),
        ("b", "c", False),
        ("c", "b", True),
        ("b", "c", None),
    ]
    decisions += [
        ("a", "c", False),
        ("c", "unlisted", True),
        ("unlisted", "alone", True),
    ]
    columns = ("review_id", "left_id", "right_id", "is_same")
    reviews = [
        dict(zip(columns, (review_id, *decision)))
        for review_id, decision in enumerate(decisions)
    ]

    assert query("master_listings", silver_listings=silver, match_reviews=reviews) == [
        ("a", 3, True, "New", "MICRO", "3", None, "A", None, "Aby"),
        ("alone", 1, False, None, "MICRO", None, None, "A", "X", ""),
    ]

"""Compare each exact-result query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from hoplake.operators import joins
from hoplake.queries import catalog, sql
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = catalog()[name](spark, data_dir)

    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql.load_statement(name)))


@pytest.mark.parametrize(
    "name",
    [
        "brewery_districts",
        "coordinate_outliers",
        "duplicate_clusters",
        "fill_unknown_state",
        "gold_rollup",
        "nearest_breweries",
        "postal_code_conflicts",
        "verdict_conflicts",
    ],
)
def test_hot_key_code_paths_match_reference_sql(spark, awkward_dir, hot_keys, name):
    result_df = catalog()[name](spark, awkward_dir)

    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, sql.load_statement(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_ingest",
        "bronze_ingest_capped",
        "duplicate_id_groups",
        "page_folder_scan",
    ],
)
def test_lookups_above_broadcast_limit_match_reference_sql(
    spark, awkward_dir, hot_keys, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BITMAP_BITS", 16)

    result_df = catalog()[name](spark, awkward_dir)

    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, sql.load_statement(name))
    )

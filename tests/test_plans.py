"""Tests for physical plans: scan counts, predicate pushdown, column pruning and shuffles."""

import re

import pytest
from pyspark.sql.functions import lit

from hoplake.jobs.bronze import records_to_load
from hoplake.operators import joins
from hoplake.plans.listings import clean_listings
from hoplake.queries import catalog
from hoplake.session import settings
from hoplake.sources.tables import BRONZE_LISTINGS, FETCH_RUNS, LISTING_PAGES


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("address_components", 0),
        ("best_known_record", 1),
        ("cleaning_impact", 1),
        ("contact_coverage", 1),
        ("gold_top_groups", 1),
        ("silver_run_counters", 1),
        ("approx_frequent_values", 2),
        ("bronze_column_profile", 2),
        ("gold_statistics", 2),
        ("listing_moves", 2),
        ("page_overlaps", 2),
        ("page_schema_drift", 2),
        ("quality_regressions", 2),
        ("quality_value_checks", 1),
        ("validate_composite_key", 2),
    ],
)
def test_report_scans_once_and_runs_in_the_jvm(spark, sample_dir, name, shuffles):
    plan = get_physical_plan(catalog()[name](spark, sample_dir))

    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= shuffles
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(
        clean_listings(BRONZE_LISTINGS.read(spark, sample_dir)).select("state")
    )

    assert "PushedFilters: [IsNotNull(id), Not(EqualTo(id,))" in plan
    assert "ReadSchema: struct<id:string,name:string,state:string>" in plan
    assert "Exchange" not in plan


def test_page_bodies_are_parsed_once_and_never_shuffled(spark, sample_dir):
    plan = get_physical_plan(catalog()["fetch_run_audit"](spark, sample_dir))

    assert plan.count("from_json") == 1
    assert "body" not in plan[: plan.rindex("Exchange")]


@pytest.mark.parametrize("cap", [None, 1], ids=["whole", "capped"])
def test_ingest_above_broadcast_limit_does_not_shuffle_page_bodies(
    spark, sample_dir, monkeypatch, cap
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    source_dfs = LISTING_PAGES.read(spark, sample_dir), FETCH_RUNS.read(
        spark, sample_dir
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df, audit = records_to_load(*source_dfs, cap and lit(cap))
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            downstream_plan, _, scan_plan = get_physical_plan(records_df).partition(
                "FileScan"
            )

    assert audit.used > joins.MAX_BROADCAST_ROWS and audit.superseded
    assert (
        "Exchange" not in downstream_plan and "body" not in scan_plan.partition("\n")[2]
    )
    pushed_filters = scan_plan.splitlines()[0].partition("PushedFilters")[2]
    assert (
        "(http_status,200)" in pushed_filters
        and "GreaterThanOrEqual(run_id" in pushed_filters
    )

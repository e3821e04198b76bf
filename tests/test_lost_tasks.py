"""Check that Spark task retries do not change stored rows or job reports."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hoplake.jobs.bronze import ingest, write_shards
from hoplake.jobs.gold import count_listings
from hoplake.jobs.merge import merge_loads
from hoplake.sources.scratch import materialize_and_count
from hoplake.sources.tables import (
    BRONZE_LISTINGS,
    FETCH_RUNS,
    LISTING_PAGES,
    SILVER_LISTINGS,
)
from tests.support import collect_sorted_tuples


def fail_each_task_once(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure that the test brings about")

    return df.mapInArrow(yield_then_fail_once, df.schema)


JOBS = {
    "ingest": (
        LISTING_PAGES,
        lambda df, runs_df, path: ingest(df, runs_df, path, max_records=9),
    ),
    "shards": (
        BRONZE_LISTINGS,
        lambda df, _, path: collect_sorted_tuples(write_shards(df, path, 4)),
    ),
    "merge": (
        BRONZE_LISTINGS,
        lambda df, _, path: collect_sorted_tuples(merge_loads(df, path)),
    ),
    "count": (
        SILVER_LISTINGS,
        lambda df, _, path: count_listings(df, path, date(2024, 1, 1)),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_job_output(spark, awkward_dir, tmp_path, name):
    source, job = JOBS[name]
    df = source.read(spark, awkward_dir)
    runs_df = FETCH_RUNS.read(spark, awkward_dir)
    baseline_path = f"{tmp_path}/calm"
    retried_path = f"{tmp_path}/troubled"

    assert job(fail_each_task_once(df), runs_df, retried_path) == job(
        df, runs_df, baseline_path
    )
    assert collect_sorted_tuples(
        spark.read.parquet(retried_path)
    ) == collect_sorted_tuples(spark.read.parquet(baseline_path))


def test_task_retries_do_not_double_count_rows(spark):
    materialized_df, count = materialize_and_count(
        fail_each_task_once(spark.range(100, numPartitions=2))
    )

    assert count == materialized_df.count() == 100

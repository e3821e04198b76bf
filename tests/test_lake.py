"""Test the pipeline from landed pages to all four layers: reports, reruns, retries and restarts."""

import json
from datetime import UTC, date, datetime

import pytest

from hoplake import schemas
from hoplake.jobs import lake
from hoplake.jobs.bronze import IngestReport, ingest
from hoplake.jobs.lake import LakePaths, StepFailed, run_lake
from hoplake.jobs.silver import CleaningReport, clean_layer
from hoplake.sources import layers
from hoplake.sources.layers import Overwrite
from tests.support import (
    InjectedFailure,
    create_df,
    make_listing,
    list_parquet_files,
    collect_sorted_tuples,
)

RUN_DATE = date(2024, 2, 1)
PREVIOUS_NIGHT = datetime(2024, 1, 31, 23, 50, tzinfo=UTC)
MORNING = datetime(2024, 2, 1, 6, tzinfo=UTC)


def make_page_body(*ids: str | None) -> str:
    defaults = {
        "name": "Elk Ales",
        "brewery_type": " micro",
        "country": "a",
        "city": "Aby",
    }
    return json.dumps([defaults | {"id": listing_id} for listing_id in ids])


@pytest.fixture
def landed(spark):
    # Synthetic responses; one is deliberately truncated.
    responses = [
        (1, 1, 1, MORNING, 200, make_page_body("old")),
        (2, 2, 2, MORNING, 200, make_page_body("c", None)),
        (3, 2, 1, MORNING, 200, make_page_body("superseded")),
        (4, 2, 1, MORNING, 200, make_page_body("a", "b", "a")),
        (5, 2, 1, MORNING, 200, make_page_body("cut off")[:-2]),
        (6, 2, 3, MORNING, 503, "[]"),
        (7, 99, 1, MORNING, 500, None),
    ]
    runs = [(1, PREVIOUS_NIGHT, None), (2, MORNING, None)]
    return create_df(spark, schemas.RESPONSES, responses), create_df(
        spark, schemas.FETCH_RUNS, runs
    )


@pytest.fixture
def paths(tmp_path):
    return LakePaths.under(str(tmp_path / "lake"))


def read_all_layers(spark, paths: LakePaths) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_tuples(
            getattr(layers, f"{name}_layer")(spark, path).read()
        )
        for name, path in vars(paths).items()
    }


def inject_count_failures(monkeypatch, times: int) -> list[Exception]:
    """Make the first ``times`` attempts of the count step fail after writing its layer."""
    pending_failures = [InjectedFailure() for _ in range(times)]
    original_count_listings = lake.count_listings

    def flaky_count_listings(*args):
        report = original_count_listings(*args)
        if pending_failures:
            raise pending_failures.pop()
        return report

    monkeypatch.setattr(lake, "count_listings", flaky_count_listings)
    return pending_failures


def test_run_reports_each_step_and_is_idempotent(spark, landed, paths):
    reports = run_lake(*landed, paths, RUN_DATE)
    first_run_rows = read_all_layers(spark, paths)

    assert reports["ingest"] == IngestReport(
        loaded=6, failed=1, malformed=1, superseded=1
    )
    assert reports["clean"] == CleaningReport(rows_read=5, rows_kept=4)
    count_report = reports["count"]
    assert (
        count_report.groups,
        count_report.total_breweries,
        count_report.with_website,
    ) == (1, 4, 0)
    assert count_report.largest == [(1, "MICRO", "A", "UNKNOWN", "Aby", 4)]
    assert reports["check"][0] == ("duplicates", "id", 1, 4, 25.0)
    assert first_run_rows["gold"] == [("MICRO", "A", "UNKNOWN", "Aby", 4, RUN_DATE)]

    run_lake(*landed, paths, RUN_DATE)
    assert read_all_layers(spark, paths) == first_run_rows


def test_max_records_applies_per_run_in_page_order(spark, landed, paths):
    ingest(*landed, paths.bronze, max_records=4)

    bronze_df = layers.bronze_layer(spark, paths.bronze).read()
    assert collect_sorted_tuples(bronze_df, "id", "ingestion_date") == [
        *[(listing_id, RUN_DATE) for listing_id in "aabc"],
        ("old", PREVIOUS_NIGHT.date()),
    ]


def test_dynamic_overwrite_preserves_historical_counts_and_metrics(
    spark, landed, paths
):
    responses_df, runs_df = landed
    for run_id, run_date in [(1, PREVIOUS_NIGHT.date()), (2, RUN_DATE)]:
        run_df = runs_df.filter(runs_df.run_id == run_id)
        run_lake(responses_df, run_df, paths, run_date, overwrite=Overwrite.DYNAMIC)

    rows_by_layer = read_all_layers(spark, paths)
    assert [row[-2:] for row in rows_by_layer["gold"]] == [
        (1, PREVIOUS_NIGHT.date()),
        (4, RUN_DATE),
    ]
    assert (len(rows_by_layer["bronze"]), len(rows_by_layer["quality"])) == (6, 12)


def test_clean_layer_prunes_earlier_date_partitions(spark, paths):
    bronze_df = create_df(
        spark,
        schemas.BRONZE,
        [make_listing("early", day=14), make_listing("due", day=15)],
    )
    layers.bronze_layer(spark, paths.bronze).write(bronze_df)
    for file in list_parquet_files(f"{paths.bronze}/ingestion_date=2024-01-14"):
        file.write_text("Made unreadable for the test.")

    assert clean_layer(
        spark, paths.bronze, paths.silver, date(2024, 1, 15)
    ) == CleaningReport(1, 1)


def test_step_is_retried_after_transient_failure(landed, paths, monkeypatch):
    pending_failures = inject_count_failures(monkeypatch, times=1)

    assert tuple(run_lake(*landed, paths, RUN_DATE)) == lake.STEPS
    assert not pending_failures


def test_run_resumes_from_failed_step(spark, landed, paths, tmp_path, monkeypatch):
    baseline_paths = LakePaths.under(str(tmp_path / "unbroken"))
    run_lake(*landed, baseline_paths, RUN_DATE)
    inject_count_failures(monkeypatch, times=2)

    with pytest.raises(StepFailed) as exc_info:
        run_lake(*landed, paths, RUN_DATE)
    completed_step_files = list_parquet_files(paths.bronze) | list_parquet_files(
        paths.silver
    )
    assert exc_info.value.step == "count"
    assert not list_parquet_files(paths.quality)

    reports = run_lake(*landed, paths, progress_path=exc_info.value.progress_path)

    assert list(reports) == ["count", "check"]
    assert (
        list_parquet_files(paths.bronze) | list_parquet_files(paths.silver)
        == completed_step_files
    )
    assert read_all_layers(spark, paths) == read_all_layers(spark, baseline_paths)


def test_single_step_run_is_blocked_by_upstream_failure(landed, paths, monkeypatch):
    inject_count_failures(monkeypatch, times=1)
    with pytest.raises(StepFailed) as exc_info:
        run_lake(*landed, paths, RUN_DATE, retries=0)

    with pytest.raises(StepFailed, match="'count'"):
        run_lake(
            *landed, paths, progress_path=exc_info.value.progress_path, steps=["check"]
        )

    assert not list_parquet_files(paths.quality)


def test_progress_path_cannot_be_reused_for_another_run_date(landed, paths, tmp_path):
    progress_path = str(tmp_path / "progress")
    reports = run_lake(
        *landed, paths, RUN_DATE, progress_path=progress_path, steps=["ingest"]
    )

    assert list(reports) == ["ingest"]
    with pytest.raises(ValueError, match="2024-02-01"):
        run_lake(*landed, paths, PREVIOUS_NIGHT.date(), progress_path=progress_path)


def test_rejects_unknown_step(landed, paths):
    with pytest.raises(ValueError, match="polish"):
        run_lake(*landed, paths, RUN_DATE, steps=["polish"])

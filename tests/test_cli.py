"""Tests for the CLI, run against the shared test Spark session."""

from datetime import date
from pathlib import Path

import pytest

from hoplake import cli, schemas
from hoplake.jobs.history import history_table
from hoplake.jobs.star_schema import StarSchema
from hoplake.queries import catalog
from hoplake.sources.layers import bronze_layer, gold_layer, quality_layer, silver_layer
from hoplake.sources.page_files import MalformedPagesError
from hoplake.streaming.listings import daily_counts_layer
from tests.support import create_df, make_listing, collect_sorted_tuples


@pytest.fixture
def hoplake(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_runs_selected_steps_with_merge_and_compaction(
    spark, hoplake, awkward_dir, tmp_path
):
    lake_dir = tmp_path / "lake"
    silver_dir = tmp_path / "elsewhere"
    run_args = [
        "run",
        "--data",
        awkward_dir,
        "--lake",
        lake_dir,
        "--silver",
        silver_dir,
        "--retries",
        0,
    ]
    run_args += [
        "--run-date",
        "2024-02-02",
        "--runs-since",
        "2024-02-01",
        "--max-records",
        10,
    ]

    hoplake(*run_args, "--steps", "ingest", "clean")
    assert [layer.name for layer in lake_dir.iterdir()] == ["bronze"]
    batch_counts_df = (
        bronze_layer(spark, f"{lake_dir}/bronze")
        .read()
        .groupBy("ingestion_timestamp")
        .count()
    )
    assert collect_sorted_tuples(batch_counts_df, "count") == [(10,)] * 4

    hoplake("merge", "--bronze", lake_dir / "bronze", "--silver", silver_dir)
    hoplake("compact", "silver", silver_dir, "--rows-per-file", 2)
    hoplake(*run_args, "--steps", "check")

    duplicate_metrics_df = (
        quality_layer(spark, f"{lake_dir}/quality")
        .read()
        .filter("metric = 'duplicates'")
    )
    silver_count = silver_layer(spark, str(silver_dir)).read().count()
    assert collect_sorted_tuples(
        duplicate_metrics_df, "invalid_count", "total_count"
    ) == [(0, silver_count)]


@pytest.fixture
def raw(spark, tmp_path) -> str:
    """Write three bronze batches of one listing, the last with a null type, and return the path."""
    rows = [
        make_listing("a", 1),
        make_listing("a", 2, name="Renamed"),
        make_listing("a", 3, brewery_type=None),
    ]
    layer = bronze_layer(spark, str(tmp_path / "bronze"))
    layer.write(create_df(spark, schemas.BRONZE, rows))
    return layer.path


def test_batches_passing_quality_gate_are_aggregated_and_versioned(
    spark, hoplake, raw, tmp_path
):
    published_dir, quarantine_dir, gold_dir, history_dir = (
        f"{tmp_path}/{name}" for name in "abcd"
    )

    hoplake(
        "gate",
        "--bronze",
        raw,
        "--published",
        published_dir,
        "--quarantine",
        quarantine_dir,
    )
    hoplake(
        "backfill",
        "gold",
        "--bronze",
        published_dir,
        "--output",
        gold_dir,
        "--until",
        "2024-01-01",
    )
    hoplake("history", "--bronze", published_dir, "--output", history_dir)

    assert collect_sorted_tuples(
        gold_layer(spark, gold_dir).read(), "ingestion_date"
    ) == [(date(2024, 1, 1),)]
    versions_df = history_table(spark, history_dir).read()
    assert collect_sorted_tuples(versions_df, "version_no", "name") == [
        (1, "Elk Ales"),
        (2, "Renamed"),
    ]


def test_builds_star_schema_then_expires_and_erases_records(
    spark, hoplake, raw, tmp_path
):
    date_args = ["--run-date", "2024-01-03"]
    (tmp_path / "ids.txt").write_text(" A\n")

    hoplake(
        "star", "--bronze", raw, "--output", tmp_path / "star", "--since", "2024-01-03"
    )
    hoplake(
        "expire",
        "--bronze",
        raw,
        "--archive",
        tmp_path / "archive",
        "--keep-days",
        1,
        *date_args,
    )
    assert bronze_layer(spark, raw).read().count() == 2
    hoplake("erase", "--ids", tmp_path / "ids.txt", "--lake", tmp_path, *date_args)

    assert StarSchema(spark, f"{tmp_path}/star").facts.read().count() == 1
    assert bronze_layer(spark, raw).read().isEmpty()


def test_stream_computes_daily_counts_from_bronze(spark, hoplake, raw, tmp_path):
    output_dir = f"{tmp_path}/counts"
    checkpoint_dir = f"{tmp_path}/checkpoint"

    hoplake(
        "stream",
        "counts",
        "--input",
        raw,
        "--output",
        output_dir,
        "--checkpoint",
        checkpoint_dir,
    )

    counts = collect_sorted_tuples(
        daily_counts_layer(spark, output_dir).read(), "ingestion_date", "breweries_qty"
    )
    assert counts == [(date(2024, 1, day), 1) for day in (1, 2, 3)]


def test_loading_page_files_preserves_other_date_partitions(
    spark, hoplake, raw, tmp_path
):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "page-1.json").write_text('[{"id": "b"}]')
    # Synthetic page with deliberately truncated JSON.
    (pages_dir / "page-2.json").write_text('[{"id": "c')
    load_args = [
        "load",
        "--pages",
        pages_dir,
        "--bronze",
        raw,
        "--loaded-at",
        "2024-01-04T00:00Z",
    ]

    with pytest.raises(MalformedPagesError):
        hoplake(*load_args, "--strict")
    hoplake(*load_args)

    assert collect_sorted_tuples(bronze_layer(spark, raw).read(), "id") == [
        ("a",)
    ] * 3 + [("b",)]


def test_query_accepts_parameters_and_writes_result(
    spark, hoplake, awkward_dir, tmp_path
):
    output_dir = tmp_path / "result"
    parameters = ["table=fetch_runs", "unique_keys=", "not_null=run_id,max_records"]

    hoplake(
        *[
            "query",
            "validate_composite_key",
            "--data",
            awkward_dir,
            "--output",
            output_dir,
        ],
        *[f"--param={parameter}" for parameter in parameters],
    )

    result_df = spark.read.parquet(str(output_dir))
    assert collect_sorted_tuples(result_df, "column_or_keys", "invalid_count") == [
        ("max_records", 1),
        ("run_id", 0),
    ]


def test_query_rejects_unknown_parameter(hoplake, awkward_dir):
    with pytest.raises(SystemExit, match="limit"):
        hoplake("query", "gold_top_groups", "--data", awkward_dir, "--param", "top=3")


def test_all_queries_are_listed_in_cli_and_readme(hoplake, capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")

    hoplake("queries")

    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == catalog().keys()
    assert all(
        f"| `{name}` | {summary} |" in readme for name, summary in summaries.items()
    )


def test_query_description_includes_parameters(hoplake, capsys):
    hoplake("queries", "load_drift")

    assert "--param columns=brewery_type,country,state" in capsys.readouterr().out

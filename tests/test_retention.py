"""Tests for expiry and erasure: deleted rows, untouched files and recovery from interrupted runs."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoplake import schemas
from hoplake.jobs.gold import count_listings
from hoplake.jobs.lake import LakePaths
from hoplake.jobs.retention import ErasureIncomplete, erase_listings, expire_loads
from hoplake.operators import joins
from hoplake.queries.retention import lake_erase_listings
from hoplake.sources.layers import Layer, bronze_layer, gold_layer, silver_layer
from tests.support import (
    InjectedFailure,
    create_df,
    interrupted_publishing,
    make_listing,
    list_parquet_files,
    collect_sorted_tuples,
)

RUN_DATE = date(2024, 1, 10)


def test_retried_expiry_archives_latest_rows_exactly_once(spark, tmp_path, monkeypatch):
    def inject_failure(*_):
        raise InjectedFailure

    layer, archive = (
        bronze_layer(spark, str(tmp_path / name)) for name in ("bronze", "archive")
    )
    id_day_pairs = [
        ("gone", 1),
        ("gone", 2),
        ("gone", 2),
        ("stays", 2),
        ("", 2),
        ("stays", 3),
    ]
    layer.write(
        create_df(spark, schemas.BRONZE, [make_listing(*row) for row in id_day_pairs])
    )
    retained_files = list_parquet_files(f"{layer.path}/ingestion_date=2024-01-03")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Layer, "clear_partitions", inject_failure)
        expire_loads(spark, layer.path, archive.path, RUN_DATE, 7)

    assert expire_loads(spark, layer.path, archive.path, RUN_DATE, 7) == 0
    layer.append(create_df(spark, schemas.BRONZE, [make_listing("late", 2)]))
    assert expire_loads(spark, layer.path, archive.path, RUN_DATE, 7) == 1

    assert list_parquet_files(layer.path) == retained_files
    assert collect_sorted_tuples(archive.read(), "id") == [
        ("gone",),
        ("gone",),
        ("late",),
    ]


@pytest.fixture
def lake(spark, tmp_path) -> LakePaths:
    paths = LakePaths.under(str(tmp_path))
    rows = [
        make_listing("goes", 1, state="ALONE"),
        make_listing(" GOES", 2),
        make_listing("stays", 2),
    ]
    rows += [make_listing(" ", 3, state="APART")]
    bronze_layer(spark, paths.bronze).write(create_df(spark, schemas.BRONZE, rows))
    silver_layer(spark, paths.silver).write(create_df(spark, schemas.SILVER, rows))
    count_listings(create_df(spark, schemas.SILVER, rows), paths.gold, RUN_DATE)
    return paths


def erase_test_listings(spark, lake: LakePaths) -> None:
    erase_listings(
        create_df(spark, "id string", [("Goes ",), (" ",), (None,)]), lake, RUN_DATE
    )


def test_retried_erasure_removes_only_target_rows_and_is_idempotent(
    spark, lake, tmp_path
):
    unaffected_files = {
        file
        for file in list_parquet_files(tmp_path)
        if file.parent.name[-3:] in ("ART", "-03")
    }
    with pytest.raises(InjectedFailure), interrupted_publishing():
        erase_test_listings(spark, lake)

    erase_test_listings(spark, lake)

    files = list_parquet_files(tmp_path)
    tables = [pq.ParquetFile(file).read().to_pydict() for file in files]
    assert {listing_id for table in tables for listing_id in table.get("id", [])} == {
        "stays",
        " ",
    }
    assert len(unaffected_files) == 2 and unaffected_files < files
    counts = collect_sorted_tuples(
        gold_layer(spark, lake.gold).read(), "state", "breweries_qty"
    )
    assert counts == [("APART", 1), ("X", 1)]
    erase_test_listings(spark, lake)
    assert list_parquet_files(tmp_path) == files


def test_erasure_removes_archived_rows(spark, lake, tmp_path):
    archive_path = str(tmp_path / "archive")
    ids_df = create_df(spark, "id string", [("goes",)])
    assert expire_loads(spark, lake.bronze, archive_path, RUN_DATE, 7) == 3
    with pytest.raises(FileNotFoundError, match="mistyped"):
        erase_listings(ids_df, lake, RUN_DATE, [str(tmp_path / "mistyped")])

    erase_listings(ids_df, lake, RUN_DATE, [archive_path])

    assert collect_sorted_tuples(bronze_layer(spark, archive_path).read(), "id") == [
        ("stays",)
    ]


def test_erasure_reports_staging_data_left_by_another_job(spark, lake):
    silver = silver_layer(spark, lake.silver)
    with pytest.raises(InjectedFailure), silver.staged(silver.read()):
        raise InjectedFailure

    with pytest.raises(ErasureIncomplete, match="silver_staging"):
        erase_test_listings(spark, lake)

    assert collect_sorted_tuples(silver.read(), "id") == [(" ",), ("stays",)]


def test_before_and_after_counts_reuse_erasure_scans(spark, sample_dir, monkeypatch):
    read_counts, original_read = Counter(), Layer.read

    def read_and_count(layer: Layer):
        read_counts[Path(layer.path).name] += 1
        return original_read(layer)

    monkeypatch.setattr(Layer, "read", read_and_count)

    result_df = lake_erase_listings(spark, sample_dir)

    assert result_df.filter("rows_after < rows_before").count()
    # Both layers are scanned for matches and read back; silver also feeds the initial gold counts.
    assert (read_counts["bronze"], read_counts["silver"]) == (2, 3)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_erasure_report_counts_duplicates_nulls_and_unmatched_partitions(
    spark, tmp_path, hot_keys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    paths = LakePaths.under(str(tmp_path))
    rows = [make_listing("goes", 1, state="ALONE")] * 6 + [
        make_listing(None, 2, state=None)
    ] * 6
    rows += [
        make_listing(" GOES", 2, state=""),
        make_listing("", 3),
        make_listing("stays", 3),
    ]
    bronze_layer(spark, paths.bronze).write(create_df(spark, schemas.BRONZE, rows))
    silver_layer(spark, paths.silver).write(create_df(spark, schemas.SILVER, rows))
    count_listings(silver_layer(spark, paths.silver).read(), paths.gold, RUN_DATE)
    ids_df = create_df(spark, "id string", [("goes",), ("Goes ",), ("",), (None,)])

    report = erase_listings(ids_df, paths, RUN_DATE)

    assert [
        (ingestion_date.day, n)
        for ingestion_date, n in collect_sorted_tuples(report.bronze_before)
    ] == [(1, 6), (2, 7), (3, 2)]
    expected_before = [(None, 7), ("ALONE", 6), ("X", 2)]
    expected_after = [(None, 6), ("X", 2)]
    assert (
        collect_sorted_tuples(report.silver_before, "state", "rows") == expected_before
    )
    assert (
        collect_sorted_tuples(report.gold_before, "state", "breweries_qty")
        == expected_before
    )
    assert (
        collect_sorted_tuples(report.silver_after, "state", "breweries_qty")
        == expected_after
    )
    assert (
        collect_sorted_tuples(
            gold_layer(spark, paths.gold).read(), "state", "breweries_qty"
        )
        == expected_after
    )


@pytest.mark.parametrize(
    "states", [["ALONE", "APART"], ["ALONE", "APART", "X", "X", None]]
)
def test_erasure_reconciles_gold_counts_with_missing_or_extra_groups(
    spark, lake, states
):
    rows = [make_listing("any", state=state) for state in states]
    count_listings(create_df(spark, schemas.SILVER, rows), lake.gold, RUN_DATE)

    erase_listings(create_df(spark, "id string", []), lake, RUN_DATE)

    counts = collect_sorted_tuples(
        gold_layer(spark, lake.gold).read(), "state", "breweries_qty"
    )
    assert counts == [("ALONE", 1), ("APART", 1), ("X", 2)]

"""Test maintenance jobs: merge, compaction, running counts, backfills and the quality gate."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from hoplake import schemas
from hoplake.jobs.compaction import compact, partition_sizes
from hoplake.jobs.gold import backfill_counts, count_listings
from hoplake.jobs.merge import merge_loads
from hoplake.jobs.quality import backfill_metrics, gate_loads
from hoplake.jobs.running_counts import RunningCounts
from hoplake.sources.folders import Folder
from hoplake.sources.layers import bronze_layer, silver_layer
from tests.support import (
    InjectedFailure,
    create_df,
    interrupted_publishing,
    make_listing,
    list_parquet_files,
    collect_sorted_tuples,
)


@pytest.fixture
def layer(spark, tmp_path):
    return silver_layer(spark, str(tmp_path / "silver"))


def bronze(spark, *rows: dict):
    return create_df(spark, schemas.BRONZE, list(rows))


def silver(spark, *rows: dict):
    return create_df(spark, schemas.SILVER, list(rows))


class TestMerge:
    @pytest.fixture(autouse=True)
    def stored(self, spark, layer):
        state_by_id = {"stays": "X", "moves": "X", "apart": "Y", "alone": "Z"}
        layer.write(
            silver(
                spark,
                *[
                    make_listing(key, 10, state=state)
                    for key, state in state_by_id.items()
                ],
            )
        )

    def test_upserts_latest_row_and_preserves_other_partitions(self, spark, layer):
        unaffected_files = list_parquet_files(f"{layer.path}/country=A/state=Y")
        updates_df = bronze(
            spark,
            make_listing("moves", 11, state="w ", latitude="1.5"),
            make_listing("stays", 10, name="Tied with the stored row"),
            make_listing("apart", 9, name="Late and older"),
            make_listing("new", 1),
        )

        actions_df = merge_loads(updates_df, layer.path)

        assert collect_sorted_tuples(actions_df) == [
            ("moves", "updated"),
            ("new", "inserted"),
        ]
        assert collect_sorted_tuples(
            layer.read(), "id", "state", "name", "valid_latitude"
        ) == [
            ("alone", "Z", "Elk Ales", None),
            ("apart", "Y", "Elk Ales", None),
            ("moves", "W", "Elk Ales", 1.5),
            ("new", "X", "Elk Ales", None),
            ("stays", "X", "Elk Ales", None),
        ]
        assert unaffected_files < list_parquet_files(layer.path)

        files_before_rerun = list_parquet_files(layer.path)
        assert merge_loads(updates_df, layer.path).isEmpty()
        assert list_parquet_files(layer.path) == files_before_rerun

    def test_clears_partition_when_its_last_listing_moves(self, spark, layer):
        unaffected_files = list_parquet_files(layer.path) - list_parquet_files(
            f"{layer.path}/country=A/state=Z"
        )

        merge_loads(bronze(spark, make_listing("alone", 11, state=" ")), layer.path)

        assert unaffected_files < list_parquet_files(layer.path)
        assert collect_sorted_tuples(layer.read(), "id", "state") == [
            ("alone", None),
            ("apart", "Y"),
            ("moves", "X"),
            ("stays", "X"),
        ]

    def test_stages_only_affected_partitions(self, spark, layer):
        with pytest.raises(InjectedFailure), interrupted_publishing():
            merge_loads(bronze(spark, make_listing("moves", 11, state="W")), layer.path)

        staged_df = spark.read.parquet(f"{layer.path}_staging/*/rows")
        assert collect_sorted_tuples(staged_df, "id", "state") == [
            ("moves", "W"),
            ("stays", "X"),
        ]

    @pytest.mark.parametrize("mover", ["moves", "alone"])
    def test_interrupted_merge_can_be_retried(self, spark, layer, mover):
        updates_df = bronze(spark, make_listing(mover, 11, state="Y"))
        expected = dict(collect_sorted_tuples(layer.read(), "id", "state")) | {
            mover: "Y"
        }
        with pytest.raises(InjectedFailure), interrupted_publishing():
            merge_loads(updates_df, layer.path)

        merge_loads(updates_df, layer.path)

        assert collect_sorted_tuples(layer.read(), "id", "state") == sorted(
            expected.items()
        )


class TestCompaction:
    @pytest.fixture(autouse=True)
    def fragmented(self, spark, layer):
        for row_count, state in [
            (7, "X"),
            (9, "X"),
            (31, "X"),
            (2, None),
            (3, None),
            (10, "TIDY"),
        ]:
            df = silver(
                spark,
                *[make_listing(str(n % 5), state=state) for n in range(row_count)],
            )
            df.coalesce(1).write.parquet(layer.path, "append", list(layer.partition_by))

    def test_minimizes_files_per_partition_within_row_limit(self, layer):
        rows = collect_sorted_tuples(layer.read())
        unaffected_files = list_parquet_files(f"{layer.path}/country=A/state=TIDY")

        assert compact(layer, rows_per_file=10) == 52

        expected_sizes = [("A", None, 5, 1), ("A", "TIDY", 10, 1), ("A", "X", 47, 5)]
        assert collect_sorted_tuples(partition_sizes(layer)) == expected_sizes
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in list_parquet_files(layer.path)
            )
            == 10
        )
        assert collect_sorted_tuples(layer.read()) == rows
        assert unaffected_files < list_parquet_files(layer.path)
        assert compact(layer, rows_per_file=10) == 0

    def test_interrupted_compaction_can_be_retried_without_data_loss(self, layer):
        rows = collect_sorted_tuples(layer.read())
        with pytest.raises(InjectedFailure), interrupted_publishing():
            compact(layer, rows_per_file=10)

        compact(layer, rows_per_file=10)

        assert collect_sorted_tuples(layer.read()) == rows
        assert len(list_parquet_files(layer.path)) == 7


class TestRunningCounts:
    @pytest.fixture
    def running(self, spark, tmp_path):
        counts = RunningCounts(spark, str(tmp_path / "counts"))
        counts.apply(
            silver(
                spark,
                make_listing("a", 5),
                make_listing("b", 5),
                make_listing("c", 5, state=None),
            )
        )
        return counts

    def test_moving_listings_between_groups_is_idempotent(self, spark, running):
        updates_df = silver(
            spark,
            make_listing("c", 6),
            make_listing("a", 4, state="OLD"),
            make_listing("d", state="Y"),
        )

        for _ in range(2):
            running.apply(updates_df)
            assert collect_sorted_tuples(running.read(), "state", "breweries_qty") == [
                ("X", 3),
                ("Y", 1),
            ]

    def test_small_load_does_not_rewrite_stored_ids(self, spark, running, tmp_path):
        running.apply(silver(spark, *[make_listing(str(n)) for n in range(500)]))
        running.apply(silver(spark, make_listing("a", 6)))
        base_file = max(
            list_parquet_files(tmp_path),
            key=lambda file: pq.read_metadata(file).num_rows,
        )
        files_before = list_parquet_files(tmp_path)

        running.apply(
            silver(spark, *[make_listing(str(n), 9, state="Y") for n in range(5)])
        )

        new_files = list_parquet_files(tmp_path) - files_before
        assert (
            base_file.exists()
            and sum(pq.read_metadata(file).num_rows for file in new_files) < 20
        )
        assert collect_sorted_tuples(running.read(), "state", "breweries_qty") == [
            (None, 1),
            ("X", 497),
            ("Y", 5),
        ]

    def test_interrupted_update_preserves_previous_counts(
        self, spark, running, monkeypatch
    ):
        def raise_injected_failure(*_):
            raise InjectedFailure

        updates_df = silver(spark, make_listing("c", 6))
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(Folder, "mark", raise_injected_failure)
            running.apply(updates_df)
        assert collect_sorted_tuples(running.read(), "state", "breweries_qty") == [
            (None, 1),
            ("X", 2),
        ]

        running.apply(updates_df)
        assert collect_sorted_tuples(running.read(), "state", "breweries_qty") == [
            ("X", 3)
        ]


def test_counts_are_stored_in_descending_order(spark, tmp_path):
    counts_by_city = {"Aby": 2, "Bru": 5, "Cel": 1, "Dov": 3}
    rows = [
        make_listing("a", city=city)
        for city, count in counts_by_city.items()
        for _ in range(count)
    ]

    count_listings(silver(spark, *rows), str(tmp_path), date(2024, 1, 31))

    (file,) = list_parquet_files(tmp_path)
    assert pq.read_table(file)["breweries_qty"].to_pylist() == [5, 3, 2, 1]


@pytest.mark.parametrize(
    ("backfill", "columns"),
    [
        (backfill_counts, ("ingestion_date", "breweries_qty")),
        (backfill_metrics, ("created_at", "total_count")),
    ],
)
def test_repeated_backfill_overwrites_only_target_date(
    spark, tmp_path, backfill, columns
):
    backfill(bronze(spark, make_listing("a", 1), make_listing("a", 2)), str(tmp_path))

    layer = backfill(
        bronze(spark, make_listing("a", 2), make_listing("b", 2)), str(tmp_path)
    )

    assert set(collect_sorted_tuples(layer.read(), *columns)) == {
        (date(2024, 1, 1), 1),
        (date(2024, 1, 2), 2),
    }


def test_quality_gate_publishes_or_quarantines_entire_date_partitions(spark, tmp_path):
    passing_load = [make_listing(str(n), 1, name="Elk" if n else "") for n in range(10)]
    failing_load = [
        make_listing(str(n), 2, brewery_type="BAR" if n else None) for n in range(9)
    ]
    published_path = str(tmp_path / "published")
    quarantine_path = str(tmp_path / "quarantine")

    results_df = gate_loads(
        bronze(spark, *passing_load, *failing_load), published_path, quarantine_path
    )

    assert collect_sorted_tuples(results_df, "published", "published_rows") == [
        (False, 0),
        (True, 10),
    ]
    assert collect_sorted_tuples(
        bronze_layer(spark, published_path).read()
    ) == collect_sorted_tuples(bronze(spark, *passing_load))
    assert collect_sorted_tuples(
        bronze_layer(spark, quarantine_path).read()
    ) == collect_sorted_tuples(bronze(spark, *failing_load))


def test_backfill_removes_counts_for_date_with_no_valid_rows(spark, tmp_path):
    backfill_counts(
        bronze(spark, make_listing("a", 1), make_listing("a", 2)), str(tmp_path)
    )

    layer = backfill_counts(bronze(spark, make_listing(None, 2)), str(tmp_path))

    assert collect_sorted_tuples(layer.read(), "ingestion_date") == [
        (date(2024, 1, 1),)
    ]


def test_quality_gate_moves_date_partition_when_result_changes(spark, tmp_path):
    valid_rows = [make_listing(str(n)) for n in range(10)]
    paths = str(tmp_path / "published"), str(tmp_path / "quarantine")

    def run_quality_gate(rows: list[dict]) -> list[int]:
        (result,) = gate_loads(bronze(spark, *rows), *paths).collect()
        return [
            result.published_rows,
            *(bronze_layer(spark, p).read().count() for p in paths),
        ]

    assert run_quality_gate(valid_rows) == [10, 10, 0]
    assert run_quality_gate([*valid_rows, *[make_listing(None)] * 5]) == [0, 0, 15]
    assert run_quality_gate(valid_rows) == [10, 10, 0]

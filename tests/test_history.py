"""Test the version history table and queries over much longer histories than the sample data."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from hoplake import schemas
from hoplake.jobs.history import (
    as_of,
    extend_history,
    follow_raw_layer,
    rebuild_history,
)
from hoplake.queries import catalog, sql
from hoplake.sources.layers import bronze_layer
from tests import awkward_tables
from tests.support import (
    InjectedFailure,
    assert_same_table,
    create_df,
    interrupted_publishing,
    make_listing,
    list_parquet_files,
    run_sql,
    table,
    collect_sorted_tuples,
)

NOON = {"ingestion_timestamp": datetime(2024, 1, 3, 12, tzinfo=UTC)}
LOADS = [
    [make_listing("a", 1), make_listing("b", 1), make_listing("gone", 1)],
    [make_listing("a", 2, name="Renamed"), make_listing("b", 2)],
    [make_listing("a", 3), make_listing("b", 3), make_listing("new", 3)],
    [
        make_listing("b", 3, city="Aby", **NOON),
        make_listing("b", 3, city="Bru", **NOON),
    ],
    [make_listing("a", 4)],
]


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory) -> str:
    """Write 150 load dates of synthetic listings with gaps, relocations and conflicting records."""
    rng = random.Random(9)
    rows = []
    for load_index in range(150):
        ingested_at = datetime(2023, 1, 1, tzinfo=UTC) + timedelta(
            days=2 * load_index + rng.randrange(2)
        )
        for listing_id in rng.choices("abcd", k=rng.choice([1, 6, 6, 6])):
            overrides = {
                "brewery_type": rng.choice(["micro"] * 9 + ["closed", None]),
                "country": "A" if listing_id < "d" else "B",
                "latitude": rng.choice(["10.0"] * 9 + ["10.001", "11.0", "0.0"]),
                "longitude": "0.0",
                "ingestion_timestamp": ingested_at,
                "ingestion_date": ingested_at.date(),
            }
            rows.append(make_listing(listing_id, **overrides))
    return awkward_tables.write(
        tmp_path_factory.mktemp("long"), {"bronze_listings": rows}
    )


@pytest.mark.parametrize(
    "name",
    [
        "gold_growth",
        "listing_history",
        "load_drift",
        "listing_moves",
        "listing_presence_spans",
        "load_changes",
        "load_volume_alarms",
        "quality_regressions",
        "type_transitions",
    ],
)
def test_query_matches_reference_sql(spark, long_history_dir, name):
    result_df = catalog()[name](spark, long_history_dir)

    assert_same_table(
        result_df.toArrow(), run_sql(long_history_dir, sql.load_statement(name))
    )


def bronze(spark, loads: list[list[dict]]):
    return create_df(spark, schemas.BRONZE, [row for load in loads for row in load])


@pytest.fixture(scope="module")
def whole_history(spark, tmp_path_factory):
    return rebuild_history(
        bronze(spark, LOADS), str(tmp_path_factory.mktemp("history"))
    )


def test_incremental_history_matches_full_rebuild(spark, tmp_path, whole_history):
    for load in LOADS:
        history = extend_history(bronze(spark, [load]), str(tmp_path / "history"))
    files_before = list_parquet_files(history.path)

    extend_history(bronze(spark, LOADS), history.path)

    assert collect_sorted_tuples(history.read()) == collect_sorted_tuples(
        whole_history.read()
    )
    assert list_parquet_files(history.path) == files_before


@pytest.mark.parametrize("covered", [0, 2])
def test_interrupted_extend_history_can_be_retried(
    spark, tmp_path, whole_history, covered
):
    history = rebuild_history(bronze(spark, LOADS[:covered]), str(tmp_path / "history"))
    with pytest.raises(InjectedFailure), interrupted_publishing():
        extend_history(bronze(spark, LOADS), history.path)

    extend_history(bronze(spark, LOADS), history.path)

    assert collect_sorted_tuples(history.read()) == collect_sorted_tuples(
        whole_history.read()
    )


def test_out_of_order_batches_produce_full_history(spark, tmp_path, awkward_dir):
    rows = table(awkward_dir, "bronze_listings")
    random.Random(4).shuffle(rows)

    for batch in (rows[0::3], rows[1::3], rows[2::3] + rows[0::6]):
        history = extend_history(bronze(spark, [batch]), str(tmp_path))

    expected = run_sql(awkward_dir, sql.load_statement("listing_history"))
    assert_same_table(history.read().drop("closed_on").toArrow(), expected)


def test_sync_includes_late_arriving_rows_and_skips_unchanged_partitions(
    spark, tmp_path, whole_history
):
    source_layer = bronze_layer(spark, str(tmp_path / "bronze"))
    source_layer.write(bronze(spark, [LOADS[0], LOADS[1][1:], LOADS[2][:2]]))
    history = follow_raw_layer(source_layer, str(tmp_path / "history"))
    for file in list_parquet_files(tmp_path):
        if file.parent.name in ("ingestion_date=2024-01-01", "seen_on=2024-01-01"):
            file.write_text("Made unreadable for the test.")
    source_layer.append(bronze(spark, [LOADS[1][:1], LOADS[2][2:], *LOADS[3:]]))

    follow_raw_layer(source_layer, history.path)

    assert collect_sorted_tuples(history.read()) == collect_sorted_tuples(
        whole_history.read()
    )


def test_extend_history_writes_only_changed_listings(spark, tmp_path):
    history = rebuild_history(
        bronze(spark, [[make_listing(str(n)) for n in range(200)]]), str(tmp_path)
    )
    files_before = list_parquet_files(tmp_path)
    load = [
        make_listing(str(n), 2, name="Elk Ales" if n % 100 else "Renamed")
        for n in range(200)
    ]

    extend_history(bronze(spark, [load]), history.path)

    assert files_before < list_parquet_files(tmp_path)
    assert spark.read.parquet(f"{history.path}/part-1").count() == 4
    assert history.read().count() == 202


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        (datetime(2023, 12, 31, tzinfo=UTC), {}),
        (datetime(2024, 1, 2, 23, tzinfo=UTC), {"a": 2, "b": 1, "gone": 1}),
        (datetime(2024, 1, 3, tzinfo=UTC), {"a": 3, "b": 1, "gone": 1, "new": 1}),
    ],
)
def test_as_of_uses_inclusive_start_and_exclusive_end(whole_history, moment, expected):
    assert collect_sorted_tuples(
        as_of(whole_history, moment), "id", "version_no"
    ) == list(expected.items())

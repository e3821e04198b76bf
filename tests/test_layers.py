"""Test layer reads, writes, overwrites and recovery from interrupted rewrites."""

import pytest
from pyspark.sql.functions import col, lit

from hoplake import schemas
from hoplake.sources.layers import Overwrite, UnfinishedRewriteError, silver_layer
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


def silver(spark, *rows: dict):
    return create_df(spark, schemas.SILVER, list(rows))


def test_empty_layer_is_readable(spark, layer):
    assert layer.write(silver(spark)) == 0
    assert layer.read().isEmpty()
    assert layer.read().schema == schemas.SILVER


@pytest.mark.parametrize(
    "states", [["01", "1", "2.50"], ["A/B=C: 50% O'Q", "SÃO\tX", "..", "*"]]
)
def test_partition_values_round_trip_as_strings(spark, layer, states):
    layer.write(
        silver(
            spark, *[make_listing("a", state=state) for state in [*states, "", None]]
        )
    )

    assert collect_sorted_tuples(layer.read(), "state") == [
        (state,) for state in [None, None, *sorted(states)]
    ]


def test_static_overwrite_replaces_all_existing_rows(spark, layer):
    layer.write(
        silver(spark, make_listing("old", state="X"), make_listing("old", state="Y"))
    )

    layer.write(silver(spark, make_listing("new", state="X")))

    assert collect_sorted_tuples(layer.read(), "id", "state") == [("new", "X")]


def test_append_preserves_existing_rows(spark, layer):
    for listing_id in ("old", "new"):
        assert layer.append(silver(spark, make_listing(listing_id))) == 1

    assert collect_sorted_tuples(layer.read(), "id") == [("new",), ("old",)]


def test_dynamic_overwrite_preserves_files_in_other_partitions(spark, layer):
    layer.write(
        silver(spark, *[make_listing("old", state=state) for state in ("X", "Y", None)])
    )
    unaffected_files = list_parquet_files(f"{layer.path}/country=A/state=Y")

    layer.write(
        silver(spark, make_listing("new"), make_listing("new", state=None)),
        Overwrite.DYNAMIC,
    )

    assert collect_sorted_tuples(layer.read(), "id", "state") == [
        ("new", None),
        ("new", "X"),
        ("old", "Y"),
    ]
    assert unaffected_files < list_parquet_files(layer.path)


def test_replace_partitions_clears_only_targets_even_with_special_characters(
    spark, layer
):
    cleared_states = ["01", "A/B=C: 50% O'Q \\ ${x}", "..", "*", "?", None]
    unaffected_rows = [
        make_listing("a", country="B"),
        *(make_listing("a", state=s) for s in ("1", "A", "null")),
    ]
    layer.write(silver(spark, *unaffected_rows))
    unaffected_files = list_parquet_files(layer.path)
    layer.append(
        silver(
            spark, *[make_listing("a", state=state) for state in ["X", *cleared_states]]
        )
    )
    target_partitions_df = silver(
        spark,
        *[make_listing("b", state=state) for state in ["X", "ABSENT", *cleared_states]],
    )

    assert (
        layer.replace_partitions(
            silver(spark, make_listing("new")), target_partitions_df
        )
        == 1
    )

    assert collect_sorted_tuples(layer.read()) == collect_sorted_tuples(
        silver(spark, make_listing("new"), *unaffected_rows)
    )
    assert unaffected_files < list_parquet_files(layer.path)


def test_writes_one_file_per_small_partition_regardless_of_input_partitioning(
    spark, layer
):
    rows = [make_listing(str(number), state="XYZ"[number % 3]) for number in range(90)]

    layer.write(silver(spark, *rows).repartition(8))

    assert len(list_parquet_files(layer.path)) == 3


def test_partition_filters_prune_other_partitions(spark, layer):
    layer.write(
        silver(
            spark,
            make_listing("a"),
            make_listing("b", state=None),
            make_listing("c", country="B"),
        )
    )
    for file in list_parquet_files(f"{layer.path}/country=B"):
        file.write_text("Made unreadable for the test.")
    target_partitions_df = silver(spark, make_listing("other", state=None))

    assert collect_sorted_tuples(layer.read().filter(col("country") == "A"), "id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_tuples(
        layer.in_partitions(layer.read(), target_partitions_df), "id"
    ) == [("b",)]
    assert layer.read().filter(col("country") == "ABSENT").isEmpty()


def test_write_rejects_schema_mismatch_before_overwriting(spark, layer):
    layer.write(silver(spark, make_listing("old")))

    with pytest.raises(TypeError, match="valid_latitude:double"):
        layer.write(
            silver(spark, make_listing("new")).withColumn("valid_latitude", lit("1.5"))
        )

    assert collect_sorted_tuples(layer.read(), "id") == [("old",)]


def test_interrupted_rewrite_blocks_reads_until_recovered(spark, layer):
    layer.write(silver(spark, make_listing("a"), make_listing("b", state="Y")))
    renamed_df = layer.read().filter("state = 'X'").withColumn("name", lit("Renamed"))

    with pytest.raises(InjectedFailure), interrupted_publishing(), layer.staged(
        renamed_df
    ) as staged:
        staged.publish(staged.rows)

    with pytest.raises(UnfinishedRewriteError):
        layer.read()
    layer.prepare()
    assert collect_sorted_tuples(layer.read(), "id", "name") == [
        ("a", "Renamed"),
        ("b", "Elk Ales"),
    ]


def test_recovered_rewrite_is_not_replayed_over_later_writes(spark, layer):
    layer.write(silver(spark, make_listing("old")))
    with pytest.raises(InjectedFailure), interrupted_publishing(), layer.staged(
        layer.read()
    ) as staged:
        staged.publish(staged.rows)

    layer.write(silver(spark, make_listing("new")))
    layer.prepare()

    assert collect_sorted_tuples(layer.read(), "id") == [("new",)]

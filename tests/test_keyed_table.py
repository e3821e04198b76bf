"""Test KeyedTable upserts, using a dictionary as the reference model."""

import random

import pytest
from pyspark.sql.types import IntegerType

from hoplake.schemas import schema
from hoplake.sources.keyed_table import KeyedTable
from tests.support import (
    InjectedFailure,
    create_df,
    interrupted_publishing,
    collect_sorted_tuples,
)

SCHEMA = schema(key=IntegerType(), value=IntegerType())


@pytest.fixture
def stored(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))


def test_upserts_bound_part_count_and_keep_previous_snapshot_readable(
    spark, stored, tmp_path
):
    rng, expected = random.Random(3), {}
    for batch_index, batch_size in enumerate([100, 1, 0, 10, 1, 1, 30, 2, 150]):
        snapshot_df = stored.read()
        expected_snapshot = sorted(expected.items())
        updates = dict.fromkeys(rng.sample(range(200), batch_size), batch_index)

        stored.upsert(create_df(spark, SCHEMA, list(updates.items())))

        expected |= updates
        assert collect_sorted_tuples(snapshot_df) == expected_snapshot
    assert collect_sorted_tuples(stored.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("part-*"))) <= 5


def test_interrupted_or_replayed_upsert_leaves_table_unchanged(spark, stored):
    stored.upsert(create_df(spark, SCHEMA, [(1, 1), (1, 2), (2, 1)]), version=4)

    stored.upsert(create_df(spark, SCHEMA, [(1, 9)]), version=4)
    with pytest.raises(InjectedFailure), interrupted_publishing():
        stored.upsert(create_df(spark, SCHEMA, [(2, 9)]))
    assert collect_sorted_tuples(stored.read()) == [(1, 1), (1, 2), (2, 1)]

    stored.upsert(create_df(spark, SCHEMA, [(1, 9)]))
    assert collect_sorted_tuples(stored.read()) == [(1, 9), (2, 1)]

"""Tests for storing intermediate results in the session's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from hoplake.sources.scratch import (
    CHECKPOINT_DIR,
    materialize_and_count,
    new_path,
    shared_root,
)


def make_fake_session(master: str, **settings: str):
    """Return a SparkSession stub, since the tests cannot start a real cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_new_paths_are_unique_and_under_the_checkpoint_directory():
    session = make_fake_session("yarn", **{CHECKPOINT_DIR: "hdfs:///shared/"})

    first = new_path(session, "gold")
    second = new_path(session, "gold")

    assert first.startswith("hdfs:///shared/hoplake/gold-")
    assert first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_never_falls_back_to_a_local_directory(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_root(make_fake_session(master))


def test_materialized_rows_are_not_recomputed(spark):
    nondeterministic_df = spark.range(50).selectExpr(
        "java_method('java.util.UUID', 'randomUUID')"
    )

    materialized_df, count = materialize_and_count(nondeterministic_df)

    assert count == 50
    assert materialized_df.collect() == materialized_df.collect()


def test_shared_root_has_no_default_local_directory(monkeypatch):
    monkeypatch.setattr("hoplake.sources.scratch._local_folders", [])

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_root(make_fake_session("local[2]"))

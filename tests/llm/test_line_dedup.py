"""Test line deduplication and the sorted runs that store its line hashes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from hoplake.llm import line_runs, queries, sql
from hoplake.llm.line_dedup import drop_common_lines, drop_common_lines_of_batch
from hoplake.llm.line_runs import LineRuns
from hoplake.operators import joins
from hoplake.sources.folders import Folder
from tests.llm.support import create_documents_df
from tests.support import (
    InjectedFailure,
    assert_same_table,
    executed_plan,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def hashes(spark, doc_id: int, *values: int) -> DataFrame:
    return create_df(
        spark, "id long, high long, low long", [(doc_id, value, 0) for value in values]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.line_dedup(spark, sample_dir).toArrow()

    assert_same_table(result, run_sql(sample_dir, sql.LINE_DEDUP_SQL))
    assert sum(result["n_dropped"].to_pylist()) > 0


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_deduplicates_lines_in_edge_case_rows(spark, hot_keys, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rows = [
        (1, "own line\n\t MENU é \r\nab\n", "a", 7),
        (2, "menu é\nmenu é", "b", 7),
        (2, "menu é\nmenu é", "b", 7),
        (2, "other\nmenu é", "c", None),
        (3, "MENU É\nab\nrare", "d", 7),
        (4, None, None, 7),
        (5, "", "e", 7),
        (6, "menu é\nkept\n" * 30_000 + "ab\nrare", "f", 7),
        (None, "Menu é\nab", "g", 7),
        (2**63 - 1, "menu é\nlast\nMenu é", "h", 7),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, lines string, n_dropped int", rows
    )

    result_df = drop_common_lines(docs_df, min_length=4, min_documents=3, batches=2)

    assert result_df.columns == ["doc_id", "text", "lines", "n_dropped", "n_lines"]
    assert collect_sorted_tuples(result_df) == [
        (None, "ab", "g", 1, 2),
        (1, "own line\nab\n", "a", 1, 4),
        (2, "", "b", 2, 2),
        (2, "", "b", 2, 2),
        (2, "other", "c", 1, 2),
        (3, "MENU É\nab\nrare", "d", 0, 3),
        (4, None, None, 0, 1),
        (5, "", "e", 0, 1),
        (6, "kept\n" * 30_000 + "ab\nrare", "f", 30_000, 60_002),
        (2**63 - 1, "menu é\nlast\nMenu é", "h", 0, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents_df(spark, [])).isEmpty()


def test_incremental_dedup_counts_lines_from_earlier_batches(spark, tmp_path):
    def deduplicate_batch(batch_id: int, rows: list[tuple]) -> list[tuple]:
        docs_df = create_df(spark, "doc_id long, text string", rows)
        reopened_runs = LineRuns(spark, str(tmp_path / "our runs"))
        return collect_sorted_tuples(
            drop_common_lines_of_batch(docs_df, reopened_runs, batch_id, 3, 2),
            "doc_id",
            "text",
        )

    assert deduplicate_batch(0, [(1, "old")]) == [(1, "old")]
    assert deduplicate_batch(1, [(2, "old\nnew"), (3, "new\nold\nown")]) == [
        (2, ""),
        (3, "new\nown"),
    ]


def test_full_levels_are_compacted_and_replay_is_idempotent(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), runs_per_level=2)

    first_occurrences = [
        collect_sorted_tuples(
            runs.add(batch_id, hashes(spark, batch_id, 0, batch_id + 1))
        )
        for batch_id in range(5)
    ]

    assert first_occurrences == [
        [(0, 0, 0), (1, 0, 0)],
        [(2, 0, 1)],
        [(3, 0, 2)],
        [(4, 0, 3)],
        [(5, 0, 4)],
    ]
    assert [run[:3] for run in runs.live(4)] == [(0, 3, 2), (4, 4, 0)]
    assert len(runs.superseded()) == 6
    files_before_replay = set(Path(tmp_path).rglob("*"))
    assert (
        collect_sorted_tuples(runs.add(3, hashes(spark, 3, 0, 4)))
        == first_occurrences[3]
    )
    assert set(Path(tmp_path).rglob("*")) == files_before_replay
    assert collect_sorted_tuples(runs.common(4, min_documents=5)) == [(0, 0)]
    assert runs.common(4, min_documents=6).isEmpty()
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_uncommitted_run_is_ignored(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path))
    with mock.patch.object(Folder, "mark", side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        runs.add(1, hashes(spark, 1, 7))

    assert collect_sorted_tuples(runs.add(2, hashes(spark, 2, 7))) == [(7, 0, 2)]
    with pytest.raises(ValueError, match="does not follow"):
        runs.add(1, hashes(spark, 1, 7))


def test_runs_are_merged_without_shuffle_or_sort(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path))
    runs.add(0, hashes(spark, 1, *range(50)))

    with mock.patch.object(line_runs, "materialize", executed_plan):
        plan = runs.add(1, hashes(spark, 2, *range(90))) + runs.common_in_batch(1, 2)

    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Exchange" not in plan and "Sort [" not in plan

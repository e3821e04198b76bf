"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hoplake.jobs.compaction import compact
from hoplake.queries import sql
from hoplake.sources.layers import StreamOwnedLayerError, silver_layer
from hoplake.sources.tables import BRONZE_LISTINGS, LISTING_PAGES
from hoplake.streaming import layers, listings, monitors, sinks
from hoplake.streaming.sinks import await_streams
from tests.awkward_tables import SCHEMAS
from tests.support import (
    assert_same_table,
    interrupted_publishing,
    make_listing,
    list_parquet_files,
    run_sql,
    table,
    collect_sorted_tuples,
)


def ingest(responses, path, checkpoint):
    return layers.ingest(responses, path, f"{path}_unusable", checkpoint)


# Query name -> (source table, function that starts its streams, output layer factory).
STREAMS = {
    "stream_bronze_ingest": (LISTING_PAGES, ingest, layers.streamed_bronze_layer),
    "stream_silver_clean": (BRONZE_LISTINGS, layers.clean, silver_layer),
    "stream_gold_counts": (
        BRONZE_LISTINGS,
        listings.keep_daily_counts,
        listings.daily_counts_layer,
    ),
    "stream_latest_listing": (
        BRONZE_LISTINGS,
        listings.keep_latest_listings,
        listings.latest_listings_table,
    ),
    "stream_quality_report": (
        BRONZE_LISTINGS,
        monitors.keep_load_metrics,
        monitors.load_metrics_layer,
    ),
    "stream_fetch_health": (
        LISTING_PAGES,
        monitors.keep_fetch_health,
        monitors.fetch_health_layer,
    ),
}


class FileStreamHarness:
    """Run a streaming job over an input directory, reading one file per micro-batch."""

    def __init__(self, spark, root: Path, name: str):
        self.spark, self.root = spark, root
        self.source, self.job, layer_factory = STREAMS[name]
        self.layer = layer_factory(spark, str(root / "output"))
        (root / "input").mkdir()

    def arrive(self, rows: list[dict]) -> None:
        file = self.root / "input" / f"{len(list(self.root.glob('input/*')))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[self.source.name]), file)

    def run(self, **options) -> None:
        reader = self.spark.readStream.schema(self.source.schema).option(
            "maxFilesPerTrigger", 1
        )
        stream_df = reader.parquet(str(self.root / "input"))
        queries = self.job(
            stream_df, self.layer.path, str(self.root / "checkpoint"), **options
        )
        await_streams(*queries if isinstance(queries, tuple) else [queries])

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after writing the batch."""
        for commits_dir in self.root.glob("checkpoint/**/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, awkward_dir, tmp_path, name
):
    harness = FileStreamHarness(spark, tmp_path, name)
    rows = table(awkward_dir, harness.source.name)
    random.Random(1).shuffle(rows)

    harness.arrive(rows[0::3])
    harness.arrive(rows[1::3])
    harness.run()
    harness.forget_last_commit()
    harness.arrive(rows[2::3])
    harness.run()

    expected = run_sql(awkward_dir, sql.load_statement(name))
    assert_same_table(
        harness.layer.read().select(expected.column_names).toArrow(), expected
    )


def test_failed_and_malformed_responses_are_quarantined(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "stream_bronze_ingest")
    # Synthetic responses; one body is deliberately truncated.
    responses = [
        (200, '[{"id": "a"}]'),
        (200, '[{"id": "'),
        (500, "[]"),
        (None, None),
        (200, "[]"),
    ]
    defaults = {"run_id": 1, "page": 1, "fetched_at": datetime(2024, 2, 1, tzinfo=UTC)}
    harness.arrive(
        [
            defaults | {"fetch_id": fetch_id, "http_status": status, "body": body}
            for fetch_id, (status, body) in enumerate(responses)
        ]
    )

    harness.run()

    rejected_df = layers.unusable_layer(spark, f"{harness.layer.path}_unusable").read()
    reasons = dict(collect_sorted_tuples(rejected_df, "fetch_id", "reason"))
    assert reasons == {1: "malformed", 2: "failed", 3: "failed"}
    assert collect_sorted_tuples(harness.layer.read(), "fetch_id", "id") == [(0, "a")]


def test_interrupted_upsert_recovers_without_data_loss(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "stream_latest_listing")
    harness.arrive([make_listing("a", 5), make_listing("b", 5)])
    harness.run()
    harness.arrive(
        [
            make_listing("a", 6, name="Renamed"),
            make_listing("a", 4, name="Late and older"),
        ]
    )

    with pytest.raises(StreamingQueryException), interrupted_publishing():
        harness.run()
    harness.run()

    assert collect_sorted_tuples(harness.layer.read(), "id", "name", "times_seen") == [
        ("a", "Renamed", 3),
        ("b", "Elk Ales", 1),
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stream_gold_counts", ("ingestion_date", "breweries_qty")),
        ("stream_quality_report", ("day", "total_count")),
    ],
)
def test_watermark_drops_only_rows_beyond_max_lateness(spark, tmp_path, name, columns):
    harness = FileStreamHarness(spark, tmp_path, name)
    harness.arrive([make_listing("a", 1), make_listing("a", 19), make_listing("a", 20)])
    harness.run(max_lateness="3 days")

    harness.arrive([make_listing("b", 1), make_listing("b", 19)])
    harness.run(max_lateness="3 days")

    expected_counts = {date(2024, 1, 1): 1, date(2024, 1, 19): 2, date(2024, 1, 20): 1}
    assert set(collect_sorted_tuples(harness.layer.read(), *columns)) == set(
        expected_counts.items()
    )


def test_compaction_rejects_stream_owned_layer(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "stream_silver_clean")
    harness.arrive([make_listing("a")])
    harness.arrive([make_listing("b")])
    harness.run()

    with pytest.raises(StreamOwnedLayerError):
        compact(harness.layer, rows_per_file=10)

    assert collect_sorted_tuples(harness.layer.read(), "id") == [("a",), ("b",)]


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("stream_latest_listing", "output"),
        ("stream_quality_report", "checkpoint/notes"),
    ],
)
def test_small_batch_writes_one_file_per_directory(spark, tmp_path, name, folder):
    harness = FileStreamHarness(spark, tmp_path, name)
    harness.arrive([make_listing(str(i)) for i in range(100)] * 2)

    harness.run()

    assert len(list_parquet_files(tmp_path / folder)) == 1


def test_small_upsert_appends_delta_file_and_replay_is_idempotent(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "stream_latest_listing")
    harness.arrive([make_listing(str(i)) for i in range(200)])
    harness.arrive([make_listing("7", 2, name="Renamed"), make_listing("new", 2)])
    harness.run()
    files = list_parquet_files(harness.layer.path)

    harness.forget_last_commit()
    harness.run()

    assert list_parquet_files(harness.layer.path) == files
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [2, 200]
    assert harness.layer.read().count() == 201


def test_load_metrics_partials_omit_ids_and_are_not_reread_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "NOTES_PER_FOLD", 2)
    harness = FileStreamHarness(spark, tmp_path, "stream_quality_report")
    harness.arrive([make_listing(key) for key in "aabbcd"])
    harness.arrive([make_listing(key) for key in "accef"])
    harness.run()
    for file in list_parquet_files(tmp_path / "checkpoint/notes"):
        assert pq.read_metadata(file).num_rows == 1
        if file.parent.name != "note_no=3":
            file.write_text("Made unreadable for the test.")

    harness.forget_last_commit()
    harness.arrive([make_listing(key) for key in "acd"])
    harness.run()

    duplicates_df = harness.layer.read().filter("metric = 'duplicates'")
    assert collect_sorted_tuples(duplicates_df, "invalid_count", "total_count") == [
        (4, 14)
    ]

"""Exactly-once streaming sinks for layers.

Without an ``interval``, a query processes the available input and stops, and can be resumed from
its checkpoint later. With one, such as ``"1 minute"``, it keeps running at that trigger interval.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoplake.session import settings, settings_if_unset
from hoplake.sources.folders import Folder
from hoplake.sources.keyed_table import KeyedTable
from hoplake.sources.layers import Layer, Overwrite
from hoplake.streaming.state import get_state_store_config

Transform = Callable[[DataFrame], DataFrame]

NOTES_PER_FOLD = 8


def append_to(
    rows: DataFrame, layer: Layer, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to the layer. Readers see only the files of committed batches."""
    writer = _create_stream_writer(layer.declared_columns(rows), checkpoint, interval)
    return writer.format("parquet").partitionBy(*layer.partition_by).start(layer.path)


def upsert_into(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync the table with a streaming aggregation by upserting each batch's updated rows.

    The batch id is used as the table version, which makes batch replays idempotent.
    The table is therefore tied to this one checkpoint.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.version:
            raise RuntimeError(f"{table.path} is ahead of the checkpoint {checkpoint}")
        if batch_id == table.version:
            # The state store only commits a batch once all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    if table.version >= 0 and not Folder(table.spark, checkpoint).exists():
        raise RuntimeError(
            f"{table.path} was written under another checkpoint than {checkpoint}"
        )
    return _start_foreach_batch(aggregated_df, upsert_batch, checkpoint, interval)


def write_summary_stream(
    aggregated_df: DataFrame,
    layer: Layer,
    aggregate_batch: Transform,
    merge_partials: Transform,
    checkpoint: str,
    interval: str | None = None,
    finalize: Transform = lambda df: df,
) -> StreamingQuery:
    """Maintain a summary of a streaming aggregation in a layer partitioned by one date column.

    Spark cannot chain aggregations in update mode. Instead, ``aggregate_batch`` reduces each
    batch's updated rows to a partial aggregate, stored by date under the checkpoint.
    ``merge_partials`` combines partials into one with the same schema, which ``finalize`` converts
    to the layer's rows. Every few batches the merged result is saved as a snapshot that supersedes
    all earlier partials, so a batch reads only a few. A replayed batch overwrites only its own
    partials.
    """
    (date_col,) = layer.partition_by
    partials_path = f"{checkpoint}/notes"

    def list_paths_since_snapshot(date: object) -> list[str]:
        """List the date's partial aggregate paths, starting from its latest snapshot.

        Batch ``n`` writes its partial as ``note_no`` ``2 * n`` and any snapshot as ``2 * n + 1``.
        """
        folder = Folder(layer.spark, f"{partials_path}/{date_col}={date}")
        partial_ids = [int(name.removeprefix("note_no=")) for name in folder.names()]
        snapshot_id = max(
            (partial_id for partial_id in partial_ids if partial_id % 2), default=0
        )
        return [
            f"{folder.path}/note_no={partial_id}"
            for partial_id in partial_ids
            if partial_id >= snapshot_id
        ]

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        partials_df = aggregate_batch(batch_df).withColumn("note_no", lit(2 * batch_id))
        partials_layer = Layer(
            layer.spark, partials_path, partials_df.schema, (date_col, "note_no")
        )
        observed_df = partials_layer.rebalanced(partials_df).observe(
            observation, collect_set(date_col).alias("days")
        )
        if partials_layer.write(observed_df, Overwrite.DYNAMIC, rebalance=False):
            paths_per_date = list(
                map(list_paths_since_snapshot, observation.get["days"])
            )
            reader = layer.spark.read.schema(partials_layer.schema).option(
                "basePath", partials_path
            )
            totals_df = merge_partials(
                reader.parquet(*chain.from_iterable(paths_per_date))
            )
            layer.write(finalize(totals_df), Overwrite.DYNAMIC)
            if max(map(len, paths_per_date)) >= NOTES_PER_FOLD:
                snapshot_df = totals_df.withColumn("note_no", lit(2 * batch_id + 1))
                partials_layer.write(
                    snapshot_df.repartition(date_col),
                    Overwrite.DYNAMIC,
                    rebalance=False,
                )

    layer.prepare()
    return _start_foreach_batch(aggregated_df, update_summary, checkpoint, interval)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate. If one fails, the others are stopped."""
    try:
        while active := [query for query in queries if not query.awaitTermination(1)]:
            queries = active
    finally:
        for query in queries:
            query.stop()


def _start_foreach_batch(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE to plan a stateful batch. Planning is done by now, so re-enable it:
        # otherwise writes are not rebalanced and every task would add a file to every partition.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch_df, batch_id)

    spark = aggregated_df.sparkSession
    writer = _create_stream_writer(aggregated_df, checkpoint, interval).outputMode(
        "update"
    )
    with settings_if_unset(spark, get_state_store_config(spark)):
        return writer.foreachBatch(write_batch_with_aqe).start()


def _create_stream_writer(
    rows: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)

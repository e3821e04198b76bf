"""Small-file compaction for lake layers."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from hoplake.operators.joins import join_lookup
from hoplake.sources.layers import Layer
from hoplake.sources.scratch import materialize_and_count

log = logging.getLogger(__name__)


def partition_sizes(layer: Layer) -> DataFrame:
    """Return row and file counts per partition. Reads only file footers, not column data."""
    return (
        _data_files(layer.read(), layer.partition_by)
        .groupBy(*layer.partition_by)
        .agg(F.sum("rows").alias("row_count"), count("*").alias("file_count"))
    )


def compact(layer: Layer, rows_per_file: int) -> int:
    """Compact partitions to the fewest files ``rows_per_file`` allows; return rewritten row count.

    Already compacted partitions are skipped, and an interrupted rewrite loses no data.
    Each row's target file is derived from its source file and row index, so the data is not sorted
    and a large partition is written by one task per output file.
    """
    layer.prepare()
    df = layer.read()
    candidate_files = _files_to_rewrite(df, layer.partition_by, rows_per_file)
    files, file_count = materialize_and_count(candidate_files)
    if not file_count:
        return 0
    indexed_df = df.select("*", _file_path_column(), "_metadata.row_index")
    offsets = files.select("file", "offset")
    with_file_no = (
        join_lookup(layer.in_partitions(indexed_df, files), offsets, ["file"])
        .withColumn(
            "file_no", floor((col("offset") + col("row_index")) / rows_per_file)
        )
        .select(*layer.schema.names, "file_no")
    )
    with layer.staged(with_file_no) as staged:
        repartitioned_df = staged.rows.repartition(*layer.partition_by, "file_no")
        rows_rewritten = staged.publish(
            repartitioned_df, maxRecordsPerFile=rows_per_file
        )
    log.info(
        "Rewrote %d rows from %d files of %s", rows_rewritten, file_count, layer.path
    )
    return rows_rewritten


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _data_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """List non-empty files with their partition values, path (``file``) and count (``rows``)."""
    return df.groupBy(*partition_by, _file_path_column()).agg(count("*").alias("rows"))


def _files_to_rewrite(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """List files in partitions that need compaction, each with its starting row ``offset``."""
    window = Window.partitionBy(*partition_by)
    too_many_files = count("*").over(window) > ceil(
        F.sum("rows").over(window) / rows_per_file
    )
    has_oversized_file = F.max("rows").over(window) > rows_per_file
    offset = F.sum("rows").over(window.orderBy("file")) - col("rows")
    compaction_columns = {
        "offset": offset,
        "untidy": too_many_files | has_oversized_file,
    }
    files = _data_files(df, partition_by).withColumns(compaction_columns)
    return files.filter("untidy").select(*partition_by, "file", "offset")

"""Compute document lengths in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
split into blocks, and each task scans its blocks for separators. A document can span many blocks,
so a prefix scan over one summary row per block gives each block the start offset of its first
document and the number of preceding documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
)

from hoplake.llm.arrays import to_list_array
from hoplake.llm.corpus import materialize_parquet
from hoplake.llm.tasks import ship_library_to_workers
from hoplake.operators.groups import aggregate_preceding
from hoplake.sources.scratch import materialize_and_count

BLOCK_TOKENS = 4 * 2**20

_BLOCKS_PER_TASK = 16
_BLOCK_SCAN_SCHEMA = "file string, block long, file_tokens long, found long, last_end long, ends array<long>"


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at ``path`` (a file, directory or glob).

    The columns are ``file`` (URI), ``document`` (zero-based index in the file), ``start`` (token
    offset), ``n_tokens`` (excluding the separator) and ``terminated`` (false for a document after
    the file's last separator). ``token_dtype`` is a NumPy dtype. Consecutive separators produce an
    empty document, a document may span any number of blocks, and empty files and directories
    produce no rows. Trailing bytes that do not form a complete token are ignored.

    Blocks are read by byte range through ``pyarrow.fs``: local, HDFS, S3, GCS or Azure paths.
    """
    token_dtype = np.dtype(token_dtype)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            file, block_index, file_tokens = block.to_pylist()[0].values()
            offset = block_index * block_tokens
            tokens = _read_tokens(
                file, token_dtype, offset, min(block_tokens, file_tokens - offset)
            )
            ends = offset + np.flatnonzero(tokens == separator)
            if offset + len(tokens) == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            summary = {"found": [len(ends)], "last_end": [ends.max(initial=-1)]}
            yield pa.record_batch(
                block.to_pydict()
                | summary
                | {"ends": to_list_array(ends, [0, len(ends)])}
            )

    ship_library_to_workers()
    blocks = _list_file_blocks(spark, path, token_dtype.itemsize, block_tokens)
    scanned = materialize_parquet(
        blocks.mapInArrow(scan_blocks, _BLOCK_SCAN_SCHEMA), "token-blocks"
    )
    with_offsets = aggregate_preceding(
        scanned, ["file"], "block", "found", F.sum, "documents_before"
    )
    with_offsets = aggregate_preceding(
        with_offsets, ["file"], "block", "last_end", F.max, "end_before"
    )

    document_ends = with_offsets.select("*", posexplode("ends").alias("place", "end"))
    start = coalesce(get("ends", col("place") - 1), "end_before", lit(-1)) + 1
    return document_ends.select(
        "file",
        (coalesce("documents_before", lit(0)) + col("place")).alias("document"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _list_file_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per ``file`` and ``block``, repartitioned to avoid file size skew."""
    files = spark.read.format("binaryFile").load(path)
    files = files.select(
        col("_metadata.file_path").alias("file"),
        expr(f"length DIV {token_bytes}").alias("file_tokens"),
    )
    block_indices = sequence(lit(0), expr(f"(file_tokens - 1) DIV {block_tokens}"))
    blocks = files.filter("file_tokens > 0").withColumn("block", explode(block_indices))
    blocks, num_blocks = materialize_and_count(
        blocks.select("file", "block", "file_tokens")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_blocks // _BLOCKS_PER_TASK
    )
    return blocks.repartition(num_partitions, "file", "block")


def _read_tokens(
    uri: str, token_dtype: np.dtype, offset: int, count: int
) -> np.ndarray:
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        data = file.read_at(count * token_dtype.itemsize, offset * token_dtype.itemsize)
    return np.frombuffer(data, token_dtype, count)

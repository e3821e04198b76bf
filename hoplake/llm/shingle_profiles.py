"""Build each document's shingle set, ordered by corpus-wide document frequency.

Exploding to one row per shingle would produce several times the corpus size. Instead, documents are
hash-partitioned into blocks, and each block's distinct shingles are packed into binary values and
shuffled by hash range. Each range's reducer sums the counts and returns one byte per shingle. Even
a shingle that occurs in a third of all documents therefore costs only one entry per block.
"""

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from hoplake.functions.columns import total
from hoplake.llm import arrays
from hoplake.llm.corpus import LARGEST_ID, row_key, materialize_parquet
from hoplake.llm.shingles import shingle_sets, compute_signatures
from hoplake.llm.tasks import ship_library_to_workers, sanitize_text

NODE_SCHEMA = "struct<id: long, text_hash: long>"

BLOCK_BYTES = 8 * 2**20

# A shingle's frequency level is floor(log2(count)), so level 0 means that it is unique.
# These are the minimum levels at which shingles are indexed as pairs and as triples.
COMBINATION_LEVELS = (5, 10)

_ROW_BYTES = 64
_NODE_ARROW_TYPE = pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
_SHINGLE_COUNTS_SCHEMA = "block long, range long, keys binary, counts binary"
_FREQUENCY_LEVELS_SCHEMA = "block long, range long, levels binary"
_PROFILE_SCHEMA = (
    f"doc_id long, node {NODE_SCHEMA}, size long, digest binary, "
    "shared array<long>, signatures map<long, long>, oddity double"
)


def build_shingle_profiles(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    combination_levels: tuple[int, int] = COMBINATION_LEVELS,
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``node``, and shingle set ``size`` and ``digest``.

    Sets with enough non-unique shingles to reach ``threshold`` also get ``shared`` (those
    shingles), ``signatures`` and ``oddity``, a rarity score that decreases as the set's rarest
    shingles get more frequent. Among identical sets, only the smallest node is guaranteed to have
    these three columns populated.
    """
    spark = docs.sparkSession
    (corpus_bytes,) = docs.select(
        total(octet_length(sanitize_text("text")) + _ROW_BYTES)
    ).first()
    num_blocks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), corpus_bytes // BLOCK_BYTES
    )
    blocks = docs.select(
        pmod(xxhash64("doc_id", "text"), num_blocks).alias("block"),
        col("doc_id").cast("long"),
        row_key(LARGEST_ID).alias("node"),
        sanitize_text("text").alias("text"),
    )
    ship_library_to_workers()
    shingle_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_shingles(block, width, num_blocks), _SHINGLE_COUNTS_SCHEMA
    )
    frequency_levels = shingle_counts.groupBy("range").applyInArrow(
        _compute_frequency_levels, _FREQUENCY_LEVELS_SCHEMA
    )
    profile_fn = partial(
        _profile_block, width, num_blocks, threshold, combination_levels
    )
    cogrouped = blocks.groupBy("block").cogroup(frequency_levels.groupBy("block"))
    return materialize_parquet(
        cogrouped.applyInArrow(
            lambda block, levels: profile_fn(block, levels), _PROFILE_SCHEMA
        ),
        "shingles",
    )


def _counting_keys(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Pack each hash's range index above its low 32 bits, the only part shuffled per shingle.

    A key collision overestimates the frequency of both shingles consistently across all blocks.
    This can slow down the search but does not change its result.
    """
    return ((hashes >> 32) * np.uint64(ranges) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


def _count_shingles(block: pa.Table, width: int, ranges: int) -> pa.Table:
    hashes, _ = shingle_sets(block["text"].combine_chunks(), width)
    keys, counts = np.unique(_counting_keys(hashes, ranges), return_counts=True)
    offsets = arrays.run_offsets(keys >> 32)
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "range": (keys[offsets[:-1]] >> 32).astype(np.int64),
            "keys": arrays.to_binary_array(keys.astype(np.uint32), 4 * offsets),
            "counts": arrays.to_binary_array(counts.astype(np.uint32), 4 * offsets),
        }
    )


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    keys, offsets = arrays.bytes_and_offsets(tallies["keys"].combine_chunks())
    counts, _ = arrays.bytes_and_offsets(tallies["counts"].combine_chunks())
    _, key_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    levels = np.log2(np.bincount(key_indices, counts.view(np.uint32))).astype(np.uint8)
    packed = arrays.to_binary_array(levels[key_indices], offsets // 4)
    return tallies.select(["block", "range"]).append_column("levels", packed)


def _profile_block(
    width: int,
    ranges: int,
    threshold: Fraction,
    combination_levels: tuple[int, int],
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    nodes = block["node"].combine_chunks()
    block = block.take(np.lexsort([nodes.field("text_hash"), nodes.field("id")]))
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), width)
    levels, _ = arrays.bytes_and_offsets(
        answers.sort_by("range")["levels"].combine_chunks()
    )
    levels = levels[np.unique(_counting_keys(hashes, ranges), return_inverse=True)[1]]

    sizes = np.diff(offsets)
    digests = np.column_stack(
        [arrays.row_sums(h, offsets) for h in (hashes, arrays.mix64(hashes))]
    )
    is_first = np.isin(
        np.arange(len(block)), np.unique(digests, axis=0, return_index=True)[1]
    )
    scaled_shared_counts = arrays.row_sums(levels > 0, offsets) * threshold.denominator
    is_candidate = (
        is_first & (sizes > 0) & (scaled_shared_counts >= sizes * threshold.numerator)
    )

    shared = [None] * len(block)
    signatures = [None] * len(block)
    rarity = np.zeros(len(block))
    for row in np.flatnonzero(is_candidate):
        size = int(sizes[row])
        row_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = row_slice.start + np.argsort(levels[row_slice], kind="stable")
        rarity[row] = -levels[rarest_first[: size - ceil(threshold * size) + 1]].mean()
        rarest_first = rarest_first[levels[rarest_first] > 0]
        arities = 1 + np.searchsorted(
            combination_levels, levels[rarest_first], side="right"
        )
        shared[row] = hashes[rarest_first].view(np.int64)
        signatures[row] = compute_signatures(
            shared[row].tolist(), arities.tolist(), size, threshold
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "node": block["node"].cast(_NODE_ARROW_TYPE),
            "size": sizes,
            "digest": arrays.to_binary_array(
                digests.ravel(), 16 * np.arange(len(block) + 1)
            ),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "signatures": pa.array(signatures, pa.map_(pa.int64(), pa.int64())),
            "oddity": rarity,
        }
    )

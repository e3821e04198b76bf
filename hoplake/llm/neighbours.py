"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table. A query probes its most likely buckets, and the
candidates are reranked by exact score. The number of probes depends on the data, so it is tuned
against brute force on a sample of the queries. Adjacent buckets form a shard, and a query is
shuffled once to each shard it probes. Skewed shards are salted into blocks, and every row block is
paired with every query block.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from hoplake.llm import arrays
from hoplake.llm.cross_polytope import CrossPolytopeHash
from hoplake.llm.reranking import Block, TopKCandidates, to_dense_matrix
from hoplake.llm.tasks import ship_library_to_workers, map_values, broadcast_model
from hoplake.operators.groups import first_per_group, top_per_group
from hoplake.operators.joins import join_lookup
from hoplake.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

TARGET_RECALL = 0.96
TUNING_QUERIES = 256

_ROWS_PER_BUCKET = 64
_PROBE_BATCH_SIZE = 1 << 18
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_TRUE_NEIGHBOURS_SCHEMA = "id long, buckets array<long>, query long, score double"


@dataclass(frozen=True)
class LshIndex:
    """A top-``k`` index of ``size`` materialized ``rows`` (``id``, ``vector``, ``buckets``)."""

    hash: CrossPolytopeHash
    rows: DataFrame
    size: int
    k: int
    block_rows: int

    @property
    def shard_bits(self) -> int:
        """A shard has ``2 ** shard_bits`` buckets, which on average fill at most half a block."""
        buckets_per_shard = (
            self.hash.buckets * self.block_rows // max(2 * self.size, self.block_rows)
        )
        return max(buckets_per_shard.bit_length() - 1, 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The output columns are
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the exact inner product
    in double precision, ties go to the smaller id, and a query never matches its own id. A query
    gets fewer than ``k`` rows only if fewer than ``k`` eligible vectors exist.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. If either input is empty, the result is empty.
    """
    index = build_index(vectors, k)
    queries = materialize(_get_valid_vectors(queries))
    num_probes, measured_recall = _tune_probes(
        index, queries, target_recall, TUNING_QUERIES
    )
    log.info(
        "%d of %d buckets give a recall of %.3f",
        num_probes,
        index.hash.buckets,
        measured_recall,
    )
    return _search(index, queries, num_probes)


def build_index(
    vectors: DataFrame,
    k: int,
    num_tables: int = 4,
    block_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> LshIndex:
    """Build an LSH index. More hash tables mean fewer comparisons, but each shuffles the rows once.

    Ties go to smaller ids, so only the first ``k + 1`` copies of a vector can ever be returned.
    The rest are dropped, which prevents heavily duplicated vectors from skewing a bucket.
    """
    capped_df = top_per_group(
        _get_valid_vectors(vectors), ["vector"], ["id"], k + 1, "copy"
    ).drop("copy")
    rows_df, (size, dimension) = materialize_and_measure(
        capped_df, size=count("*"), dimension=coalesce(F.max(F.size("vector")), lit(1))
    )
    lsh = CrossPolytopeHash.draw(dimension, num_tables, size // _ROWS_PER_BUCKET, seed)

    def assign_buckets(vectors: pa.ListArray) -> pa.ListArray:
        buckets = lsh.probes(to_dense_matrix(vectors, lsh.dimension), 1)
        return arrays.to_list_array(
            buckets.ravel(), num_tables * np.arange(len(vectors) + 1)
        )

    hashed_df = rows_df.withColumn(
        "buckets", map_values("vector", assign_buckets, "array<long>", 1 << 16)
    )
    block_rows = max(1, block_bytes // (8 * lsh.dimension))
    return LshIndex(lsh, materialize(hashed_df), size, k, block_rows)


def tune_probes(
    index: LshIndex,
    queries: DataFrame,
    target_recall: float = TARGET_RECALL,
    sample: int = TUNING_QUERIES,
) -> tuple[int, float]:
    """Return the fewest probes per table that reach ``target_recall``, and the measured recall.

    The ground truth comes from a brute-force search of the index for at most ``sample`` queries.
    """
    return _tune_probes(index, _get_valid_vectors(queries), target_recall, sample)


def search(index: LshIndex, queries: DataFrame, num_probes: int) -> DataFrame:
    """Search an existing index like ``nearest_neighbours``, with ``num_probes`` probes per table."""
    return _search(index, _get_valid_vectors(queries), num_probes)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows_df = vectors.select(col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_df = rows_df.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return first_per_group(valid_df, ["id"], ["vector"])


def _tune_probes(
    index: LshIndex, queries: DataFrame, target_recall: float, sample: int
) -> tuple[int, float]:
    lsh, k = index.hash, index.k
    sampled_queries = queries.orderBy(xxhash64("id")).limit(sample).toArrow()
    broadcast_queries = broadcast_model(Block.of(sampled_queries, lsh.dimension))

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = TopKCandidates(
                broadcast_queries.value, Block.of(pa.table(batch), lsh.dimension), k
            )
            top_k.compare(np.arange(len(broadcast_queries.value.ids)), 0, len(batch))
            query_idx, row_idx, scores = top_k.settle()
            matches = {name: batch[name].take(row_idx) for name in ("id", "buckets")}
            yield pa.record_batch(matches | {"query": query_idx, "score": scores})

    ship_library_to_workers()
    candidates_df = index.rows.mapInArrow(search_brute_force, _TRUE_NEIGHBOURS_SCHEMA)
    ground_truth = top_per_group(
        candidates_df, ["query"], [desc("score"), "id"], k, "rank"
    ).toArrow()
    if not len(ground_truth):
        return 1, 1.0
    true_buckets = (
        ground_truth["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ground_truth), -1)
    )
    max_probes = 4
    probes_needed = np.full(len(ground_truth), np.inf)
    while np.isfinite(probes_needed).mean() < min(target_recall, 1):
        max_probes *= 4
        for query_idx, vector in enumerate(broadcast_queries.value.vectors):
            query_mask = ground_truth["query"].to_numpy() == query_idx
            is_hit = (
                lsh.probes(vector[None], max_probes)
                == true_buckets[query_mask, :, None]
            ).any(axis=1)
            probes_needed[query_mask] = np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf
            )
    num_probes = int(
        np.quantile(probes_needed, min(target_recall, 1), method="inverted_cdf")
    )
    return num_probes, float((probes_needed <= num_probes).mean())


def _search(index: LshIndex, queries: DataFrame, num_probes: int) -> DataFrame:
    """Search the index, retrying with more probes for queries with fewer than ``k`` results."""
    routed_df, num_queries = materialize_and_count(
        _route_queries(index, queries, num_probes)
    )
    # A pair found in several hash tables has the same score in each, and so the same dense rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = _find_candidates(index, routed_df).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    is_rank_k = col("rank") == index.k
    results_df, (num_complete,) = materialize_and_measure(
        ranked_df.filter(col("rank") <= index.k).distinct(),
        satisfied=count_if(is_rank_k),
    )
    if (
        num_complete == num_queries
        or num_probes >= index.hash.buckets
        or not index.size
    ):
        return results_df
    complete_ids_df = results_df.filter(is_rank_k).select("query_id")
    retry_probes = index.hash.buckets if index.size <= index.k else 8 * num_probes
    retried_df = _search(
        index, queries.join(complete_ids_df.toDF("id"), "id", "left_anti"), retry_probes
    )
    return results_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
        retried_df
    )


def _route_queries(index: LshIndex, queries: DataFrame, num_probes: int) -> DataFrame:
    """Add a ``visits`` column listing each ``shard`` to search and its ``probed`` buckets."""
    lsh, shard_bits = index.hash, index.shard_bits

    def group_probes_by_shard(vectors: pa.ListArray) -> pa.ListArray:
        buckets = lsh.probes(to_dense_matrix(vectors, lsh.dimension), num_probes)
        query_idx = np.repeat(np.arange(len(vectors)), buckets[0].size)
        buckets = np.sort(buckets.reshape(len(vectors), -1)).ravel()
        offsets = arrays.run_offsets(query_idx, buckets >> shard_bits)
        columns = [
            pa.array(buckets[offsets[:-1]] >> shard_bits),
            arrays.to_list_array(buckets, offsets),
        ]
        query_offsets = np.searchsorted(
            query_idx[offsets[:-1]], np.arange(len(vectors) + 1)
        )
        return arrays.to_list_array(
            pa.StructArray.from_arrays(columns, ["shard", "probed"]), query_offsets
        )

    return_type = "array<struct<shard: long, probed: array<long>>>"
    slice_size = lsh.dimension * max(
        1, _PROBE_BATCH_SIZE // max(num_probes, lsh.dimension)
    )
    return queries.withColumn(
        "visits", map_values("vector", group_probes_by_shard, return_type, slice_size)
    )


def _find_candidates(index: LshIndex, routed_df: DataFrame) -> DataFrame:
    """Return each query's top ``k`` candidates from every row block it is routed to."""
    dimension, k = index.hash.dimension, index.k
    rows_df = index.rows.select("id", "vector", explode("buckets").alias("bucket"))
    rows_df = rows_df.withColumn("shard", shiftright("bucket", index.shard_bits))
    queries_df = routed_df.select("id", "vector", inline("visits"))

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("shard").agg(
            ceil(count("*") / index.block_rows).alias(output_col)
        )

    block_counts_df = count_blocks(rows_df, "row_block").join(
        count_blocks(queries_df, "query_block"), "shard", "full"
    )
    block_counts_df = materialize(
        block_counts_df.filter("row_block > 1 OR query_block > 1")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined_df = join_lookup(df, block_counts_df, ["shard"], "left").fillna(
            1, [salt_col, replica_col]
        )
        salted_df = joined_df.withColumn(salt_col, pmod(xxhash64("id"), salt_col))
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        query_block = Block.of(queries, dimension)
        row_block = Block.of(rows, dimension)
        top_k = TopKCandidates(query_block, row_block, k)
        row_buckets = rows["bucket"].to_numpy()
        probes = queries["probed"].combine_chunks()
        probe_query_idx = arrays.row_indices(arrays.list_offsets(probes))
        probe_buckets = probes.flatten().to_numpy()
        order = np.argsort(probe_buckets)
        for start, end in pairwise(arrays.run_offsets(probe_buckets[order])):
            row_range = np.searchsorted(
                row_buckets, probe_buckets[order[start]] + np.arange(2)
            )
            top_k.compare(probe_query_idx[order[start:end]], *row_range)
        query_idx, row_idx, scores = top_k.settle()
        return pa.table(
            {
                "query_id": query_block.ids[query_idx],
                "vec_id": row_block.ids[row_idx],
                "score": scores,
            }
        )

    group_keys = ["shard", "row_block", "query_block"]
    grouped_queries = salt_and_replicate(
        queries_df, "query_block", "row_block"
    ).groupBy(group_keys)
    grouped_rows = salt_and_replicate(rows_df, "row_block", "query_block").groupBy(
        group_keys
    )
    return grouped_queries.cogroup(grouped_rows).applyInArrow(
        rerank, _CANDIDATES_SCHEMA
    )

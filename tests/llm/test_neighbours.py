"""Test approximate nearest neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hoplake.llm import neighbours, queries
from hoplake.llm.cross_polytope import CrossPolytopeHash, _rotate, hadamard_transform
from tests.support import create_df, table, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], vector))[-1]
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return results


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    retrieved = {(query_id, vec_id, score) for query_id, _, vec_id, score in results}
    return np.mean(
        [
            (query_id, vec_id, score) in retrieved
            for query_id, _, vec_id, score in ground_truth
        ]
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]

    assert hadamard_transform(np.eye(16)) * 4 == pytest.approx(np.array(signs))


def test_probes_buckets_in_descending_score_order():
    lsh = CrossPolytopeHash.draw(dimension=3, tables=2, min_buckets=200, seed=1)
    vector = np.array([0.7, -0.41, 0.23, 0.057])
    assert lsh.axes == (4, 4, 2)

    for table_index, table_signs in enumerate(lsh.signs):
        projections = [
            _rotate(vector[:, None], signs)[:n, 0]
            for signs, n in zip(table_signs, lsh.axes)
        ]
        scores = np.array(
            [
                sum(combination)
                for combination in product(*([*p, *-p] for p in projections))
            ]
        )
        probed_buckets = (
            lsh.probes(vector[None], 40)[0, table_index] - table_index * lsh.buckets
        )
        assert len(set(probed_buckets)) == 40
        assert scores[probed_buckets] == pytest.approx(
            np.sort(scores)[::-1][:40], abs=1e-5
        )


def test_clustered_vectors_need_few_probes_and_skewed_shards_preserve_recall(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))
    # Skew the data by assigning a third of the vectors to one cluster.
    cluster_ids = np.where(np.arange(3_000) % 3, rng.integers(60, size=3_000), 0)
    vectors = dict(
        enumerate((centroids[cluster_ids] + rng.normal(0, 0.15, (3_000, 24))).tolist())
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    index = neighbours.build_index(vectors_df, k=5, block_bytes=64 * 32 * 8)
    num_probes, measured_recall = neighbours.tune_probes(index, queries_df, sample=100)
    results = collect_sorted_tuples(neighbours.search(index, queries_df, num_probes))

    assert (
        num_probes <= index.hash.buckets // 8
        and measured_recall >= neighbours.TARGET_RECALL
    )
    assert [row[:2] for row in results] == list(
        product(range(0, 3_000, 10), range(1, 6))
    )
    assert recall(results, brute_force_knn(vectors, range(0, 3_000, 50), 5)) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-3.0, 0.5],
        3: [0.0, 2.0],
        4: [0.0, 2.0],
        5: [1e-200, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (6, [7.0]),
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, [*rows, (2, [9.0, 9.0])]).withColumn(
        "id", lit("clashes")
    )

    result_df = neighbours.nearest_neighbours(vectors_df, vectors_df, k=20)

    assert collect_sorted_tuples(result_df) == brute_force_knn(
        valid_vectors | {6: [7.0, 0.0]}, range(1, 7), 20
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = {vec_id: [0.1, 0.7, -0.3] for vec_id in range(500)} | {
        500: [-1.0, -0.2, 0.4]
    }
    vectors_df = create_df(spark, VECTORS_SCHEMA, list(vectors.items()))

    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 400, 500)"), k=3
    )

    assert collect_sorted_tuples(result_df) == brute_force_knn(
        vectors, [1, 400, 500], 3
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0, 2.0])])

    assert neighbours.nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
    assert neighbours.nearest_neighbours(single_row_df, empty_df, 3).isEmpty()


def test_query_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    ground_truth = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )

    results = collect_sorted_tuples(queries.nearest_vectors(spark, sample_dir))

    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert recall(results, ground_truth) >= 0.9

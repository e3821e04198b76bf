"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from hoplake.llm import jaccard_join, queries, sql
from hoplake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from hoplake.llm.shingles import compute_signatures
from hoplake.operators import joins
from tests.llm.support import create_documents_df
from tests.support import (
    assert_same_table,
    find_connected_components,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate groups of small-vocabulary texts, each a minor edit of an earlier one in its group."""
    rng, texts = random.Random(seed), []
    for length, group_size in [(1, 5), (3, 10), (8, 20), (20, 30), (45, 90), (130, 40)]:
        variants = [rng.choices("abcdefgh", k=length)]
        while len(variants) < group_size:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 1)] = rng.sample(
                    "abxy", rng.randint(0, 1)
                )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


def brute_force_jaccard_join(
    texts: list[str], shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(str.split, texts)
    ]
    edges = [
        (a, b)
        for a, b in permutations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(threshold) * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_connected_components(edges)
    return [
        (n, len(shingles), component_ids.get(n, n), sum(a == n for a, _ in edges))
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(threshold):
    rng = random.Random(5)
    min_similarity = Fraction(threshold)
    for _ in range(1_500):
        union_size = rng.randint(1, 90)
        tokens = sorted(
            (rng.choice(rng.choice([[1, 2, 3], [3]])), n) for n in range(union_size)
        )
        tokens = [(arity, rng.getrandbits(62)) for arity, _ in tokens]
        # Worst case: the sets differ as much as the threshold allows, in their rarest shingles.
        diff_size = int(union_size * (1 - min_similarity))
        token_sides = [rng.random() < rng.choice([0, 0.5]) for _ in range(diff_size)]
        signatures = []
        for side in (True, False):
            exclusive_tokens = [
                token
                for token, token_side in zip(tokens, token_sides)
                if token_side == side
            ]
            arities, shingles = zip(*exclusive_tokens, *tokens[diff_size:], strict=True)
            signatures.append(
                compute_signatures(
                    list(shingles), list(arities), len(shingles), min_similarity
                )
            )
        overlap_bounds = [
            min(side[key] for side in signatures)
            for key in signatures[0].keys() & signatures[1].keys()
        ]
        assert max(overlap_bounds, default=0) >= union_size - diff_size


def test_signature_count_is_linear_for_frequent_shingles():
    shingles = [random.Random(n).getrandbits(62) for n in range(20_000)]

    assert (
        len(compute_signatures(shingles, [3] * 20_000, 20_000, Fraction(9, 10)))
        < 20_000
    )


def test_link_counts_match_brute_force_with_small_blocks_and_combination_levels(spark):
    texts = generate_near_duplicates(1)
    small_limits = {"sets_per_block": 8, "combination_levels": (2, 5)}

    result_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 2, 0.8, count_links=True, **small_limits
    )

    assert collect_sorted_tuples(result_df) == brute_force_jaccard_join(texts, 2, "0.8")


def test_clusters_match_brute_force_with_hot_keys_and_no_broadcast(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    texts = generate_near_duplicates(2)

    result_df = cluster_near_duplicates(
        create_documents_df(spark, texts), 3, 0.9, sets_per_block=4
    )

    assert collect_sorted_tuples(result_df) == [
        row[:3] for row in brute_force_jaccard_join(texts, 3, "0.9")
    ]


def test_templated_documents_need_no_pairwise_comparison(spark, monkeypatch):
    def render_template(doc_id: int) -> str:
        unique_words = [f"{doc_id}-{n}" for n in range(8 if doc_id % 2 else 20)]
        return " ".join([*(f"w{n}" for n in range(100)), *unique_words])

    docs_df = create_documents_df(
        spark, [render_template(doc_id) for doc_id in range(3_000)]
    )
    find_cells = jaccard_join._cells
    captured_cells = []

    def capture_cells(*args):
        captured_cells.append(find_cells(*args))
        return captured_cells[0]

    monkeypatch.setattr(jaccard_join, "_cells", capture_cells)

    assert {row.doc_id for row in drop_near_duplicates(docs_df).collect()} == {
        1,
        *range(0, 3_000, 2),
    }
    assert captured_cells[0].isEmpty()


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, " \t\x0b"),
        (3, " \t\x0b"),
        (4, "Two\r\nWORDS"),
        (5, "two words "),
        (5, "two words "),
        (5, "two words"),
        (None, "two words"),
        (None, "É"),
        (6, "é"),
        (7, long_text),
        (8, f"{long_text} more"),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).withColumn(
        "node", lit("clashes")
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert collect_sorted_tuples(cluster_near_duplicates(docs_df)) == [
        (None, 1, None),
        (None, 1, 4),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (5, 1, 5),
        (6, 1, 6),
        (7, 199_996, 7),
        (8, 199_997, 7),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_classes(spark, sample_dir).toArrow()

    assert_same_table(result, run_sql(sample_dir, sql.NEAR_DUPLICATE_CLASSES_SQL))

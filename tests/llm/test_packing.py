"""Sequence packing: placement validity, packing efficiency and document round trips."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, permutations
from zlib import crc32

import numpy as np
import pytest
import tokenizers
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from hoplake.llm import packing, queries
from hoplake.llm.bin_search import best_fit_decreasing, improve_by_exchange
from hoplake.llm.tokenizer import Tokenizer, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import create_df, table


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))


def compute_expected_chunks(tokenizer, text: str | None, capacity: int) -> list[tuple]:
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    bounds = sorted({0, *range(len(ids), 0, -capacity)})
    return [
        (n, a, b - a, ids[a:b].tobytes())
        for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ]


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def test_exchange_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]

    greedy_bins = best_fit_decreasing(lengths, 10)

    assert len(greedy_bins) == 3
    improved_bins = improve_by_exchange(greedy_bins, lengths, 10)
    assert [sorted(lengths[item] for item in items) for items in improved_bins] == [
        [3, 3, 4]
    ] * 2


@pytest.mark.parametrize("seed", range(5))
def test_search_stops_at_lower_bound_or_local_optimum(seed):
    lengths = random.Random(seed).choices(range(18, 60), k=90)

    bins = improve_by_exchange(best_fit_decreasing(lengths, 100), lengths, 100)

    assert sorted(item for items in bins for item in items) == list(range(90))
    contents = [[lengths[item] for item in items] for items in bins]
    assert max(map(sum, contents)) <= 100
    for source, target in (
        permutations(contents, 2) if len(bins) > -(-sum(lengths) // 100) else []
    ):
        source_sums, target_sums = (
            {*map(sum, combinations([0, 0, *c], 2))} for c in (source, target)
        )
        for delta in {
            a - b
            for a in source_sums
            for b in target_sums
            if 0 < a - b <= 100 - sum(target)
        }:
            assert sum(target) + delta <= sum(source)


def test_full_group_of_medium_chunks_packs_four_per_bin():
    lengths = random.Random(0).choices(range(450, 561), k=packing.PIECES_PER_GROUP)

    greedy_bins = best_fit_decreasing(lengths, 2048)
    bins = improve_by_exchange(greedy_bins, lengths, 2048)

    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert max(sum(lengths[item] for item in items) for items in bins) <= 2048
    assert len(bins) == len(lengths) // 4 < 0.95 * len(greedy_bins)


def test_edge_case_documents_round_trip_through_sequences(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
        (4, "a"),
        (20, " a" * 63),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).withColumn(
        "length", lit("clashes")
    )
    tokenizer = Tokenizer.from_json(tokenizer_file(queries.TOKENIZER_FILE))
    chunks_df = packing.split_into_pieces(docs_df, tokenizer, 0, 32).withColumn(
        "offset", lit("clashes")
    )

    packed_df = packing.pack_pieces(
        chunks_df.withColumn("group", lit("kept")), 32, pieces_per_group=500
    )

    actual = packed_df.collect()
    expected = [
        (n, *chunk)
        for n, text in rows
        for chunk in compute_expected_chunks(library, text, 32)
    ]
    assert sorted((row[:5] for row in actual), key=repr) == sorted(expected, key=repr)
    sequences = {
        row.sequence_id: row for row in packing.build_sequences(packed_df).collect()
    }
    assert count_valid_sequences(actual, 32) == len(sequences)
    for row in actual:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets and row.group == "kept"


def test_skewed_doc_id_is_split_into_bounded_groups(spark):
    chunks_df = spark.range(4_000).selectExpr(
        "1L AS doc_id", "0 AS piece", "1 AS length"
    )

    packed_rows = packing.pack_pieces(
        chunks_df, capacity=4_000, pieces_per_group=100
    ).collect()

    assert (
        len(packed_rows) == 4_000
        and count_valid_sequences(packed_rows, capacity=200) == 40
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    chunks_df = create_df(
        spark, "doc_id long, piece int, length long", [(1, 0, length)]
    )

    with pytest.raises(PythonException, match="1 to 10 tokens"):
        packing.pack_pieces(chunks_df, 10).collect()


def test_empty_input_returns_empty_plan(spark):
    assert queries.packing_plan(create_documents_df(spark, [])).isEmpty()


def test_query_packs_all_chunks_near_lower_bound(spark, sample_dir, library):
    expected = [
        (row["doc_id"], *chunk[:3], crc32(chunk[3]))
        for row in table(sample_dir, "documents")
        for chunk in compute_expected_chunks(library, row["text"], 2048)
    ]

    rows = queries.sequence_packing(spark, sample_dir).collect()

    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_valid_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )

"""Compare winnowing fingerprints with a reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hoplake.llm.arrays import mix64
from hoplake.llm.winnowing import (
    HASH_BASE,
    PADDING_CHAR,
    GRAM,
    WINDOW,
    fingerprint,
    jaccard_similarity,
    winnow,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, values


def compute_reference_fingerprints(
    text: str, ngram_size: int, window_size: int
) -> dict:
    padded = text.ljust(ngram_size, PADDING_CHAR) if text else ""
    polynomial_hashes = [
        sum(
            ord(char) * HASH_BASE**power
            for power, char in enumerate(padded[start:][:ngram_size], 1)
        )
        % 2**64
        for start in range(len(padded) - ngram_size + 1)
    ]
    hashes = mix64(np.array(polynomial_hashes, np.uint64))
    windows = [range(len(hashes))[start:][:window_size] for start in range(len(hashes))]
    windows = [window for window in windows if len(window) == window_size] or windows[
        :1
    ]
    positions = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows}
    )
    return {"hashes": hashes[positions].view(np.int64).tolist(), "positions": positions}


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.text("ab🙂", max_size=40), min_size=1),
    st.integers(1, 6),
    st.integers(1, 9),
)
def test_fingerprints_match_reference(texts, ngram_size, window_size):
    expected = [
        compute_reference_fingerprints(text, ngram_size, window_size) for text in texts
    ]

    assert winnow(pa.array(texts), ngram_size, window_size).to_pylist() == expected


def test_ties_select_rightmost_hash():
    assert winnow(pa.array(["aaaaaaa"]), 2, 4)[0]["positions"].as_py() == [3, 4, 5]


def test_text_spanning_multiple_chunks_matches_reference():
    texts = ["ab", "".join(random.Random(1).choices("abcé", k=70_000)), "", "cabbage"]

    assert winnow(pa.array(texts), 3, 5).to_pylist() == [
        compute_reference_fingerprints(t, 3, 5) for t in texts
    ]


def test_shared_passages_at_guarantee_threshold_are_matched_and_located():
    rng = random.Random(2)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=length))

    for _ in range(200):
        passage, starts = generate_text(GRAM + WINDOW - 1), [
            rng.randrange(90),
            rng.randrange(90),
        ]
        texts = [
            generate_text(start) + passage + generate_text(rng.randrange(90))
            for start in starts
        ]
        first, second = (
            {
                (hash_value, pos - start)
                for hash_value, pos in zip(*fingerprints.values(), strict=True)
            }
            for fingerprints, start in zip(
                winnow(pa.array(texts), GRAM, WINDOW).to_pylist(), starts
            )
        )
        assert any(0 <= pos < WINDOW for _, pos in first & second)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=8_000))
    variants = [text, text[:6_000] + text[:2_000].upper(), text.upper(), None]

    identical, edited, unrelated, empty = values(
        spark, variants, jaccard_similarity(fingerprint("text"), fingerprint(lit(text)))
    )

    assert (identical, unrelated, empty) == (1, 0, 0)
    assert edited == pytest.approx(0.6, abs=0.05)


def test_handles_edge_case_texts(spark):
    actual = values(spark, EDGE_CASE_TEXTS, fingerprint("text"))

    assert actual[:8] == [
        compute_reference_fingerprints(text or "", GRAM, WINDOW)
        for text in EDGE_CASE_TEXTS[:8]
    ]
    assert actual[-1] == actual[-2]
    assert actual[9]["positions"][-1] > len(EDGE_CASE_TEXTS[9]) - GRAM - WINDOW
    assert set(
        values(
            spark,
            EDGE_CASE_TEXTS,
            jaccard_similarity(fingerprint("text"), fingerprint("text")),
        )
    ) == {1}
    assert create_documents_df(spark, []).select(fingerprint("text")).collect() == []

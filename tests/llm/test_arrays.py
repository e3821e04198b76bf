"""Test the vectorized array helpers against row-by-row equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoplake.llm import arrays

texts = st.lists(st.text("ab é\n", max_size=30), max_size=8)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(texts)
def test_word_spans_match_str_split_and_hash_without_collisions(rows):
    data, offsets = arrays.bytes_and_offsets(pa.array(["skipped", *rows])[1:])

    starts, lengths, row_offsets = arrays.word_spans(data, offsets, b" \n")

    words = [
        data[start : start + length].tobytes().decode()
        for start, length in zip(starts, lengths, strict=True)
    ]
    assert [words[start:end] for start, end in zip(row_offsets, row_offsets[1:])] == [
        row.split() for row in rows
    ]
    hashes = arrays.hash_spans(data, starts, lengths).tolist()
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words, strict=True)))
    )


@deterministic_settings
@given(texts, st.integers(1, 40))
def test_slices_cover_every_row_once(rows, slice_bytes):
    slices = list(arrays.iter_slices(pa.array(rows, pa.string()), slice_bytes))

    assert [row for chunk in slices for row in chunk.to_pylist()] == rows
    assert all(
        sum(len(row.encode()) for row in chunk[:-1].to_pylist()) < slice_bytes
        for chunk in slices
    )


def test_empty_rows_sum_to_zero():
    sums = arrays.row_sums(
        np.array([2**63, 2**63, 5], np.uint64), np.array([0, 0, 2, 2, 3])
    )

    assert sums.tolist() == [0, 0, 0, 5]

"""Check that document lengths read from flat token files match the lengths written."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from hoplake.llm.token_counts import document_lengths
from tests.support import collect_sorted_tuples

# The same two bytes also appear across a token boundary when 0x5000 is followed by 0x00C4.
SEPARATOR_TOKEN_ID = 0xC450


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64)]
)
def test_computes_lengths_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    files = {
        "a.bin": ([0, 0, 6, 7, 200, 1, 0, 13], 0),
        "b.bin": ([0, 0, 6, 7, 200, 1, 0, 13], 0),
        "cut-off.bin": ([3], 20),
        "empty.bin": ([], 0),
        "no-separator.bin": ([], 14),
    }
    input_dir = tmp_path / "token files 100%"
    expected = []
    input_dir.mkdir()
    for name, (lengths, tail_length) in files.items():
        tokens = []
        for doc_index, length in enumerate(lengths):
            expected.append((name, doc_index, len(tokens), length, True))
            tokens += [*np.resize([0x5000, 0x00C4], length), SEPARATOR_TOKEN_ID]
        expected += [(name, len(lengths), len(tokens), tail_length, False)] * bool(
            tail_length
        )
        token_array = np.array(tokens + [9] * tail_length, token_type)
        trailing_byte = b"\1" * bool(tail_length)
        (input_dir / name).write_bytes(token_array.tobytes() + trailing_byte)

    lengths_df = document_lengths(
        spark, str(input_dir), SEPARATOR_TOKEN_ID, token_type, block_tokens
    )

    assert (
        collect_sorted_tuples(
            lengths_df.withColumn("file", substring_index("file", "/", -1))
        )
        == expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), SEPARATOR_TOKEN_ID).isEmpty()

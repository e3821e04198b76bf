"""Test byte-level BPE against ``tiktoken`` and the tokenizer file loader against ``tokenizers``."""

import base64
import random
import unicodedata
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hoplake.llm import bpe, queries
from hoplake.llm.perfect_hash import PerfectHash
from hoplake.llm.tokenizer import SPLIT_PATTERN, Tokenizer, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, values
from tests.support import create_df, table

fragments = st.sampled_from(
    [*" \n\t\r\x0b\x1c\x85\xa0   　'.1aé漢🙂«—あ", "'s", "'ll", "the", "aaa"]
    + ["<|endoftext|>"]
)
texts = st.lists(st.lists(fragments, max_size=14).map("".join), min_size=1, max_size=6)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=400
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(tokenizer_file(queries.RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def from_file() -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = tokenizer_file(queries.TOKENIZER_FILE)
    return Tokenizer.from_json(path), tokenizers.Tokenizer.from_file(path)


@pytest.mark.parametrize("size", [1, 2, 3, 100, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = pa.array([b"\0" * (n % 20) + str(n // 20).encode() for n in range(size)])

    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


def test_rejects_invalid_vocabularies():
    byte_tokens = [bytes([byte]) for byte in range(256)]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary(byte_tokens[1:])
    with pytest.raises(ValueError, match="distinct"):
        bpe.Vocabulary([*byte_tokens, b"ab", b"ab"])
    with pytest.raises(ValueError, match="plain byte-level"):
        Tokenizer.from_json(tokenizer_file("word_bpe_49k.json"))


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    small_vocabulary = bpe.Vocabulary(
        [*(bytes([byte]) for byte in range(256)), b"abc", b"aa"]
    )

    assert small_vocabulary.encode(pa.array(["abc", "abcd", "aaa"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
        [257, 97],
    ]


@deterministic_settings
@given(texts)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, library, rows):
    token_ids = vocabulary.encode(pa.array(rows))

    assert token_ids.to_pylist() == [library.encode_ordinary(row) for row in rows]
    assert vocabulary.decode(token_ids).to_pylist() == [row.encode() for row in rows]


@deterministic_settings
@given(texts)
def test_tokenizer_from_json_matches_huggingface_tokenizers(from_file, rows):
    tokenizer, reference_tokenizer = from_file

    expected = [
        reference_tokenizer.encode(row, add_special_tokens=False).ids for row in rows
    ]

    assert tokenizer.encode(pa.array(rows)).to_pylist() == expected


def test_recent_unicode_characters_split_as_in_tiktoken(vocabulary, library):
    unassigned_chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) == "Cn"
    ]
    rows = [f"a{char}'s\n\n{char}1" for char in unassigned_chars]

    token_ids = vocabulary.encode(pa.array(rows))

    assert token_ids.to_pylist() == [library.encode_ordinary(row) for row in rows]


def test_encodes_and_decodes_edge_case_and_long_texts(spark, vocabulary, library):
    rows = [*EDGE_CASE_TEXTS, "".join(random.Random(0).choices("etaoin", k=20_000))]
    encoded = bpe.encode("text", vocabulary)

    assert values(spark, rows, encoded) == [
        library.encode_ordinary(row or "") for row in rows
    ]
    assert values(spark, rows, bpe.decode(encoded, vocabulary)) == [
        (row or "").encode() for row in rows
    ]
    assert create_documents_df(spark, []).select(encoded).collect() == []


def test_invalid_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([0, None, -5, 50_256, 10**9],)]
    )

    decoded = ids_df.select(bpe.decode("ids", vocabulary).cast("string")).collect()

    assert [row[0] for row in decoded] == ["", "", "!" + "�" * 4]


def test_query_matches_tiktoken(spark, sample_dir, library):
    def build_expected_row(row: dict) -> tuple:
        token_ids = library.encode_ordinary(row["text"] or "")
        hash_inputs = " ".join(map(str, token_ids)), row["text"] or ""
        return (
            row["doc_id"],
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    rows = queries.bpe_round_trip(spark, sample_dir).collect()

    assert sorted(rows) == sorted(
        map(build_expected_row, table(sample_dir, "documents"))
    )

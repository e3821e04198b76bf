"""Compare the tokenizer with the tokenizers library on very long runs of whitespace."""

import pyarrow as pa
import tokenizers

from hoplake.llm.queries import TOKENIZER_FILE
from hoplake.llm.tokenizer import Tokenizer, tokenizer_file


def test_long_whitespace_runs_match_reference_encoding():
    path = tokenizer_file(TOKENIZER_FILE)
    runs = ["\n" * length for length in (4_095, 4_096, 4_097, 4_098, 8_192, 8_193)]
    texts = [f"a{run}{suffix}" for run in runs for suffix in ("", "b", " b")]
    texts += [" " * 1_200_000 + "a", "\n" * 1_200_001]

    expected = tokenizers.Tokenizer.from_file(path).encode_batch(
        texts, add_special_tokens=False
    )

    assert Tokenizer.from_json(path).encode(pa.array(texts)).tolist() == [
        e.ids for e in expected
    ]

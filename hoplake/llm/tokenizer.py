"""Encode text with a ``tokenizer.json`` file, for operators that only need token ids as input.

The BPE merges are applied by tiktoken, which produces the same ids as the tokenizers library in a
fraction of the time. This holds for plain byte-level BPE, so other configurations are rejected.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from hoplake.llm.arrays import to_list_array, lengths_to_offsets

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that consumes long whitespace runs in chunks. tiktoken's regex engine stores a
# backtracking entry per repetition and fails at one million.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)")

# Bytes that byte-level BPE maps to their own code points. The rest map, in order, from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer with regular token ``ranks`` and verbatim ``added`` tokens."""

    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def from_json(cls, path: str) -> "Tokenizer":
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} does not describe a plain byte-level BPE")
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added
        }
        return cls(ranks, added)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, without adding BOS or EOS tokens."""
        encode = partial(self._encoding.encode_to_numpy, allowed_special="all")
        ids = [encode(text) for text in texts.to_pylist()]
        return to_list_array(
            np.concatenate(ids).view(np.int32),
            lengths_to_offsets([len(row) for row in ids]),
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=_CHUNKED_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.added,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        config["normalizer"],
        config["truncation"],
        config["padding"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options += map(str.isspace, token["content"])
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)

"""Pre-tokenization for byte-level BPE, so each distinct word in a batch is encoded only once."""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from hoplake.llm.arrays import (
    to_binary_array,
    bytes_and_offsets,
    list_offsets,
    to_list_array,
)
from hoplake.llm.tokenizer import SPLIT_PATTERN

# Covers the leading byte of every UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space or line feed whose next byte cannot start whitespace.

    ``SPLIT_PATTERN`` always starts a match at these positions, so it finds the same matches in the
    parts as in the whole text.
    """
    data, offsets = bytes_and_offsets(texts)
    space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[~_MAY_START_SPACE[data[space_idx + 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def split_pretokens(words: pa.Array, unsupported_chars: frozenset[str]) -> pa.ListArray:
    """Return each word's ``SPLIT_PATTERN`` matches as bytes.

    Characters in ``unsupported_chars`` are matched as symbols rather than letters or digits.
    """
    pattern = regex.compile(SPLIT_PATTERN)
    pretokens = []
    offsets = [0]
    for word in words.to_pylist():
        if word.isascii() or unsupported_chars.isdisjoint(word):
            pretokens += pattern.findall(word)
        else:
            masked_word = "".join(
                "\ufffd" if char in unsupported_chars else char for char in word
            )
            pretokens += [
                word[slice(*match.span())] for match in pattern.finditer(masked_word)
            ]
        offsets.append(len(pretokens))
    return to_list_array(pa.array(pretokens, pa.binary()), offsets)


def encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the token ids of each row's parts, calling ``encode`` on distinct parts only."""
    dictionary_array = parts.flatten().dictionary_encode()
    token_ids = encode(dictionary_array.dictionary).take(dictionary_array.indices)
    return to_list_array(
        token_ids.flatten(), list_offsets(token_ids)[list_offsets(parts)]
    )


@cache
def too_new_letters() -> frozenset[str]:
    """Return the letters and digits that tiktoken's older Unicode version treats as symbols."""
    alphanumeric = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = "".join(regex.findall(f"{alphanumeric}+", all_chars))
    ranks = {bytes([byte]): byte for byte in range(256)}
    alnum_encoding = tiktoken.Encoding(
        "", pat_str=alphanumeric, mergeable_ranks=ranks, special_tokens={}
    )
    return frozenset(alnum_chars).difference(
        alnum_encoding.decode(alnum_encoding.encode_ordinary(alnum_chars))
    )

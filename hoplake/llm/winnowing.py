"""Document fingerprinting based on Schleimer, Wilkerson and Aiken, "Winnowing" (2003).

Each k-gram of ``gram_size`` code points is hashed, and the minimum of each sliding window of
``window_size`` hashes is kept with its position. Two texts with a common substring of
``gram_size + window_size - 1`` code points are guaranteed to share a hash within that substring.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from hoplake.functions.columns import ColumnOrName
from hoplake.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    row_indices,
    run_offsets,
)
from hoplake.llm.tasks import map_texts

FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"

# These defaults guarantee a match for any common substring of at least 50 code points.
GRAM, WINDOW = 16, 35

# The rolling hash is a polynomial in HASH_BASE modulo 2 ** 64. PADDING_CHAR pads short texts.
HASH_BASE = 0x9E3779B97F4A7C15
PADDING_CHAR = "\uffff"

_POSITION_BITS = 16
_WINDOWS_PER_CHUNK = 1 << (_POSITION_BITS - 1)
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)


def fingerprint(
    text: ColumnOrName, gram_size: int = GRAM, window_size: int = WINDOW
) -> Column:
    """Return each text's selected ``hashes`` and their zero-based code point ``positions``.

    Ties within a window go to the rightmost hash. Null or empty texts have no hashes, and other
    texts shorter than a window have one. Long texts are hashed in chunks, without truncation.
    Rows are processed independently, so duplicate rows, extra columns and empty DataFrames need no
    special handling.
    """
    if min(gram_size, window_size) < 1 or gram_size + window_size > _WINDOWS_PER_CHUNK:
        raise ValueError(
            f"gram and window must be positive, and {_WINDOWS_PER_CHUNK} at most in sum"
        )
    return map_texts(
        text, lambda texts: winnow(texts, gram_size, window_size), FINGERPRINT_SCHEMA
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def winnow(texts: pa.Array, gram_size: int, window_size: int) -> pa.StructArray:
    """Fingerprint a batch of non-null texts by concatenating them with padding in between."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    padding = PADDING_CHAR * (gram_size + window_size)
    concatenated = padding.join([*texts.to_pylist(), padding])
    text_starts = lengths_to_offsets(lengths + len(padding))

    def build_start_mask(span: int) -> np.ndarray:
        """Mark where ``span`` code points fit in a text, and where short non-empty texts start."""
        num_starts = np.where(lengths > 0, np.maximum(lengths - span + 1, 1), 0)
        run_lengths = np.column_stack(
            [num_starts, lengths + len(padding) - num_starts]
        ).ravel()
        return np.pad(
            np.repeat(np.tile([True, False], len(texts)), run_lengths),
            (0, len(padding)),
        )

    is_gram_start = build_start_mask(gram_size)
    is_window_start = build_start_mask(gram_size + window_size - 1)
    hashes, positions = [], []
    for start in range(0, text_starts[-1], _WINDOWS_PER_CHUNK):
        chunk_hashes = _rolling_hashes(
            concatenated[
                start : start + _WINDOWS_PER_CHUNK + gram_size + window_size - 2
            ],
            gram_size,
        )
        selected = _rightmost_minima(
            chunk_hashes, is_gram_start[start:][: len(chunk_hashes)], window_size
        )
        selected = selected[is_window_start[start:][: len(selected)]]
        selected = selected[run_offsets(selected)[:-1]]
        hashes.append(chunk_hashes[selected])
        positions.append(start + selected)

    hashes = np.concatenate(hashes).view(np.int64)
    positions = np.concatenate(positions)
    unique_indices = run_offsets(positions)[:-1]
    offsets = np.searchsorted(positions[unique_indices], text_starts)
    relative_positions = (
        positions[unique_indices] - text_starts[row_indices(offsets)]
    ).astype(np.int32)
    columns = [
        to_list_array(hashes[unique_indices], offsets),
        to_list_array(relative_positions, offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["hashes", "positions"])


def _rolling_hashes(text: str, gram_size: int) -> np.ndarray:
    """Hash each k-gram as a difference of prefix sums, so cost is independent of ``gram_size``."""
    code_points = np.frombuffer(f"\0{text}".encode("utf-32-le"), np.uint32)
    prefix_sums = np.cumsum(code_points * _powers(HASH_BASE)[: len(code_points)])
    differences = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    return mix64(differences * _powers(pow(HASH_BASE, -1, 2**64))[: len(differences)])


def _rightmost_minima(
    hashes: np.ndarray, is_valid: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Each hash's low bits are replaced with its inverted position, so ties go to the rightmost.
    """
    sort_keys = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    sort_keys[~is_valid] = np.iinfo(np.uint64).max
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        covered += step
    return (~sort_keys & _POSITION_MASK).view(np.int64)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * (1 << _POSITION_BITS), np.uint64))

"""NumPy views of Arrow arrays, and vectorized hashing for batches of text.

Variable-length rows are stored as a flat ``values`` array and ``offsets``, whose length is the row
count plus one: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes or elements per slice, sized to keep temporary arrays in the CPU cache.
SLICE_SIZE = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Unsigned sums wrap around on overflow."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view and row offsets for a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or elements, without splitting any text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    for start, end in pairwise(run_offsets(starts // size)):
        yield values[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and length in ``data``, and offsets that group the words by text."""
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def hash_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span's length and its prefix of up to eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    prefixes = uint64_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    return mix64(prefixes + lengths.astype(np.uint64) * _GOLDEN_RATIO)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Spans can be any length."""
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * positions_in_row(chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + chunk_offsets
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    return row_sums(
        hash_prefixes(data, chunk_starts, remaining_bytes),
        lengths_to_offsets(chunk_counts),
    )


def quantize(weights: np.ndarray, bits: int) -> np.ndarray:
    """Round to multiples of ``2 ** -bits``.

    Sums of quantized values are exact in any order, so scores are independent of batching and
    deterministic across task retries.
    """
    return (np.round(weights * 2.0**bits) / 2.0**bits).astype(np.float32)

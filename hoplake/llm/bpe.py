"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens in ordinary text are vocabulary tokens and are resolved in batches with a minimal
perfect hash. The rest fall back to pairwise merging, using a heap over a linked list of bytes.
"""

import base64
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from hoplake.functions.columns import ColumnOrName
from hoplake.llm.arrays import (
    to_binary_array,
    bytes_and_offsets,
    list_offsets,
    to_list_array,
)
from hoplake.llm.perfect_hash import PerfectHash
from hoplake.llm.pretokens import (
    encode_parts,
    split_pretokens,
    split_words,
    too_new_letters,
)
from hoplake.llm.tasks import map_texts, map_values, broadcast_model

# Larger slices contain more repeated words.
_SLICE_BYTES = 4 * 2**20

# Limits for the per-worker cache of merged short pre-tokens (about 100 MB).
_MAX_CACHED_PRETOKENS = 690_000
_MAX_CACHED_PRETOKEN_BYTES = 32

_TOMBSTONE = -1
_REPLACEMENT = "\ufffd".encode()


class Vocabulary:
    """A byte-level BPE vocabulary ordered by rank. A token's rank is also its id."""

    def __init__(self, tokens: list[bytes]):
        if sum(len(token) == 1 for token in tokens) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._hash = PerfectHash.of(self._tokens)
        self._id_in_slot = np.argsort(self._hash.slots(self._tokens)).astype(np.int32)
        self._byte_ids = self.ids_of(
            pa.array(bytes([byte]) for byte in range(256))
        ).tolist()
        self._too_new = too_new_letters()
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line. Ranks must be contiguous from 0."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(lines))):
            raise ValueError(f"{path}: the ranks repeat or have gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def ids_of(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return the token id of each string, or -1 if it is not in the vocabulary."""
        ids = self._id_in_slot[self._hash.slots(strings)]
        is_token = pc.equal(self._tokens.take(ids), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_token, ids, -1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        def encode_words(words: pa.Array) -> pa.ListArray:
            return encode_parts(
                split_pretokens(words, self._too_new), self._encode_pretokens
            )

        return encode_parts(split_words(texts), encode_words)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens)
        id_to_bytes = pa.concat_arrays([self._tokens, pa.array([_REPLACEMENT])])
        tokens = id_to_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        data, offsets = bytes_and_offsets(tokens)
        return to_binary_array(data, offsets[list_offsets(ids)])

    def _encode_pretokens(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        ids = self.ids_of(pretokens)
        is_miss = pa.array(ids < 0)
        cache_get = self._remembered.get
        merged = [
            cache_get(miss) or self._learn(miss)
            for miss in pretokens.filter(is_miss).tolist()
        ]
        direct_ids = to_binary_array(ids, ids.itemsize * np.arange(len(ids) + 1))
        packed = pc.replace_with_mask(
            direct_ids, is_miss, pa.array(merged, pa.binary())
        )
        data, offsets = bytes_and_offsets(packed)
        return to_list_array(data.view(np.int32), offsets // ids.itemsize)

    def _learn(self, pretoken: bytes) -> bytes:
        packed = array("i", self._merge(pretoken)).tobytes()
        if len(self._remembered) == _MAX_CACHED_PRETOKENS:
            self._remembered.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES:
            self._remembered[pretoken] = packed
        return packed

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent tokens in ``O(n log n)``, lowest rank first and leftmost on ties."""
        merge_ranks, size = self._joined, len(pretoken)
        ids = [*map(self._byte_ids.__getitem__, pretoken), _TOMBSTONE]
        next_index = list(range(1, size + 2))
        prev_index = list(range(-1, size))
        heap = [
            (rank, left)
            for left in range(size - 1)
            if (rank := merge_ranks[ids[left]].get(ids[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if merge_ranks[ids[left]].get(ids[right]) != rank:
                continue
            ids[left], ids[right] = rank, _TOMBSTONE
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if (next_rank := merge_ranks[ids[before]].get(rank)) is not None:
                heappush(heap, (next_rank, before))
            if (next_rank := merge_ranks[rank].get(ids[after])) is not None:
                heappush(heap, (next_rank, left))
        return [token for token in ids if token != _TOMBSTONE]

    @cached_property
    def _joined(self) -> list[dict[int, int]]:
        """Merged token ids, indexed by ``[left][right]``. The last entry is for ``_TOMBSTONE``."""
        tokens = self._tokens.to_pylist()
        merge_ranks = [{} for _ in range(len(tokens) + 1)]
        splittable = range(len(tokens))
        for split in range(1, max(map(len, tokens))):
            splittable = [rank for rank in splittable if len(tokens[rank]) > split]
            left_ids = self.ids_of(
                pa.array([tokens[rank][:split] for rank in splittable])
            ).tolist()
            right_ids = self.ids_of(
                pa.array([tokens[rank][split:] for rank in splittable])
            ).tolist()
            for left, right, rank in zip(left_ids, right_ids, splittable, strict=True):
                if left >= 0 and right >= 0:
                    merge_ranks[left][right] = rank
        return merge_ranks


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode each text as an ``array<int>`` of token ids, with no special tokens.

    Null or empty text gives an empty array. Long texts and words are not truncated. Rows are
    encoded independently, so duplicates, extra columns and empty inputs need no special handling.
    """
    vocab_bc = broadcast_model(vocabulary)
    return map_texts(
        text, lambda texts: vocab_bc.value.encode(texts), "array<int>", _SLICE_BYTES
    )


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to ``binary``, since a slice of ids may end mid-character.

    A null array decodes to empty bytes, and a null or unknown id to the replacement character U+FFFD.
    """
    vocab_bc = broadcast_model(vocabulary)
    ids = coalesce(ids, F.array().cast("array<int>"))
    return map_values(ids, lambda batch: vocab_bc.value.decode(batch), "binary")

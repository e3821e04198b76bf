"""A minimal perfect hash of byte strings, with vectorized construction and lookup.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from hoplake.llm.arrays import bytes_and_offsets, hash_spans, mix64


@dataclass(frozen=True)
class PerfectHash:
    """Maps the ``n`` strings it was built from one-to-one onto ``0 .. n - 1``.

    Strings are hashed into ``n`` buckets. A bucket's displacement is either the seed that maps all
    its strings to free slots or, for a single-string bucket, the bitwise complement of its slot.
    """

    displacements: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "PerfectHash":
        keys, size = _hash_keys(strings), len(strings)
        if len(np.unique(keys)) < size:
            raise ValueError("A perfect hash needs distinct strings")
        buckets = _to_bucket_indices(keys, size)
        bucket_sizes = np.bincount(buckets, minlength=size)
        displacements = np.zeros(size, np.int64)
        is_occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes[buckets] == bucket_size)
            seeds = count(1)
            while len(pending):
                displacements[buckets[pending]] = seed = next(seeds)
                slots = _to_bucket_indices(mix64(keys[pending] + np.uint64(seed)), size)
                has_collision = is_occupied[slots] | (np.bincount(slots)[slots] > 1)
                must_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
                is_occupied[slots[~must_retry]] = True
                pending = pending[must_retry]
        displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        return cls(displacements)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return each string's slot. Unknown strings also map to a slot, so verify the stored key."""
        keys = _hash_keys(strings)
        size = len(self.displacements)
        displacements = self.displacements[_to_bucket_indices(keys, size)]
        seeded_slots = _to_bucket_indices(
            mix64(keys + displacements.astype(np.uint64)), size
        )
        return np.where(displacements < 0, ~displacements, seeded_slots)


def _hash_keys(strings: pa.Array) -> np.ndarray:
    data, offsets = bytes_and_offsets(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _to_bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys % np.uint64(size)).astype(np.int64)

"""Word shingle sets and prefix-filter signatures for set similarity joins.

The prefix filter follows Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for
unstructured text" (2016). Shingles are ordered by ascending frequency. A rare shingle is a
signature by itself. Frequent shingles would generate too many candidate pairs, so they are indexed
only as pairs or triples, and the prefix is extended to compensate.
"""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoplake.llm import arrays
from hoplake.llm.corpus import WHITE_SPACE


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the row offsets."""
    sets = [
        _shingle_sets(chunk, width)
        for chunk in arrays.iter_slices(texts, arrays.SLICE_SIZE)
    ]
    hashes, sizes = map(np.concatenate, zip(*sets, strict=True))
    return hashes, arrays.lengths_to_offsets(sizes)


def compute_signatures(
    shared_shingles: list[int], arities: list[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Compute signatures such that two sets with similarity >= ``threshold`` share at least one.

    ``size`` is the full set size. ``shared_shingles`` lists the shingles that also occur in other
    sets, rarest first, and ``arities`` gives the combination size used to index each. Shingles of
    arity ``k`` are hashed into classes. A set with no matching combination contains at most
    ``k - 1`` prefix shingles per class and must lack the rest. The prefix ends once that puts the
    overlap below the required minimum.

    Each signature maps to an upper bound on the overlap with a set that shares no earlier one.
    """
    min_overlap = ceil(threshold * size)
    signatures = defaultdict(int)
    for num_classes in _class_counts(min_overlap, size, threshold):
        max_overlap = len(shared_shingles)
        class_members = defaultdict(list)
        for shingle, arity in zip(shared_shingles, arities, strict=True):
            if max_overlap < min_overlap:
                break
            num_others = arity - 1 if num_classes else 0
            preceding = (
                class_members[arity, shingle % num_classes] if num_others else []
            )
            for others in combinations(preceding, num_others):
                signature = (shingle + sum(others)) % 2**63
                signatures[signature] = max(signatures[signature], max_overlap)
            max_overlap -= len(preceding) >= num_others
            preceding.append(shingle)
    return signatures


def _class_counts(min_size: int, max_size: int, threshold: Fraction) -> list[int]:
    """Return the per-arity class counts for a range of set sizes. A pair uses its smaller set's.

    About one class per prefix shingle keeps the number of combinations low at any text length.
    The first shingle in a pair class and the first two in a triple class do not tighten the overlap
    bound, so a set needs three spare shingles per class. Sets too small for that use zero classes
    and index each shingle individually.
    """

    def class_count_bits(size: int) -> int:
        min_overlap = ceil(threshold * size)
        return min(size - min_overlap + 1, (min_overlap - 1) // 3).bit_length()

    return [
        (1 << bits) // 2
        for bits in range(class_count_bits(min_size), class_count_bits(max_size) + 1)
    ]


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.bytes_and_offsets(pc.ascii_lower(texts))
    starts, lengths, offsets = arrays.word_spans(data, offsets, WHITE_SPACE.encode())
    word_hashes = arrays.hash_spans(data, starts, lengths)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = np.repeat(offsets[:-1], shingle_counts) + arrays.positions_in_row(
        shingle_counts
    )
    words_left = np.repeat(offsets[1:], shingle_counts) - shingle_starts
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for step in range(width):
        hashes = arrays.mix64(
            hashes
            + word_hashes.take(shingle_starts + step, mode="clip") * (step < words_left)
        )

    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.run_offsets(hashes, arrays.row_indices(offsets))[:-1]
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))

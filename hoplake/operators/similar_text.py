"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs.

Strings are only compared within *blocks*. A block's *anchors* all have the same length; its other
members are the same length or slightly shorter. A block with too many anchors is split before
comparison: if an anchor is divided into k + 1 segments, k edits leave at least one segment intact
and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011), so strings that share
no segment need not be compared.

Names often share substrings ("... Brewing Company"), so some sub-blocks are still oversized.
Removing the shared segment from two similar strings leaves similar remainders, so those blocks are
split again on the remainders, until they are small enough or their members differ in at most k
characters.

A string is shuffled once for every block it belongs to. Keys with few strings therefore skip
splitting: each forms a single block in which every string is an anchor.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_count,
    bitwise_not,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_lookup, join_salted, never_broadcast
from hoplake.sources.scratch import materialize, materialize_and_count

ANCHORS_PER_BLOCK = 64


def find_similar_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Return all pairs of distinct strings with the same keys and edit distance <= ``max_edits``.

    ``df`` must be unique on the keys and text column, with no nulls in them.
    The result has the keys, ``left`` and ``right`` (in code point order), and their ``distance``.
    ``anchors_per_block`` is the threshold for splitting a block; it only affects performance.
    """
    texts = df.select(
        *keys,
        col(text_col).alias("text"),
        _character_bitmask(text_col).alias("alphabet"),
    )
    # The number of anchors a string may be compared with across its initial blocks.
    size_threshold = (max_edits + 1) * anchors_per_block
    small_groups, large_groups = _split_by_size(
        materialize(texts), keys, size_threshold
    )
    unsplit_blocks = small_groups.withColumns({"block": lit(0), "is_anchor": lit(True)})
    refined_blocks = _refine_blocks(
        _build_initial_blocks(large_groups, keys, max_edits),
        max_edits,
        anchors_per_block,
    )
    # A split key can yield the same pair in several blocks. Other pairs repeat only if input rows do.
    pairs = _compare_within_blocks(refined_blocks, keys, max_edits).distinct()
    return pairs.unionByName(
        _compare_within_blocks(
            unsplit_blocks, keys, max_edits, largest_block=size_threshold
        )
    ).distinct()


def _split_by_size(
    texts: DataFrame, keys: Sequence[str], size_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``texts`` into key groups with at most ``size_threshold`` rows and larger groups."""
    keyed = texts.withColumn("block", xxhash64(struct(*keys)))
    group_sizes = keyed.groupBy("block").count()
    large_blocks, block_count = materialize_and_count(
        group_sizes.filter(col("count") > size_threshold).drop("count")
    )
    return (
        join_lookup(
            keyed, large_blocks, ["block"], "left_anti", lookup_rows=block_count
        ).drop("block"),
        join_lookup(
            keyed, large_blocks, ["block"], "left_semi", lookup_rows=block_count
        ).drop("block"),
    )


def _refine_blocks(
    members: DataFrame, max_edits: int, anchors_per_block: int
) -> DataFrame:
    """Split oversized blocks repeatedly until none remain."""
    final_blocks = []
    while True:
        oversized, block_count = materialize_and_count(
            _find_oversized_blocks(members, max_edits, anchors_per_block)
        )
        if not block_count:
            return reduce(DataFrame.unionByName, final_blocks, members)
        final_blocks.append(
            join_lookup(
                members, oversized, ["block"], "left_anti", lookup_rows=block_count
            )
        )
        members = join_lookup(
            members, oversized, ["block"], "left_semi", lookup_rows=block_count
        )
        members = _split_blocks(
            materialize(_strip_common_affixes(members, block_count)), max_edits
        )


def _build_initial_blocks(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Assign each string to the blocks for anchors of its length and up to ``max_edits`` longer."""
    length_diffs = explode(sequence(lit(0), lit(max_edits))).alias("shortfall")
    return (
        materialize(texts)
        .select("*", length_diffs)
        .withColumns(
            {
                "block": xxhash64(*keys, length("text") + col("shortfall")),
                "rest": col("text"),
                "is_anchor": col("shortfall") == 0,
            }
        )
    )


def _character_bitmask(text_col: str) -> Column:
    """Encode a string's characters as a 64-bit mask. An edit sets and clears at most one bit each."""
    return expr(
        f"aggregate(split(`{text_col}`, ''), 0L, (bits, c) -> bits | 1L << ascii(c) % 64)"
    )


def _segment_shifts(max_edits: int) -> Column:
    """Return the (segment, shift) pairs to probe, indexed by length difference from the anchor.

    At least one intact segment is preceded by no more edits than segments, and likewise followed
    by no more edits than segments, which bounds its shift.
    """

    def shifts_for_length_diff(length_diff: int) -> Column:
        return array(
            *[
                struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
                for segment in range(max_edits + 1)
                for shift in range(-segment, segment + 1)
                if abs(shift + length_diff) <= max_edits - segment
            ]
        )

    return array(*map(shifts_for_length_diff, range(max_edits + 1)))


def _split_blocks(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one sub-block per segment it could share with an anchor."""
    remainder = col("rest")
    segment = col("segment")

    def segment_boundary(index: Column) -> Column:
        return ((length(remainder) + col("shortfall")) * index / (max_edits + 1)).cast(
            "int"
        )

    segments = members.select(
        "*", inline(_segment_shifts(max_edits)[col("shortfall")])
    ).withColumns(
        {
            "start": segment_boundary(segment) + col("shift"),
            "end": segment_boundary(segment + 1) + col("shift"),
        }
    )
    start, end = col("start"), col("end")
    return (
        segments.filter((start >= 0) & (end <= length(remainder)))
        .withColumns(
            {
                "block": xxhash64(
                    "block", segment, substr(remainder, start + 1, end - start)
                ),
                "rest": concat(left(remainder, start), substr(remainder, end + 1)),
                "is_anchor": col("is_anchor") & (col("shift") == 0),
            }
        )
        .select(members.columns)
    )


def _find_oversized_blocks(
    members: DataFrame, max_edits: int, anchors_per_block: int
) -> DataFrame:
    """Return blocks with too many anchors, except those whose anchors are all certain to match."""
    anchors = members.filter(col("is_anchor") & (length("rest") > max_edits))
    return (
        anchors.groupBy("block")
        .count()
        .filter(col("count") > anchors_per_block)
        .drop("count")
    )


def _strip_common_affixes(members: DataFrame, block_count: int) -> DataFrame:
    """Strip each block's common prefix and suffix; splitting on them would only copy the block."""

    def common_prefix_length(text: Column) -> Column:
        # A prefix shared by the lexicographic min and max is shared by every string between them.
        char_matches = zip_with(
            split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
        )
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    remainder = col("rest")
    members = members.distinct()
    affix_lengths = members.groupBy("block").agg(
        common_prefix_length(remainder).alias("head"),
        common_prefix_length(reverse(remainder)).alias("tail"),
        F.min(length(remainder)).alias("shortest"),
    )
    strip_length = least(col("head") + col("tail"), col("shortest"))
    stripped = substr(remainder, col("head") + 1, length(remainder) - strip_length)
    with_affix_lengths = join_lookup(
        members, affix_lengths, ["block"], lookup_rows=block_count
    )
    return with_affix_lengths.withColumn("rest", stripped).select(members.columns)


def _compare_within_blocks(
    members: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    largest_block: int | None = None,
) -> DataFrame:
    """Match members to anchors by edit distance, prefiltering on length and character bitmask."""

    def select_join_side(df: DataFrame, side: str, *extra_cols: str) -> DataFrame:
        text = col("text").alias(side)
        char_mask = col("alphabet").alias(f"{side}_alphabet")
        return df.select("block", *keys, text, char_mask, *extra_cols)

    def passes_bitmask_filter(side: str, other_side: str) -> Column:
        extra_bits = col(f"{side}_alphabet").bitwiseAND(
            bitwise_not(f"{other_side}_alphabet")
        )
        return bit_count(extra_bits) <= max_edits

    # When all members are anchors, both join sides are identical and reuse one shuffle.
    anchors = select_join_side(members.filter("is_anchor"), "anchor")
    members = select_join_side(members, "member", "is_anchor")
    is_candidate = (
        passes_bitmask_filter("member", "anchor")
        & passes_bitmask_filter("anchor", "member")
        & (F.abs(length("member") - length("anchor")) <= max_edits)
    )
    # A pair of anchors appears in both orders; compare it only once.
    is_canonical_pair = when(col("is_anchor"), col("member") < col("anchor")).otherwise(
        col("member") != col("anchor")
    )
    distance = when(
        is_candidate & is_canonical_pair, levenshtein("member", "anchor", max_edits)
    )
    # Capping anchors bounds the work per member, but shorter members can still skew a block.
    hot_keys = find_hot_keys(members, ["block", *keys], at_most=largest_block)
    scored_pairs = join_salted(
        members, never_broadcast(anchors), ["block", *keys], hot=hot_keys
    ).select(
        *keys,
        least("member", "anchor").alias("left"),
        greatest("member", "anchor").alias("right"),
        distance.alias("distance"),
    )
    return scored_pairs.filter(col("distance") >= 0)

"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated first. The rest are candidates if they share a prefix signature.
Candidate pairs are never enumerated, as their number is quadratic in the size of a near-duplicate
group. Instead, each set is first verified against its anchor, its most typical candidate. Sets with
the same anchor then form blocks, and blocks that share a signature are verified by a matrix product.
"""

from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from hoplake.llm import arrays
from hoplake.llm.corpus import LARGEST_ID, row_key, materialize_parquet
from hoplake.llm.shingle_profiles import (
    COMBINATION_LEVELS,
    NODE_SCHEMA,
    build_shingle_profiles,
)
from hoplake.operators.components import connected_components
from hoplake.operators.groups import first_per_group
from hoplake.operators.joins import join_lookup, join_salted, never_broadcast
from hoplake.sources.scratch import materialize, materialize_and_measure

WIDTH, THRESHOLD = 5, 0.8

SETS_PER_BLOCK = 1_024

_GROUP_COLUMNS = ("anchor", "settled", "lanes")
_SETS_PER_SMALL_BLOCK = 64
# Sets with more shingles than this are weighted proportionally higher when sizing blocks.
_SHINGLES_PER_SET = 512
_COLUMN_BATCH_SIZE = 4_096


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    *,
    count_links: bool = False,
    sets_per_block: int = SETS_PER_BLOCK,
    combination_levels: tuple[int, int] = COMBINATION_LEVELS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of ``width`` words, or a single shingle if it has fewer words. Two documents are linked
    if their Jaccard similarity is at least ``threshold``. Shingles are compared by 64-bit hash.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. This requires
    blockwise comparison of sets already known to share a cluster, so runtime is quadratic in the
    size of a near-duplicate group. The last two arguments only affect performance.

    Null or blank text has no shingles and no links. Every input row produces an output row, even
    with duplicate ids; a null id is treated as the largest. Long texts are not truncated, extra
    columns are ignored, and empty input gives an empty result.
    """
    clusters = _build_clusters(
        docs, width, threshold, count_links, sets_per_block, combination_levels
    )
    component_id = when(col("component.id") < LARGEST_ID, col("component.id"))
    return clusters.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce(component_id, "doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``cluster_near_duplicates`` cluster.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    clusters = _build_clusters(
        docs, width, threshold, False, SETS_PER_BLOCK, COMBINATION_LEVELS
    )
    decisions = clusters.groupBy(
        "node", (col("node") == col("component")).alias("stays")
    ).count()
    duplicates, (n_repeated_keys,) = materialize_and_measure(
        decisions.filter("NOT stays OR count > 1").drop("count"),
        repeated=count_if("stays"),
    )
    keyed_docs = docs.select(
        row_key(LARGEST_ID).alias("node"), struct("*").alias("doc")
    )
    keyed_docs = join_lookup(keyed_docs, duplicates, ["node"], "left")
    deduped = keyed_docs.filter("stays IS NULL")
    if n_repeated_keys:
        deduped = deduped.union(
            first_per_group(keyed_docs.filter("stays"), ["node"], [to_json("doc")])
        )
    return deduped.select("doc.*")


def _build_clusters(
    docs: DataFrame,
    width: int,
    threshold: float,
    count_links: bool,
    sets_per_block: int,
    combination_levels: tuple[int, int],
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    profiles = build_shingle_profiles(docs, width, min_jaccard, combination_levels)
    digest_groups = profiles.filter("size > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    members = join_lookup(
        profiles, digest_groups.filter("copies > 1"), ["digest"], "left"
    )
    members = members.withColumn("original", coalesce("original", "node")).fillna(
        1, "copies"
    )

    sets = members.filter("signatures IS NOT NULL AND node = original")
    edges = materialize_parquet(
        _find_similarity_edges(sets, min_jaccard, count_links, sets_per_block),
        "similar-sets",
    )
    components = connected_components(edges.select("node", "partner")).drop("size")
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    component_lookup = components.join(link_counts, "node", "left").withColumnRenamed(
        "node", "original"
    )
    return join_lookup(members, component_lookup, ["original"], "left").withColumns(
        {
            "component": coalesce("component", "original"),
            "n_links": coalesce("links", lit(0)) + col("copies") - 1,
        }
    )


def _find_similarity_edges(
    sets: DataFrame, min_jaccard: Fraction, count_links: bool, sets_per_block: int
) -> DataFrame:
    """Return (``node``, ``partner``) edges spanning each cluster, with partial ``links`` counts."""
    postings = materialize_parquet(
        _candidate_postings(sets, min_jaccard), "shared-signatures"
    )
    anchors = postings.groupBy("node").agg(F.min("typical")["node"].alias("anchor"))
    sets = sets.select("node", "size", "shared", "copies")
    sets = materialize_parquet(sets.join(anchors, "node"), "candidate-sets")

    anchored = sets.select("node", "size", "anchor", lit(False).alias("settled"))
    anchored = materialize(
        anchored if count_links else _compare_to_anchors(sets, min_jaccard)
    )
    cells = _cells(postings, _assign_blocks(anchored, sets_per_block))
    verified_edges = (
        cells.join(never_broadcast(sets.drop("anchor")), "node")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _verify_candidate_pairs(cell, min_jaccard),
            f"node {NODE_SCHEMA}, partner {NODE_SCHEMA}, links long",
        )
    )
    anchor_edges = anchored.filter("settled").select(
        "node", col("anchor").alias("partner")
    )
    return verified_edges.unionByName(anchor_edges, allowMissingColumns=True)


def _candidate_postings(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return candidate (``node``, ``signature``) rows with each signature's most ``typical`` set.

    A signature must occur in several sets, and its overlap bound (``reach``) must meet the threshold
    against the smallest of them. This prunes the many texts that share a template but are dissimilar.
    """
    exploded = explode("signatures").alias("signature", "reach")
    postings = sets.select("node", "size", "oddity", exploded)
    signature_stats = postings.groupBy("signature").agg(
        F.min(struct("oddity", "node")).alias("typical"),
        F.min("size").alias("smallest"),
        count("*").alias("holders"),
    )
    signature_stats = materialize(signature_stats.filter("holders > 1").drop("holders"))
    shared_postings = join_salted(
        postings, never_broadcast(signature_stats), ["signature"]
    )
    is_candidate = _is_similar(col("reach"), col("size") + col("smallest"), min_jaccard)
    return shared_postings.filter(is_candidate).select("node", "signature", "typical")


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_jaccard: Fraction
):
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return (
        overlap * (min_jaccard.denominator + min_jaccard.numerator)
        >= size_sum * min_jaccard.numerator
    )


def _compare_to_anchors(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Flag sets that match their anchor as ``settled``; those sharing an anchor skip comparison."""
    anchors = sets.select("node", "size", "shared").toDF(
        "anchor", "anchor_size", "anchor_shared"
    )
    pairs = join_salted(sets, never_broadcast(anchors), ["anchor"], "left")
    overlap = size(array_intersect("shared", "anchor_shared")).cast("long")
    matches_anchor = _is_similar(overlap, col("size") + col("anchor_size"), min_jaccard)
    return pairs.select(
        "node", "size", "anchor", matches_anchor.eqNullSafe(True).alias("settled")
    )


def _assign_blocks(anchored: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash each node to one block (``lane``) of the ``lanes`` in its (anchor, settled) group.

    Each group gets enough blocks to bound their size. It is split further, down to a minimum block
    size, until there are enough block pairs to fill all shuffle partitions.
    """
    n_partitions = int(anchored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight = F.sum(greatest(col("size") / _SHINGLES_PER_SET, lit(1)))
    min_blocks = least(count("*") / _SETS_PER_SMALL_BLOCK, lit(isqrt(2 * n_partitions)))
    n_blocks = ceil(greatest(least(weight / sets_per_block, count("*")), min_blocks))
    large_groups = (
        anchored.groupBy("anchor", "settled")
        .agg(n_blocks.alias("lanes"))
        .filter("lanes > 1")
    )
    nodes = join_lookup(anchored, large_groups, ["anchor", "settled"], "left").fillna(
        1, "lanes"
    )
    return nodes.select(
        "node", *_GROUP_COLUMNS, pmod(xxhash64("node"), "lanes").alias("lane")
    )


def _cells(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each node to a block pair (``cell``) for every block in its candidate groups.

    Candidate groups are those that share the node's anchor or contain one of its signatures.
    """
    block_postings = materialize_parquet(
        postings.select("node", "signature").join(blocks, "node"), "placed-signatures"
    )
    other_group_cols = [f"other_{name}" for name in _GROUP_COLUMNS]

    def join_groups(nodes: DataFrame, join_key: str, condition: str) -> DataFrame:
        groups = materialize(
            nodes.select(join_key, *_GROUP_COLUMNS)
            .distinct()
            .toDF(join_key, *other_group_cols)
        )
        return join_salted(nodes, groups, [join_key]).filter(condition)

    def block_key(prefix: str) -> Column:
        return struct(
            *(col(prefix + name).alias(name) for name in (*_GROUP_COLUMNS, "lane"))
        )

    same_anchor = join_groups(blocks, "anchor", "NOT (settled AND other_settled)")
    cross_anchor = (
        join_groups(block_postings, "signature", "anchor != other_anchor")
        .drop("signature")
        .distinct()
    )
    block_pairs = (
        same_anchor.unionByName(cross_anchor)
        .withColumn("other_lane", explode(sequence(lit(0), col("other_lanes") - 1)))
        .withColumns({"block": block_key(""), "other": block_key("other_")})
    )
    return block_pairs.selectExpr(
        "node",
        "struct(least(block, other) AS left, greatest(block, other) AS right) AS cell",
        "block <= other AS is_left",
        "block >= other AS is_right",
    )


def _verify_candidate_pairs(cell: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Compare the left and right sets of a block pair and return one row per linked set."""
    left, right = (
        np.flatnonzero(cell[side].to_numpy()) for side in ("is_left", "is_right")
    )
    overlaps = _intersection_sizes(cell["shared"].combine_chunks(), left, right)
    sizes = cell["size"].to_numpy()
    adjacency = np.eye(len(cell), dtype=bool)
    adjacency[np.ix_(left, right)] |= _is_similar(
        overlaps, sizes[left, None] + sizes[right], min_jaccard
    )
    adjacency |= adjacency.T

    roots = np.full(len(cell), -1)
    for node in range(len(cell)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    copies = cell["copies"].to_numpy()
    link_counts = adjacency @ copies - copies
    edges = pa.table(
        {
            "node": cell["node"],
            "partner": cell["node"].take(roots),
            "links": link_counts,
        }
    )
    return edges.filter(link_counts > 0)


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between left sets (rows) and right sets (columns)."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    set_indices = arrays.row_indices(arrays.list_offsets(sets))[order]
    offsets = arrays.run_offsets(shingles[order])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
        col_offsets = offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(col_offsets) - 1), np.float32)
        incidence[
            set_indices[col_offsets[0] : col_offsets[-1]],
            arrays.row_indices(col_offsets),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps

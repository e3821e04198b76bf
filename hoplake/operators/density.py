"""Exact density clustering (DBSCAN) on the sphere, without enumerating pairs in dense areas.

Based on Gan and Tao, "DBSCAN Revisited" (2015). Space is divided into grid cells small enough that
all points in a cell are neighbours. A cell with enough points contains only core points and is
treated as one *unit*; every other point is its own unit. Clusters are the connected components of
neighbouring core units. Points are numbered in id order, and each unit or cluster is identified by
its minimum number, which keeps the joins narrow.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from hoplake.functions.geo import (
    AXES,
    to_cartesian,
    chord_km,
    straight_line_km,
    vector_length,
)
from hoplake.operators.components import connected_components
from hoplake.operators.groups import with_group_aggregates
from hoplake.operators.joins import join_lookup, join_salted
from hoplake.operators.proximity import (
    CELL,
    POSITION,
    TOLERANCE_KM,
    cell_of,
    find_pairs_within_radius,
)
from hoplake.sources.scratch import materialize, materialize_and_count

DENSE_CELL_POINTS = 16

_SEARCH_CELL_SIDE_IN_RADII = 4
_SUBDIVISION = 4


def density_clusters(
    points: DataFrame,
    radius_km: float,
    min_points: int,
    dense_threshold: int = DENSE_CELL_POINTS,
) -> DataFrame:
    """Assign a ``role``, ``cluster`` and ``size`` to each ``id`` by ``latitude`` and ``longitude``.

    A ``core`` point has at least ``min_points`` points within the radius, including itself.
    Connected core points form a cluster, identified by its minimum core id. An ``edge`` (border)
    point is within the radius of a core point and joins the neighbouring cluster with the lowest
    id. The rest are noise, labelled ``alone``. Cells with more than ``dense_threshold`` points are
    compared by bounding box; this setting affects performance only, not the result.
    """
    chord_radius = chord_km(radius_km)
    cell_side = chord_radius / math.sqrt(3)
    points = _assign_units(
        points, cell_side, min_points, max(dense_threshold, min_points)
    )
    neighbours = materialize(_find_unit_neighbours(points, chord_radius, min_points))

    cores = _cluster_cores(
        points, neighbours, _link_dense_units(points, chord_radius, cell_side)
    )
    borders = (
        neighbours.filter("NOT is_core AND unit != other")
        .join(cores.withColumnRenamed("unit", "other"), "other")
        .groupBy("unit")
        .agg(F.min("least").alias("least"), lit("edge").alias("role"))
    )
    roles = cores.withColumn("role", lit("core")).unionByName(borders)
    labelled = join_salted(
        points.select("id", "number", "unit"), roles, ["unit"], "left"
    )
    return _assign_cluster_ids(materialize(labelled.drop("unit")))


def _assign_units(
    points: DataFrame, cell_side: float, min_points: int, dense_threshold: int
) -> DataFrame:
    numbered = points.orderBy("id").withColumn("number", monotonically_increasing_id())
    coords = numbered.withColumns(to_cartesian(*POSITION)).select("id", "number", *AXES)
    coords = materialize(coords).select("*", *cell_of(struct(*AXES), cell_side))
    cell_aggs = {"points": count("*"), "least": F.min("number")}
    unit = when(col("points") >= min_points, col("least")).otherwise(col("number"))
    return materialize(
        with_group_aggregates(coords, CELL, cell_aggs)
        .withColumns({"unit": unit, "packed": col("points") > dense_threshold})
        .drop(*CELL, *cell_aggs)
    )


def _find_unit_neighbours(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return each non-dense ``unit``, its ``is_core`` flag and every neighbouring ``other`` unit.

    A unit is also its own neighbour. Dense (``packed``) units are targets but never probes, which
    bounds both the number of probes that match each point and the number of neighbours per unit.
    """
    sparse_points = points.filter("NOT packed").select("unit", "packed", *AXES)
    dense_sites = points.filter("packed").groupBy("unit", "packed", *AXES)
    dense_counts = dense_sites.agg(count("*").alias("points"))
    side = _SEARCH_CELL_SIDE_IN_RADII * radius
    probes = sparse_points.drop("packed").withColumns(
        {"reach": lit(radius), "side": lit(side)}
    )
    targets = sparse_points.withColumn("points", lit(1)).unionByName(dense_counts)
    neighbours = (
        find_pairs_within_radius(probes, targets, [side])
        .groupBy("probe.unit", "target.unit", "target.packed")
        .agg(F.sum("target.points"))
        .toDF("unit", "other", "other_packed", "points")
    )
    is_core = F.sum("points").over(Window.partitionBy("unit")) >= min_points
    return neighbours.withColumn("is_core", is_core).drop("points")


def _cluster_cores(
    points: DataFrame, neighbours: DataFrame, dense_links: DataFrame
) -> DataFrame:
    """Return each core ``unit`` with the minimum unit of its cluster in ``least``."""
    dense_units = points.filter("packed AND number = unit").select("unit")
    cores = (
        neighbours.filter("is_core AND unit = other").select("unit").union(dense_units)
    )
    # Pairs of non-dense units appear in both directions; keep only one.
    candidates = neighbours.filter("is_core AND (unit < other OR other_packed)")
    links = candidates.join(cores.toDF("other"), "other", "left_semi").select(
        "unit", "other"
    )
    components = connected_components(links.union(dense_links))
    clustered = cores.join(components.withColumnRenamed("node", "unit"), "unit", "left")
    return materialize(
        clustered.select("unit", coalesce("component", "unit").alias("least"))
    )


def _assign_cluster_ids(labelled: DataFrame) -> DataFrame:
    """Add each point's cluster id (the id of the point numbered ``least``) and cluster size."""
    cluster_id = F.max(when(col("number") == col("least"), col("id")))
    aggregates = {"cluster": cluster_id, "size": count("*")}
    members = with_group_aggregates(
        labelled.filter(isnotnull("role")), ["least"], aggregates
    )
    noise = labelled.filter(isnull("role")).withColumn("role", lit("alone"))
    return members.unionByName(noise, allowMissingColumns=True).select(
        "id", "role", *aggregates
    )


def _link_dense_units(points: DataFrame, radius: float, cell_side: float) -> DataFrame:
    """Return the pairs of dense units that have points within ``radius`` of each other.

    A pair of bounding boxes is pruned if their minimum distance exceeds the radius, and links its
    units if their representative points are within the radius. Only the unresolved pairs are
    subdivided into smaller boxes.
    """
    pair_keys = ["unit", "other"]
    points = points.filter("packed")
    links = [points.select("unit", col("unit").alias("other")).limit(0)]
    if points.isEmpty():
        return links[0]

    side = cell_side
    boxes = materialize(_compute_bounding_boxes(points, side))
    # Any two points of linked cells are at most one radius plus two cell diameters apart.
    probes = boxes.withColumns({"reach": lit(3 * radius), "side": lit(6 * radius)})
    pairs = find_pairs_within_radius(probes, boxes, [6 * radius]).filter(
        "probe.unit < target.unit"
    )
    probe, target = col("probe"), col("target")
    while True:
        is_linked = (straight_line_km(probe, target) <= radius) | lit(
            side < TOLERANCE_KM
        )
        pairs = pairs.filter(_min_box_distance(probe, target) <= radius)
        pairs = pairs.withColumns({"unit": probe["unit"], "other": target["unit"]})
        links.append(materialize(pairs.filter(is_linked).select(pair_keys).distinct()))
        pairs, pair_count = materialize_and_count(
            pairs.join(links[-1], pair_keys, "left_anti")
        )
        if not pair_count:
            return reduce(DataFrame.union, links)

        unresolved_units = pairs.select(
            explode(array(*pair_keys)).alias("unit")
        ).distinct()
        points = materialize(
            join_lookup(
                points,
                unresolved_units,
                ["unit"],
                "left_semi",
                lookup_rows=2 * pair_count,
            )
        )
        side /= _SUBDIVISION
        pairs = _expand_to_child_pairs(
            pairs, materialize(_compute_bounding_boxes(points, side))
        )


def _compute_bounding_boxes(points: DataFrame, side: float) -> DataFrame:
    """Return the key, parent key, bounding box and a representative point of each grid cube."""
    point = struct(*AXES)
    cube = struct(*cell_of(point, side)).alias("cube")
    parent = struct(*cell_of(point, side * _SUBDIVISION)).alias("parent")
    boxes = points.groupBy("unit", parent, cube).agg(
        struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
        F.min(point).alias("point"),
    )
    return boxes.select("unit", "parent", "cube", "low", "high", "point.*")


def _min_box_distance(box: Column, other: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""

    def axis_gap(axis: str) -> Column:
        gap_after = other["low"][axis] - box["high"][axis]
        gap_before = box["low"][axis] - other["high"][axis]
        return greatest(gap_after, gap_before, lit(0.0))

    return vector_length([axis_gap(axis) for axis in AXES])


def _expand_to_child_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    children = child_boxes.select("parent", struct("*"))
    cubes = pairs.select("probe.cube", "target.cube").toDF("probe_cube", "target_cube")
    return (
        cubes.join(children.toDF("probe_cube", "probe"), "probe_cube")
        .join(children.toDF("target_cube", "target"), "target_cube")
        .select("probe", "target")
    )

"""Spherical k-means: each hub is the centroid (mean direction) of its assigned points."""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    desc,
    element_at,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from hoplake.functions.geo import AXES, EARTH_RADIUS_KM, to_cartesian, great_circle_km
from hoplake.operators.proximity import POSITION, TOLERANCE_KM
from hoplake.sources.scratch import materialize

log = logging.getLogger(__name__)

Position = tuple[float, float]

CONVERGENCE_TOLERANCE = 0.005

_INIT_PASSES = 4
_INIT_STEPS = 30


def place_hubs(points: DataFrame, num_hubs: int, seed: int = 0) -> DataFrame:
    """Place ``num_hubs`` hubs and assign each ``id`` to the nearest one.

    Returns ``id``, ``hub_no`` (from 1), ``hub_latitude``, ``hub_longitude`` and ``distance_km``.
    Every hub has at least one point; with fewer than ``num_hubs`` distinct positions, each gets its
    own hub. Each iteration is one aggregation of all points into ``num_hubs`` rows. Iteration stops
    when another update would reduce the sum of squared distances by a fraction smaller than
    ``CONVERGENCE_TOLERANCE``.
    """
    points = materialize(
        points.select("id", *POSITION).withColumns(to_cartesian(*POSITION))
    )
    hubs = _initialize_hubs(points, num_hubs, seed)
    if len(hubs) == num_hubs:
        hubs = _iterate_until_converged(points, hubs)
    return _assign_nearest_hub(points, hubs).select(
        "id", "hub_no", "hub_latitude", "hub_longitude", "distance_km"
    )


def _initialize_hubs(points: DataFrame, num_hubs: int, seed: int) -> list[Position]:
    """Choose initial hub positions with k-means|| (Bahmani et al., "Scalable k-means++", 2012).

    Each pass over the points samples ``2 * num_hubs`` more candidates, weighted by point count and
    squared distance to the nearest existing candidate. Every point then adds its weight to its
    nearest candidate, and the small set of weighted candidates is clustered on the driver.
    """
    positions = materialize(
        points.groupBy(*POSITION, *AXES).agg(count("*").alias("weight"))
    )
    candidates = []
    for step in range(_INIT_PASSES):
        uniform = pmod(xxhash64(lit(seed), lit(step), *POSITION), lit(2**52)) + 0.5
        sq_dist = array_min(_squared_chords(candidates)) if candidates else lit(1.0)
        scored = positions.withColumn(
            "urge", F.col("weight") * sq_dist / -F.log(uniform / 2**52)
        )
        candidates += (
            scored.filter("urge > 0")
            .orderBy(desc("urge"), *POSITION)
            .take(2 * num_hubs)
        )
        if len(candidates) <= num_hubs:
            return [(row.latitude, row.longitude) for row in candidates]

    distances = positions.withColumn("chords", _squared_chords(candidates))
    nearest = array_position("chords", array_min("chords")) - 1
    candidate_weights = dict(distances.groupBy(nearest).sum("weight").collect())
    xyz = np.array(
        [[candidates[i][axis] for axis in AXES] for i in sorted(candidate_weights)]
    )
    weights = np.array([candidate_weights[i] for i in sorted(candidate_weights)])
    centres = _kmeans_plus_plus(xyz, weights, num_hubs, np.random.default_rng(seed))
    for _ in range(_INIT_STEPS):
        nearest = np.linalg.norm(xyz[:, None] - centres, axis=2).argmin(axis=1)
        for hub in np.unique(nearest):
            members = nearest == hub
            centres[hub] = np.average(xyz[members], axis=0, weights=weights[members])
    return [_cartesian_to_position(*centre) for centre in centres]


def _squared_chords(candidates: list[Row]) -> Column:
    """Return an array of a point's squared Euclidean distances to the ``candidates``."""
    coords_sql = ", ".join(
        f"array({row.x!r}D, {row.y!r}D, {row.z!r}D)" for row in candidates
    )
    sq_dist_sql = " + ".join(
        f"pow({axis} - other[{i}], 2)" for i, axis in enumerate(AXES)
    )
    return expr(f"transform(array({coords_sql}), other -> {sq_dist_sql})")


def _kmeans_plus_plus(
    xyz: np.ndarray, weights: np.ndarray, num_centres: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres one at a time, by weight and squared distance to the nearest chosen centre."""
    chosen = [0]
    sq_dist = np.full(len(xyz), np.inf)
    while len(chosen) < num_centres:
        sq_dist = np.minimum(sq_dist, ((xyz - xyz[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(
            int(np.argmax(weights * sq_dist / rng.exponential(size=len(xyz))))
        )
    return xyz[chosen]


def _cartesian_to_position(x: float, y: float, z: float) -> Position:
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def _location(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * math.cos(lat)
    return (
        xy_radius * math.cos(lon),
        xy_radius * math.sin(lon),
        EARTH_RADIUS_KM * math.sin(lat),
    )


def _iterate_until_converged(points: DataFrame, hubs: list[Position]) -> list[Position]:
    previous_hubs, previous_cost = hubs, math.inf
    while True:
        regions = _aggregate_regions(points, hubs)
        cost = sum(region.cost for region in regions)
        log.info("%d hubs in use, total of squared distances %.1f", len(regions), cost)
        active = [hubs[region.hub_no - 1] for region in regions]
        if len(active) < len(hubs):
            hubs = active + _find_farthest_position(points, active) * (
                len(hubs) - len(active)
            )
            previous_cost = math.inf
        elif cost >= previous_cost * (1 - CONVERGENCE_TOLERANCE):
            return previous_hubs
        else:
            previous_hubs, previous_cost = hubs, cost
            hubs = [_centroid(region) for region in regions]


def _find_farthest_position(points: DataFrame, hubs: list[Position]) -> list[Position]:
    """Return the position farthest from its nearest hub, to reinitialize an empty cluster.

    The list is empty if every position already coincides with a hub.
    """
    candidates = _assign_nearest_hub(points, hubs).filter(
        F.col("distance_km") > TOLERANCE_KM
    )
    farthest = (
        candidates.orderBy(desc("distance_km"), *POSITION).select(*POSITION).take(1)
    )
    return [tuple(position) for position in farthest]


def _aggregate_regions(points: DataFrame, hubs: list[Position]) -> list[Row]:
    """Return one row of aggregates for each hub with assigned points, ordered by ``hub_no``."""
    constant_coords = [
        when(F.min(col) == F.max(col), F.min(col)).alias(col) for col in POSITION
    ]
    regions = (
        _assign_nearest_hub(points, hubs)
        .groupBy("hub_no")
        .agg(
            F.sum(F.pow("distance_km", 2)).alias("cost"),
            *[F.sum(axis).alias(axis) for axis in AXES],
            *constant_coords,
        )
    )
    return sorted(regions.collect())


def _centroid(region: Row) -> Position:
    if region.latitude is not None and region.longitude is not None:
        return region.latitude, region.longitude
    return _cartesian_to_position(region.x, region.y, region.z)


def _assign_nearest_hub(points: DataFrame, hubs: list[Position]) -> DataFrame:
    def squared_chord(hub: Position) -> Column:
        hub_coords = zip(AXES, _location(*hub), strict=True)
        return expr(
            " + ".join(f"pow({axis} - {value!r}D, 2)" for axis, value in hub_coords)
        )

    def get_hub_value(values: list[float]) -> Column:
        return element_at(lit(values).cast("array<double>"), F.col("hub_no"))

    return (
        points.withColumn(
            "chords", array(*map(squared_chord, hubs)).cast("array<double>")
        )
        .withColumn("hub_no", array_position("chords", array_min("chords")).cast("int"))
        .withColumn("hub_latitude", get_hub_value([latitude for latitude, _ in hubs]))
        .withColumn(
            "hub_longitude", get_hub_value([longitude for _, longitude in hubs])
        )
        .withColumn(
            "distance_km", great_circle_km(*POSITION, "hub_latitude", "hub_longitude")
        )
    )

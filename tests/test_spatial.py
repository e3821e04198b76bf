"""Test nearest neighbours, density clusters and hubs against brute-force pairwise distances."""

import math
import random
from collections import Counter, defaultdict

import pytest

from hoplake.operators.density import density_clusters
from hoplake.operators.hubs import place_hubs
from hoplake.operators.proximity import find_nearest_neighbours
from hoplake.queries.maps import service_hubs
from tests.support import (
    find_connected_components,
    create_df,
    great_circle_km,
    is_located,
    table,
    collect_sorted_tuples,
)

Points = dict[str, tuple[float, float]]


def generate_clustered_points(seed: int) -> Points:
    """Generate clusters of varying density, covering the antimeridian, a pole and duplicates."""
    rng = random.Random(seed)
    cluster_specs = [
        (10, 180, 0.02, 90),
        (-35, 20, 0.3, 60),
        (48, 11, 1e-5, 40),
        (48.0045, 11, 2e-4, 40),
        (48.0092, 11, 2e-4, 40),
        (89.99, 0, 0.004, 20),
    ]
    positions = [
        (min(90.0, rng.gauss(lat, stddev)), (rng.gauss(lon, stddev) + 180) % 360 - 180)
        for lat, lon, stddev, size in cluster_specs
        for _ in range(size)
    ]
    positions = [(lat, 0.0 if lat == 90 else lon) for lat, lon in positions]
    positions += [(0.0, 50 + step * 0.002) for step in range(60)]
    positions += rng.choices(positions, k=15) + [(1.0, 1.0)] * 30 + [(-60.0, -60.0)]
    rng.shuffle(positions)
    return {f"p{i}": position for i, position in enumerate(positions)}


def create_points_df(spark, points: Points):
    rows = [(point_id, *position) for point_id, position in points.items()]
    return create_df(spark, "id string, latitude double, longitude double", rows)


def find_neighbours_within_radius(
    points: Points, radius_km: float
) -> dict[str, list[tuple[float, str]]]:
    return {
        point_id: sorted(
            (round(distance, 9), other_id)
            for other_id, other_pos in points.items()
            if other_id != point_id
            and (distance := great_circle_km(pos, other_pos)) <= radius_km
        )
        for point_id, pos in points.items()
    }


def test_nearest_neighbours_match_brute_force_search(spark, either_route):
    points = generate_clustered_points(1)
    neighbours = find_neighbours_within_radius(points, 10)

    actual = find_nearest_neighbours(
        create_points_df(spark, points), within_km=10
    ).collect()

    assert sorted(row.id for row in actual) == sorted(points)
    for row in actual:
        distance, neighbour = min(neighbours[row.id], default=(None, None))
        assert (row.neighbour_id, row.distance_km) == (
            neighbour,
            pytest.approx(distance, abs=1e-8),
        )


@pytest.mark.parametrize(("seed", "packed_points"), [(1, 1_000), (2, 16), (3, 4)])
def test_density_clusters_match_reference_dbscan(spark, seed, packed_points):
    points = generate_clustered_points(seed)
    adjacency = {
        point_id: [n for _, n in pairs]
        for point_id, pairs in find_neighbours_within_radius(points, 0.5).items()
    }
    core_ids = {
        point_id for point_id, neighbours in adjacency.items() if len(neighbours) >= 3
    }
    core_labels = find_connected_components(
        (core, n)
        for core in core_ids
        for n in [core, *adjacency[core]]
        if n in core_ids
    )
    labels = {
        point_id: min(
            (core_labels[n] for n in [point_id, *neighbours] if n in core_ids),
            default=None,
        )
        for point_id, neighbours in adjacency.items()
    }
    sizes = Counter(filter(None, labels.values()))

    clusters_df = density_clusters(
        create_points_df(spark, points), 0.5, 4, packed_points
    )

    assert collect_sorted_tuples(
        clusters_df, "id", "role", "cluster", "size"
    ) == sorted(
        (
            point_id,
            "core" if point_id in core_ids else "edge" if label else "alone",
            label,
            sizes.get(label),
        )
        for point_id, label in labels.items()
    )


def compute_spherical_centroid(
    positions: list[tuple[float, float]],
) -> tuple[float, float]:
    positions_rad = [tuple(map(math.radians, position)) for position in positions]
    x = sum(math.cos(lat) * math.cos(lon) for lat, lon in positions_rad)
    y = sum(math.cos(lat) * math.sin(lon) for lat, lon in positions_rad)
    z = sum(math.sin(lat) for lat, _ in positions_rad)
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def assert_hubs_converged(assignments: list, points: Points, num_hubs: int) -> None:
    hubs = {row.hub_no: (row.hub_latitude, row.hub_longitude) for row in assignments}
    assert sorted(row.id for row in assignments) == sorted(points)
    assert sorted(hubs) == list(range(1, num_hubs + 1))
    assert len(set(hubs.values())) == num_hubs

    positions_by_hub = defaultdict(list)
    for row in assignments:
        positions_by_hub[row.hub_no].append(points[row.id])
        assigned_km = great_circle_km(points[row.id], hubs[row.hub_no])
        nearest_km = min(great_circle_km(points[row.id], hub) for hub in hubs.values())
        assert row.distance_km == pytest.approx(assigned_km, abs=1e-6)
        assert assigned_km == pytest.approx(nearest_km, abs=1e-6)
    cost_at_centroids = sum(
        great_circle_km(position, centroid) ** 2
        for positions in positions_by_hub.values()
        for centroid in [compute_spherical_centroid(positions)]
        for position in positions
    )
    assert cost_at_centroids >= 0.99 * sum(row.distance_km**2 for row in assignments)


def test_hubs_converge_and_points_are_assigned_to_nearest_hub(spark):
    points = generate_clustered_points(4)

    assert_hubs_converged(
        place_hubs(create_points_df(spark, points), 12).collect(), points, 12
    )


@pytest.mark.parametrize("hubs", [3, 20])
def test_places_one_hub_per_distinct_position_given_enough_hubs(spark, hubs):
    points = {
        "a": (1.0, 2.0),
        "b": (1.0, 2.0),
        "c": (1.0, 2.000001),
        "d": (-40.0, 179.0),
    }

    assignments = place_hubs(create_points_df(spark, points), hubs).collect()

    assert_hubs_converged(assignments, points, 3)
    assert {row.distance_km for row in assignments} == {0.0}


def test_service_hubs_assigns_every_id_with_valid_coordinates(spark, data_dir):
    located_rows = [
        row for row in table(data_dir, "silver_listings") if is_located(row)
    ]
    located_rows.sort(
        key=lambda row: (row["valid_latitude"], row["valid_longitude"]), reverse=True
    )
    located_rows.sort(key=lambda row: row["ingestion_timestamp"])
    points = {
        row["id"]: (row["valid_latitude"], row["valid_longitude"])
        for row in located_rows
    }

    assignments = service_hubs(spark, data_dir).collect()

    assert_hubs_converged(assignments, points, min(20, len(set(points.values()))))

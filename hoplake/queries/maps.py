"""Geospatial queries on brewery locations."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.operators.density import density_clusters
from hoplake.operators.hubs import place_hubs
from hoplake.operators.proximity import find_nearest_neighbours
from hoplake.plans import maps
from hoplake.sources.tables import SILVER_LISTINGS


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per grid cell at three zoom levels.

    Maps can render these cells instead of individual listings. Returns one row per zoom level and
    non-empty cell, with its most common brewery type.
    """
    return maps.compute_grid_density(SILVER_LISTINGS.read(spark, data_dir))


def approx_place_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's centre and bounding box from coordinate quantiles.

    A single outlier would distort a min/max bounding box. Returns one row per state, with the 5th,
    50th and 95th percentiles of latitude and longitude.
    """
    return maps.estimate_place_extents(SILVER_LISTINGS.read(spark, data_dir))


def coordinate_outliers(
    spark: SparkSession, data_dir: str, max_km: float = 50.0, min_points: int = 5
) -> DataFrame:
    """Flag listings whose coordinates are far from the centre of their city.

    Swapped coordinates and missing signs can pass range checks. A city's centre is the median of
    its points; cities with fewer than ``min_points`` are skipped.
    """
    return maps.find_location_outliers(
        SILVER_LISTINGS.read(spark, data_dir), max_km, min_points
    )


def nearest_breweries(
    spark: SparkSession, data_dir: str, within_km: float = 10.0
) -> DataFrame:
    """Find each brewery's nearest neighbour.

    Useful for recommending nearby breweries; a distance of zero suggests a duplicate. Returns one
    row per id with coordinates; the neighbour is null if none is within ``within_km``.
    """
    return find_nearest_neighbours(
        maps.get_latest_positions(SILVER_LISTINGS.read(spark, data_dir)), within_km
    )


def brewery_districts(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5, min_breweries: int = 4
) -> DataFrame:
    """Group breweries into walkable districts using density-based clustering.

    Districts can cross city boundaries. Returns one row per id with coordinates, classified as a
    core point, a border point near a core point, or noise.
    """
    positions = maps.get_latest_positions(SILVER_LISTINGS.read(spark, data_dir))
    clusters = density_clusters(positions, radius_km, min_breweries)
    return clusters.withColumnsRenamed(
        {"cluster": "district_id", "size": "district_size"}
    )


def service_hubs(spark: SparkSession, data_dir: str, hubs: int = 20) -> DataFrame:
    """Cluster breweries into service regions around hubs.

    Useful for planning visits and deliveries by region. Returns one row per id with coordinates,
    including its nearest hub and the distance to it.
    """
    return place_hubs(
        maps.get_latest_positions(SILVER_LISTINGS.read(spark, data_dir)), hubs
    )

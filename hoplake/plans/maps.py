"""Geospatial aggregations and outlier detection for cleaned listings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    percentile_approx,
    posexplode,
)

from hoplake.functions.columns import most_frequent, named
from hoplake.functions.geo import (
    canonical_longitude,
    great_circle_km,
    is_valid_coordinate,
    is_zero_coordinate,
)
from hoplake.functions.text import empty_to_null, is_present
from hoplake.operators.groups import first_per_group, with_lower_medians
from hoplake.schemas import PLACE, TOWN
from hoplake.sources.scratch import materialize

COORDINATES = ("valid_latitude", "valid_longitude")
TOWN_CENTRE = tuple(f"median_{name}" for name in COORDINATES)

# Cell sizes by zoom level. Each is an integer multiple of the finest size and is rolled up from it.
CELL_DEGREES = (4.0, 1.0, 0.25)

EXTENT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_QUANTILE_ACCURACY = 1_000
_MEDIAN_BIN_DEGREES = (1e-3, 1e-9)


def is_located() -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder."""
    return is_valid_coordinate(*COORDINATES) & ~is_zero_coordinate(*COORDINATES)


def get_latest_positions(silver: DataFrame) -> DataFrame:
    """Return the latest valid ``latitude`` and ``longitude`` for each id."""
    located = silver.filter(is_located())
    latest = first_per_group(
        located, ["id"], [desc("ingestion_timestamp"), *COORDINATES]
    )
    latitude, longitude = map(col, COORDINATES)
    position = {
        "latitude": latitude,
        "longitude": canonical_longitude(latitude, longitude),
    }
    return latest.select("id", *named(position))


def compute_grid_density(silver: DataFrame) -> DataFrame:
    """Return the row count and most frequent brewery type per grid cell at each zoom level."""
    min_cell_size = CELL_DEGREES[-1]
    base_cells = (
        silver.filter(is_located())
        .groupBy(
            floor(col("valid_latitude") / min_cell_size).alias("y"),
            floor(col("valid_longitude") / min_cell_size).alias("x"),
            empty_to_null("brewery_type").alias("type"),
        )
        .agg(count("*").alias("rows"))
    )
    zoom_levels = posexplode(
        lit([size / min_cell_size for size in CELL_DEGREES])
    ).alias("zoom", "span")
    cells_by_zoom = base_cells.select("*", zoom_levels).withColumns(
        {f"cell_{axis}": floor(col(axis) / col("span")).cast("int") for axis in "yx"}
    )
    cell_keys = ["zoom", "cell_y", "cell_x"]
    return (
        cells_by_zoom.groupBy(*cell_keys, "type")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(cell_keys)
        .agg(
            F.sum("rows").alias("breweries_qty"),
            most_frequent("type", "rows").alias("top_type"),
        )
    )


def estimate_place_extents(
    silver: DataFrame, quantiles: Mapping[str, float] = EXTENT_QUANTILES
) -> DataFrame:
    """Estimate latitude and longitude quantiles per state, with at most 0.1 percent rank error."""
    axes = dict(zip(("lat", "lon"), COORDINATES, strict=True))
    quantile_aggs = [
        percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            axis
        )
        for axis, column in axes.items()
    ]
    quantile_columns = [
        col(axis)[index].alias(f"{axis}_{name}")
        for axis in axes
        for index, name in enumerate(quantiles)
    ]
    return (
        silver.filter(is_located())
        .groupBy(*PLACE)
        .agg(count("*").alias("located_rows"), *quantile_aggs)
        .select(*PLACE, "located_rows", *quantile_columns)
    )


def get_points_with_town_centres(silver: DataFrame, min_points: int) -> DataFrame:
    """Return the distinct valid points per id and town, with the town's median ``TOWN_CENTRE``.

    Towns with fewer than ``min_points`` points are excluded because their median is unreliable.
    """
    located = silver.filter(is_located() & is_present("city"))
    points = materialize(located.select("id", *TOWN, *COORDINATES).distinct())
    with_centres = with_lower_medians(points, TOWN, COORDINATES, _MEDIAN_BIN_DEGREES)
    return with_centres.filter(col("group_size") >= min_points).drop("group_size")


def find_location_outliers(
    silver: DataFrame, max_km: float, min_points: int
) -> DataFrame:
    """Return the points that are more than ``max_km`` from the centre of their listed town."""
    distance = great_circle_km(*COORDINATES, *TOWN_CENTRE).alias("distance_km")
    distances = get_points_with_town_centres(silver, min_points).select(
        "id", *TOWN, *COORDINATES, distance
    )
    return distances.filter(col("distance_km") > max_km)

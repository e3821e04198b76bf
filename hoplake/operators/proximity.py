"""Exact radius and nearest-neighbour searches on the sphere, using equi-joins on 3D grid cells."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from hoplake.functions.geo import AXES, to_cartesian, great_circle_km, straight_line_km
from hoplake.operators.groups import with_group_aggregates
from hoplake.operators.joins import join_salted, never_broadcast
from hoplake.schemas import schema
from hoplake.sources.scratch import materialize

POSITION = ("latitude", "longitude")
CELL = ("cell_x", "cell_y", "cell_z")

# Compare distances at micrometre precision; anything finer is floating-point noise.
DISTANCE_DECIMALS = 9
TOLERANCE_KM = 10.0**-DISTANCE_DECIMALS

_GRID_LEVELS = 10
_GRID_RATIO = 8

# Morton encoding: shifts and masks that insert two zero bits before each bit of a 21-bit integer.
_MORTON_SHIFT_MASKS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def cell_of(point: Column, side: Column | float) -> list[Column]:
    """Return the point's ``CELL`` indexes in a cubic grid with the given cell side length."""
    return [floor(point[axis] / side).alias(f"cell_{axis}") for axis in AXES]


def find_pairs_within_radius(
    probes: DataFrame, targets: DataFrame, sides: Sequence[float]
) -> DataFrame:
    """Return ``probe`` and ``target`` struct pairs within the probe's search radius (``reach``).

    Both inputs must have Cartesian coordinates. Targets are indexed in one grid per entry of
    ``sides``. Each probe selects its grid with ``side`` and is joined to the cells its radius
    overlaps: at most eight if the side is twice the radius. The cost is linear as long as each cell
    has few probes, which callers must ensure; a cell may contain any number of targets.
    """
    cell_key = xxhash64("side", *CELL).alias("cell")
    probe, target = col("probe"), col("target")

    probe_cells = probes.select(struct("*").alias("probe"), "side")
    for axis, cell_col in zip(AXES, CELL, strict=True):
        first = floor((probe[axis] - probe["reach"]) / col("side"))
        last = floor((probe[axis] + probe["reach"]) / col("side"))
        probe_cells = probe_cells.withColumn(cell_col, explode(sequence(first, last)))

    grid_side = explode(lit(list(sides)).cast("array<double>")).alias("side")
    target_cells = targets.select(struct("*").alias("target"), grid_side)
    target_cells = target_cells.select("*", *cell_of(target, col("side")))

    probe_cells = never_broadcast(probe_cells.select("probe", cell_key))
    candidates = join_salted(
        target_cells.select("target", cell_key), probe_cells, ["cell"]
    )
    return candidates.filter(straight_line_km(probe, target) <= probe["reach"]).drop(
        "cell"
    )


def find_nearest_neighbours(points: DataFrame, within_km: float) -> DataFrame:
    """Find the nearest neighbour in range of each ``id``, by ``latitude`` and ``longitude``.

    Returns ``id``, ``neighbour_id`` and ``distance_km``; the last two are null if no neighbour is
    in range. Ties are broken by the lowest id. Ids at the same position form one *site*. Each site
    limits its search radius to the distance of a known neighbour and uses a grid of matching cell
    size, so the cost per site does not grow with the local density.
    """
    points = materialize(points.select("id", *POSITION))
    points = materialize(
        with_group_aggregates(
            points, POSITION, {"site": F.min("id"), "ids": count("*")}
        )
    )
    sites = points.filter("id = site").drop("id")
    return _find_colocated_neighbours(points).unionByName(
        _find_nearest_other_sites(sites, within_km)
    )


def _find_colocated_neighbours(points: DataFrame) -> DataFrame:
    """Match colocated ids to their site's lowest id, and the lowest id to the second lowest."""
    duplicates = points.filter("id != site")
    second_lowest = duplicates.groupBy("site").agg(F.min("id"))
    neighbours = (
        duplicates.select("id", "site").union(second_lowest).toDF("id", "neighbour_id")
    )
    return neighbours.withColumn("distance_km", lit(0.0))


def _find_nearest_other_sites(sites: DataFrame, within_km: float) -> DataFrame:
    sites = _with_search_radius(sites.withColumns(to_cartesian(*POSITION)), within_km)
    max_side = 2 * (within_km + TOLERANCE_KM)
    level = floor(log(float(_GRID_RATIO), max_side / (2 * col("reach"))))
    side = max_side / F.pow(lit(_GRID_RATIO), least(level, lit(_GRID_LEVELS - 1)))
    sites = materialize(sites.withColumn("side", side))

    singletons = sites.filter("ids = 1").drop("ids")
    grid_sides = [row.side for row in singletons.select("side").distinct().collect()]
    pairs = find_pairs_within_radius(
        singletons, sites.select("site", *POSITION, *AXES), grid_sides
    )

    # Every site also matches itself, which preserves a row for sites with no neighbour in range.
    distance = great_circle_km(
        "probe.latitude", "probe.longitude", "target.latitude", "target.longitude"
    )
    distances = pairs.select("probe.site", "target.site", distance).toDF(
        "id", "neighbour_id", "distance_km"
    )
    in_range = (col("id") != col("neighbour_id")) & (col("distance_km") <= within_km)
    candidate = struct(
        F.round("distance_km", DISTANCE_DECIMALS), "neighbour_id", "distance_km"
    )
    nearest = distances.groupBy("id").agg(
        F.min(when(in_range, candidate)).alias("nearest")
    )
    return nearest.select("id", "nearest.neighbour_id", "nearest.distance_km")


def _with_search_radius(sites: DataFrame, within_km: float) -> DataFrame:
    """Add ``reach``: the distance to the closest Z-order neighbour, capped at ``within_km``.

    Any other site gives a valid upper bound, so batch boundaries cannot affect the search result.
    The bound is also tight: a site sharing a cube with another has a Z-order neighbour in it.
    """

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xyz = np.column_stack([batch[axis].to_numpy() for axis in AXES])
            radii = np.full(len(xyz), float(within_km))
            for offset in (1, 2, 3):
                distances = np.linalg.norm(xyz[offset:] - xyz[:-offset], axis=1)
                radii[offset:] = np.minimum(radii[offset:], distances)
                radii[:-offset] = np.minimum(radii[:-offset], distances)
            yield batch.append_column("reach", pa.array(radii + TOLERANCE_KM))

    return _sort_by_z_order(sites).mapInArrow(
        add_radius, schema(sites.schema, reach=DoubleType())
    )


def _sort_by_z_order(sites: DataFrame) -> DataFrame:
    """Sort by Morton code, using two 21-bit words per axis at a resolution of 4 micrometres."""
    bits, half_extent_km = 21, 8192
    steps_per_km = 4**bits // (2 * half_extent_km)
    quantized = {
        axis: f"floor(({axis} + {half_extent_km}) * {steps_per_km})" for axis in AXES
    }
    words = {
        f"{axis}_{word}": f"({quantized[axis]} >> {shift}) % {2**bits}"
        for word, shift in (("high", bits), ("low", 0))
        for axis in AXES
    }
    encoded = sites.withColumns({name: expr(word) for name, word in words.items()})
    for shift, mask in _MORTON_SHIFT_MASKS:
        encoded = encoded.withColumns(
            {name: expr(f"({name} | ({name} << {shift})) & {mask}") for name in words}
        )
    sort_keys = [
        expr(f"4 * x_{word} + 2 * y_{word} + z_{word}") for word in ("high", "low")
    ]
    return encoded.orderBy(sort_keys).select(sites.columns)

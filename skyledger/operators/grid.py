"""Distance joins implemented as equi-joins on a 3D grid.

Points use Cartesian coordinates (`functions.geo.to_cartesian`), so the poles and the antimeridian need no
special handling. Grid distances are Euclidean and are used to generate candidates; callers resolve borderline
cases with the great-circle distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    chord_distance_m,
    distance_m,
    is_valid_point,
    to_cartesian,
)

# Exceeds the floating-point error in a position, so no true neighbour is pruned.
DISTANCE_TOLERANCE_M = 0.001

_BITS_PER_AXIS = 21


def get_city_sites(catalogue: DataFrame) -> DataFrame:
    """Return `city` and a `site` struct (x, y, z, latitude, longitude) for catalogue rows with valid coordinates."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    site = (
        to_cartesian(latitude, longitude)
        .withField("latitude", latitude)
        .withField("longitude", longitude)
    )
    return catalogue.filter(is_valid_point(latitude, longitude)).select(
        "city", site.alias("site")
    )


def site_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two sites."""
    return distance_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def grid_cell_id(point: Column, cell_size: Column | float) -> Column:
    """Return the ID of the grid cell containing `point`. IDs are unique for cell sizes of at least 7 m."""
    return _pack_cell_indices([F.floor(point[axis] / cell_size) for axis in AXES])


def grid_cell_hash(point: Column, cell_size: float) -> Column:
    """Return a hash of the grid cell containing `point`. Supports any cell size."""
    return F.xxhash64(*(F.floor(point[axis] / cell_size) for axis in AXES))


def bounding_sphere(point: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the `centre` and `radius` of a sphere enclosing all points in a group."""
    bbox_min = F.struct(*(F.min(point[axis]).alias(axis) for axis in AXES))
    bbox_max = F.struct(*(F.max(point[axis]).alias(axis) for axis in AXES))
    centre = F.struct(
        *(((bbox_min[axis] + bbox_max[axis]) / 2).alias(axis) for axis in AXES)
    )
    return centre.alias("centre"), (chord_distance_m(bbox_min, bbox_max) / 2).alias(
        "radius"
    )


def join_points_to_spheres(
    points: DataFrame,
    spheres: DataFrame,
    cell_size: Column | float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point (`site`) to the spheres (`centre`, radius `reach`) that contain it.

    Each sphere is replicated to the cells its bounding box overlaps, while each point maps to one cell, so a pair
    matches at most once. `on` lists additional join keys. A `cell_size` of one to two times `reach` works best.
    """
    centre = F.col("centre")
    search_radius = F.col("reach") + DISTANCE_TOLERANCE_M
    for axis in AXES:
        indices = F.sequence(
            F.floor((centre[axis] - search_radius) / cell_size),
            F.floor((centre[axis] + search_radius) / cell_size),
        )
        spheres = spheres.withColumn(f"_{axis}", F.explode(indices))
    sphere_cells = spheres.withColumn(
        "_cube", _pack_cell_indices([F.col(f"_{axis}") for axis in AXES])
    )
    point_cells = points.withColumn("_cube", grid_cell_id(F.col("site"), cell_size))
    # Prevent a broadcast join, since Spark's size estimates ignore `explode`. A sort-merge join also lets
    # adaptive query execution split skewed cells.
    joined = point_cells.join(sphere_cells.hint("merge"), ["_cube", *on])
    return joined.filter(chord_distance_m(F.col("site"), centre) <= search_radius).drop(
        "_cube", *(f"_{axis}" for axis in AXES)
    )


def _pack_cell_indices(indices: Sequence[Column]) -> Column:
    x, y, z = (index.bitwiseAND(2**_BITS_PER_AXIS - 1) for index in indices)
    return F.shiftleft(x, 2 * _BITS_PER_AXIS) + F.shiftleft(y, _BITS_PER_AXIS) + z

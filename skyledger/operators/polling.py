"""Select which cities to poll, covering the whole catalogue with fewer service calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import arc_to_chord
from skyledger.operators.grid import (
    grid_cell_id,
    get_city_sites,
    join_points_to_spheres,
    site_distance,
)
from skyledger.operators.grouping import union_all
from skyledger.scratch import materialize

# Side lengths, as multiples of the spacing, of the grid cells (one candidate each) and of the districts used for
# greedy selection. The Earth's surface intersects at most about 3 * 64**2 cells per district.
_CELL_SIDE_FACTOR = 1 / 4
_DISTRICT_SIDE_FACTOR = 16


def choose_polled_cities(
    catalogue: DataFrame, spacing_m: float = 25_000.0
) -> DataFrame:
    """Select cities to poll so that no two are within `spacing_m` and every other city is within `spacing_m` of one.

    Each city is `served_by` the nearest polled city. Each iteration selects from the uncovered cities in an
    order derived from their names, so the result is deterministic. Cities are only joined to well-spaced
    subsets, which keeps the joins linear in dense regions.
    """
    cities = get_city_sites(catalogue)
    uncovered, polled_batches = cities, []
    while not polled_batches or not uncovered.isEmpty():
        polled_batches.append(
            materialize(
                _resolve_border_conflicts(
                    _select_candidates(uncovered, spacing_m), spacing_m
                ),
                "polled",
            )
        )
        covered = _find_nearby_pairs(uncovered, polled_batches[-1], spacing_m)
        uncovered = materialize(
            uncovered.join(covered, "city", "left_anti"), "uncovered"
        )
    nearest = (
        _find_nearby_pairs(cities, union_all(polled_batches), spacing_m)
        .groupBy("city")
        .agg(F.min(F.struct("distance_m", "other")).alias("nearest"))
    )
    return nearest.select(
        "city",
        (F.col("city") == F.col("nearest.other")).alias("is_polled"),
        F.col("nearest.other").alias("served_by"),
        "nearest.distance_m",
    )


def _select_candidates(cities: DataFrame, spacing_m: float) -> DataFrame:
    """Greedily select cities more than `spacing_m` apart within each district, from one candidate per grid cell."""
    cell_candidates = cities.groupBy(
        grid_cell_id(F.col("site"), spacing_m * _CELL_SIDE_FACTOR)
    ).agg(
        F.min(F.struct(F.xxhash64("city").alias("turn"), "city", "site")).alias(
            "nominee"
        )
    )
    districts = cell_candidates.groupBy(
        grid_cell_id(F.col("nominee.site"), spacing_m * _DISTRICT_SIDE_FACTOR)
    ).agg(F.sort_array(F.collect_list("nominee")).alias("nominees"))

    def append_if_uncovered(acc: Column, candidate: Column) -> Column:
        is_covered = F.exists(
            acc,
            lambda other: site_distance(other["site"], candidate["site"]) <= spacing_m,
        )
        return F.when(is_covered, acc).otherwise(F.array_append(acc, candidate))

    selected = F.aggregate(
        "nominees", F.array(F.get("nominees", 0)), append_if_uncovered
    )
    return materialize(districts.select(F.inline(selected)).drop("turn"), "proposals")


def _resolve_border_conflicts(candidates: DataFrame, spacing_m: float) -> DataFrame:
    """Resolve spacing conflicts across district borders in favour of the city with the lowest (hash, name) key."""

    def sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(col_name).alias("turn"), F.col(col_name).alias("city")
        )

    rejected = _find_nearby_pairs(candidates, candidates, spacing_m).filter(
        sort_key("other") < sort_key("city")
    )
    return candidates.join(rejected, "city", "left_anti")


def _find_nearby_pairs(
    cities: DataFrame, spaced_cities: DataFrame, spacing_m: float
) -> DataFrame:
    """Pair each `city` with every `other` city from `spaced_cities` within `spacing_m`."""
    max_chord = arc_to_chord(spacing_m)
    spheres = spaced_cities.select(
        F.col("city").alias("other"),
        F.col("site").alias("centre"),
        F.lit(max_chord).alias("reach"),
    )
    return (
        join_points_to_spheres(cities, spheres, 2 * max_chord)
        .select(
            "city",
            "other",
            site_distance(F.col("site"), F.col("centre")).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= spacing_m)
    )

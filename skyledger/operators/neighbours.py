"""Spatial neighbour queries on cities. Results are exact, even when a third of the cities form one dense cluster."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.geo import chord_distance_m, arc_to_chord
from skyledger.functions.scoring import health_alert
from skyledger.functions.thresholds import READING_TOLERANCE
from skyledger.operators.grid import (
    DISTANCE_TOLERANCE_M,
    grid_cell_hash,
    grid_cell_id,
    bounding_sphere,
    get_city_sites,
    join_points_to_spheres,
    site_distance,
)
from skyledger.operators.grouping import top_n_per_key, union_all
from skyledger.operators.joins import semi_join
from skyledger.scratch import materialize
from skyledger.sources.feeds import STATION_LIMIT, STATION_RADIUS_M

# Each level halves the grid cell size, from the search radius down to about a metre.
_FINEST_LEVEL = 16

# A tile with more cities than this is split before its cities are compared with their neighbours.
_TILE_CITIES = 16


def find_nearest_cities(
    catalogue: DataFrame, k: int = STATION_LIMIT, radius_m: float = STATION_RADIUS_M
) -> DataFrame:
    """Find each city's `k` nearest neighbours within the radius, ordered by distance in whole metres, then by name.

    A grid cell containing a city and `k` others gives an upper bound on the search radius: the distance to the
    far side of that cell. Each city searches only within that bound, on a grid of matching resolution, so the
    work per city stays close to `k` regardless of local density.
    """
    max_chord = arc_to_chord(radius_m)
    site = F.col("site")
    cell_size = max_chord / F.pow(F.lit(2), "level")
    cities = get_city_sites(catalogue)
    # Among cities with identical coordinates, only the first k + 1 by name can appear in any result.
    candidates = top_n_per_key(
        cities, ["site.latitude", "site.longitude"], ["city"], k + 1
    ).drop("position")

    def with_grid_cells(df: DataFrame) -> DataFrame:
        levels = df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
        )
        return levels.withColumn("cube", grid_cell_id(site, cell_size))

    dense_cells = (
        with_grid_cells(candidates)
        .groupBy("level", "cube")
        .agg(F.count("*").alias("cities"), *bounding_sphere(site))
        .filter(F.col("cities") > k)
    )
    # Add one metre to include cities that tie with the k-th neighbour after distances are rounded.
    radius_bound = F.min(chord_distance_m(site, F.col("centre")) + F.col("radius") + 1)
    search_spheres = materialize(
        with_grid_cells(cities)
        .join(dense_cells, ["level", "cube"], "left")
        .groupBy("city", "site")
        .agg(F.least(radius_bound, F.lit(max_chord)).alias("reach"))
        .withColumn(
            "level",
            F.least(
                F.rint(F.log2(max_chord / F.col("reach"))).cast("int"),
                F.lit(_FINEST_LEVEL),
            ),
        )
        .withColumnRenamed("site", "centre"),
        "searches",
    )
    levels_in_use = [
        row.level for row in search_spheres.select("level").distinct().collect()
    ]
    candidates_by_level = candidates.select(
        F.col("city").alias("neighbour"),
        "site",
        F.explode(F.lit(levels_in_use).cast("array<int>")).alias("level"),
    )
    pairs = (
        join_points_to_spheres(
            candidates_by_level, search_spheres, cell_size, on=["level"]
        )
        .select(
            "city",
            "neighbour",
            site_distance(F.col("centre"), site).alias("distance_m"),
        )
        .filter(
            (F.col("city") != F.col("neighbour")) & (F.col("distance_m") <= radius_m)
        )
    )
    nearest = top_n_per_key(
        pairs, ["city"], [F.floor(F.col("distance_m") + 0.5), "neighbour"], k
    )
    return nearest.select("city", "neighbour", "position", "distance_m")


def interpolate_outlook(
    neighbours: DataFrame, daily_outlook: DataFrame, min_distance_m: float = 1000.0
) -> DataFrame:
    """Estimate each city's missing outlook days from its neighbours using inverse squared distance weighting."""
    value_cols = ("temp_avg", "aqi_simplified")
    outlook = materialize(daily_outlook.select("city", "date", *value_cols), "outlook")
    sources = outlook.dropna(subset=list(value_cols)).withColumnRenamed(
        "city", "neighbour"
    )
    weight = F.pow(F.greatest("distance_m", F.lit(min_distance_m)), -2)
    estimates = (
        neighbours.join(sources, "neighbour")
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("source_count"),
            *(
                F.least(
                    F.greatest(
                        F.sum(weight * F.col(name)) / F.sum(weight), F.min(name)
                    ),
                    F.max(name),
                ).alias(name)
                for name in value_cols
            ),
        )
        .join(outlook, ["city", "date"], "left_anti")
    )
    return estimates.withColumn(
        "health_alert", health_alert(F.col("aqi_simplified"), F.col("temp_avg"))
    )


def check_against_neighbours(
    daily_observations: DataFrame,
    catalogue: DataFrame,
    radius_m: float = STATION_RADIUS_M,
    max_difference: float = 3.0,
    min_hours: int = 18,
) -> DataFrame:
    """Compare each city's daily temperature with the exact median of at least two neighbours and flag outliers."""
    valid_days = daily_observations.filter(F.col("temp_hours") >= min_hours).join(
        get_city_sites(catalogue), "city"
    )
    readings = materialize(
        valid_days.select("city", "date", "temp_avg", "site"), "readings"
    )
    pairs = union_all(
        cities.withColumnRenamed("site", "own_site").join(
            median_candidates.filter("is_final"), "tile"
        )
        for cities, median_candidates in iter_tile_levels(
            readings, arc_to_chord(radius_m)
        )
    ).filter(
        F.col("is_shared")
        | (site_distance(F.col("own_site"), F.col("site")) <= radius_m)
    )
    # The pairs include the city's own reading. Exclude it by replacing each value at or above it with the next one.
    temp_window = Window.partitionBy("city", "date").orderBy("other_temp")
    other_temp = F.col("other_temp")
    ranked = pairs.withColumns(
        {
            "rank": F.row_number().over(temp_window),
            "others": F.count("*").over(_unbounded_window(temp_window)) - 1,
            "other_temp": F.when(other_temp < F.col("temp_avg"), other_temp).otherwise(
                F.lead(other_temp).over(temp_window)
            ),
        }
    )
    medians = (
        ranked.filter(F.abs(F.col("rank") * 2 - F.col("others") - 1) <= 1)
        .groupBy(
            "city",
            "date",
            "temp_avg",
            (F.col("others") + F.col("trimmed") * 2).alias("neighbours"),
        )
        .agg(F.avg(other_temp).alias("neighbour_median"))
        .filter(F.col("neighbours") >= 2)
    )
    difference = F.abs(F.col("temp_avg") - F.col("neighbour_median"))
    return medians.withColumn(
        "suspect", difference >= max_difference + READING_TOLERANCE / 2
    )


def iter_tile_levels(
    readings: DataFrame, max_chord: float
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the readings keyed by `tile` and each tile's median candidates, at successively finer levels.

    Cities in a tile share most of their neighbours. Trimming the same number of lowest and highest shared
    temperatures leaves their medians unchanged, so those are pruned before candidates are passed to child tiles.
    The remaining count scales with the boundary band of the search circle, which halves with the tile size,
    giving O(n^1.5) work for n densely clustered cities.
    """
    tile_size, site = max_chord / 2, F.col("site")
    tile_aggs = F.count("*").alias("cities"), *bounding_sphere(site)
    cities = readings.withColumn(
        "tile", F.xxhash64("date", grid_cell_hash(site, tile_size))
    )
    tiles = (
        cities.groupBy("date", "tile")
        .agg(*tile_aggs)
        .withColumn("reach", F.col("radius") + max_chord)
    )
    neighbour_readings = readings.select(
        "date", "site", F.col("temp_avg").alias("other_temp")
    )
    candidates = join_points_to_spheres(
        neighbour_readings, tiles, 2 * max_chord, on=["date"]
    )
    candidates = candidates.withColumns(
        {"is_shared": F.lit(False), "trimmed": F.lit(0)}
    )
    while True:
        median_candidates = materialize(
            _prune_median_candidates(candidates, max_chord), "deciding"
        )
        yield cities, median_candidates
        parent_candidates = median_candidates.filter(
            ~F.col("is_final")
        ).withColumnRenamed("tile", "parent")
        if parent_candidates.isEmpty():
            return
        tile_size /= 2
        pending_cities = semi_join(
            cities.withColumn("parent", F.col("tile")),
            parent_candidates.select("parent"),
        )
        cities = materialize(
            pending_cities.withColumn(
                "tile", F.xxhash64("parent", grid_cell_hash(site, tile_size))
            ),
            "tiled",
        )
        child_candidates = parent_candidates.join(
            cities.groupBy("parent", "tile").agg(*tile_aggs), "parent"
        )
        candidates = child_candidates.filter(
            chord_distance_m(site, F.col("centre"))
            <= F.col("radius") + max_chord + DISTANCE_TOLERANCE_M
        )


def _prune_median_candidates(candidates: DataFrame, max_chord: float) -> DataFrame:
    """Keep each tile's possible medians and accumulate the number of readings dropped from each end in `trimmed`."""
    is_shared = F.col("is_shared") | (
        chord_distance_m(F.col("site"), F.col("centre")) + F.col("radius")
        <= max_chord - DISTANCE_TOLERANCE_M
    )
    temp_window = Window.partitionBy("tile").orderBy("other_temp")
    ranked = candidates.withColumn("is_shared", is_shared).withColumns(
        {
            "rank": F.count_if("is_shared").over(
                temp_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "shared": F.count_if("is_shared").over(_unbounded_window(temp_window)),
            "unshared": F.count_if(~F.col("is_shared")).over(
                _unbounded_window(temp_window)
            ),
        }
    )
    # Limit trimming: the unshared readings may all fall on one side, and the median needs the middle three values.
    trim_count = F.greatest(
        F.floor((F.col("shared") - F.col("unshared") - 2) / 2), F.lit(0)
    )
    is_central = (F.col("rank") > trim_count) & (
        F.col("rank") <= F.col("shared") - trim_count
    )
    is_final = (
        (F.col("cities") <= _TILE_CITIES)
        | (F.col("unshared") == 0)
        | (F.col("radius") < DISTANCE_TOLERANCE_M)
    )
    total_trimmed = F.col("trimmed") + trim_count
    return ranked.filter(~F.col("is_shared") | is_central).select(
        "tile",
        "site",
        "other_temp",
        "is_shared",
        total_trimmed.alias("trimmed"),
        is_final.alias("is_final"),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

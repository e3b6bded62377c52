"""Spatial and graph operators checked against brute force, for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_M, arc_to_chord
from skyledger.operators.components import assign_connected_components
from skyledger.operators.grid import get_city_sites
from skyledger.operators.neighbours import (
    check_against_neighbours,
    find_nearest_cities,
    iter_tile_levels,
)
from skyledger.operators.polling import choose_polled_cities
from skyledger.operators.proximity import (
    iter_cell_comparisons,
    filter_pairs_within_radius,
)
from skyledger.operators.trilateration import estimate_positions
from skyledger.queries import places
from skyledger.schemas import LOCATIONS, STATIONS
from skyledger.sources.datasets import read_dataset
from tests.support.compare import haversine_metres, run_sql, collect_sorted
from tests.support.rows import NAN, make_df


def generate_gaussian_points(
    rng: Random, count: int, centre: tuple[float, float], std_degrees: float
) -> list[tuple]:
    return [
        (
            min(90.0, rng.gauss(centre[0], std_degrees)),
            (rng.gauss(centre[1], std_degrees) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def test_nearest_cities_match_brute_force_across_densities(spark):
    rng = Random(1)
    points = [
        point
        for std_degrees in (1e-6, 1e-4, 1e-2, 1)
        for point in generate_gaussian_points(rng, 60, (60, 180), std_degrees)
    ]
    cities = {
        f"c{index}": point
        for index, point in enumerate([*points, *[(60.001, 179.999)] * 9])
    }
    expected = []
    for city, point in cities.items():
        distances = (
            (haversine_metres(point, other_point), other)
            for other, other_point in cities.items()
            if other != city
        )
        ranked = sorted(
            (math.floor(metres + 0.5), other)
            for metres, other in distances
            if metres <= 40_000
        )
        expected += [
            (city, position, other)
            for position, (_, other) in enumerate(ranked[:4], start=1)
        ]
    catalogue_df = make_df(
        spark, [(city, *point) for city, point in cities.items()], LOCATIONS
    )
    assert collect_sorted(
        find_nearest_cities(catalogue_df, 4, 40_000), "city", "position", "neighbour"
    ) == sorted(expected)


def test_polled_cities_satisfy_spacing_and_coverage_regardless_of_row_order(
    spark, awkward_dir
):
    clustered_rows = [
        (f"sprawl{i}", *point)
        for i, point in enumerate(
            generate_gaussian_points(Random(2), 900, (0, 90), 0.9)
        )
    ]
    catalogue_df = read_dataset(spark, awkward_dir, "locations").union(
        make_df(spark, clustered_rows, LOCATIONS)
    )
    points = {
        city: point for city, *point in catalogue_df.collect() if abs(point[0]) <= 90
    }
    result = collect_sorted(choose_polled_cities(catalogue_df))
    polled = [city for city, is_polled, *_ in result if is_polled]

    assert [row[0] for row in result] == sorted(points)
    assert (
        min(haversine_metres(points[a], points[b]) for a, b in combinations(polled, 2))
        > 25_000
    )
    for city, _, served_by, distance in result:
        min_distance = min(
            haversine_metres(points[city], points[other]) for other in polled
        )
        assert served_by in polled and distance <= 25_000
        assert [
            distance,
            haversine_metres(points[city], points[served_by]),
        ] == pytest.approx([min_distance] * 2, abs=1e-6)
    assert (
        collect_sorted(choose_polled_cities(catalogue_df.repartition(5, "longitude")))
        == result
    )


def test_connected_components_handle_chains_and_hubs_across_tasks(spark):
    groups = [
        [f"chain{i:03d}" for i in range(300)],
        [f"spoke{i}" for i in range(200)],
        ["p", "q"],
        ["alone"],
    ]
    edges = [
        *zip(groups[0], groups[0][1:], strict=False),
        *((name, "spoke7") for name in groups[1]),
        ("q", "p"),
    ]
    Random(3).shuffle(edges)
    nodes_df = make_df(
        spark, [(name,) for group in groups for name in group], "node string"
    )
    nodes_by_component = {}
    for node, component in collect_sorted(
        assign_connected_components(
            nodes_df, make_df(spark, edges, "a string, b string"), 100
        )
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, groups))


def distance_matrix(points_a: list[tuple], points_b: list[tuple]) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(points_a).T[:, :, None],
        np.radians(points_b).T,
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_uniform_points(
    rng: Random, count: int, corner: tuple[float, float], span_degrees: float
) -> list[tuple]:
    return [
        (
            corner[0] + rng.uniform(0, span_degrees),
            corner[1] + rng.uniform(0, span_degrees),
        )
        for _ in range(count)
    ]


def make_sites_df(spark, groups: dict[str, list[tuple]]):
    rows = [(node, *point) for node, points in groups.items() for point in points]
    return get_city_sites(make_df(spark, rows, LOCATIONS)).withColumnRenamed(
        "city", "node"
    )


def test_dense_groups_match_iff_closest_sites_are_within_radius(spark):
    rng = Random(5)
    groups = {"west": generate_uniform_points(rng, 600, (0, 40), 0.2)}
    groups |= {
        f"east{index}": generate_uniform_points(rng, 600, (0, 41.1), 0.2)
        for index in range(6)
    }
    min_distances = {
        name: distance_matrix(groups["west"], groups[name]).min()
        for name in groups
        if name != "west"
    }
    radius = float(np.median(list(min_distances.values())))
    candidates_df = make_df(
        spark, [("west", name) for name in min_distances], "a string, b string"
    )
    matched_df = filter_pairs_within_radius(
        make_sites_df(spark, groups), candidates_df, radius
    )
    assert {row.b for row in matched_df.collect()} == {
        name for name, metres in min_distances.items() if metres <= radius
    }


def test_comparisons_scale_subquadratically_for_groups_just_outside_radius(spark):
    def count_comparisons(site_count: int) -> int:
        groups = {
            "a": generate_uniform_points(Random(6), site_count, (0, 40), 0.2),
            "b": generate_uniform_points(Random(7), site_count, (0, 41.1), 0.2),
        }
        levels = iter_cell_comparisons(
            make_sites_df(spark, groups),
            make_df(spark, [("a", "b")], "a string, b string"),
            100_000,
        )
        return sum(pairs_df.count() for pairs_df in levels)

    assert count_comparisons(8000) < min(3 * count_comparisons(4000), 8000)


def make_dense_readings(spark, count: int):
    rng = Random(8)
    points = generate_uniform_points(rng, count, (10, 20), 1.5)
    temperatures = [rng.randrange(300) / 10 for _ in range(count)]
    catalogue_df = make_df(
        spark,
        [(f"{index:05d}", *point) for index, point in enumerate(points)],
        LOCATIONS,
    )
    rows = [
        (f"{index:05d}", "2025-12-01", value, 24)
        for index, value in enumerate(temperatures)
    ]
    daily_df = make_df(
        spark, rows, "city string, date string, temp_avg double, temp_hours int"
    )
    return points, np.array(temperatures), daily_df, catalogue_df


def test_neighbour_medians_are_exact_in_dense_cluster(spark):
    points, temperatures, daily_df, catalogue_df = make_dense_readings(spark, 1500)
    neighbour_masks = (distance_matrix(points, points) <= 100_000) & ~np.eye(
        len(points), dtype=bool
    )
    actual = collect_sorted(
        check_against_neighbours(daily_df, catalogue_df),
        "city",
        "neighbours",
        "neighbour_median",
    )
    assert [row[1:] for row in actual] == [
        (mask.sum(), pytest.approx(np.median(temperatures[mask])))
        for mask in neighbour_masks
    ]


def test_pair_count_scales_subquadratically_in_dense_cluster(spark):
    def count_pairs(city_count: int) -> int:
        *_, daily_df, catalogue_df = make_dense_readings(spark, city_count)
        levels = iter_tile_levels(
            daily_df.join(get_city_sites(catalogue_df), "city"), arc_to_chord(100_000)
        )
        pair_count = F.sum(F.when(F.col("is_final"), F.col("count")).otherwise(1))
        return sum(
            cities_df.groupBy("tile")
            .count()
            .join(candidates_df, "tile")
            .agg(pair_count)
            .first()[0]
            for cities_df, candidates_df in levels
        )

    assert count_pairs(4000) < 3**2 * count_pairs(1000)


def rms_errors(
    measurements: list[tuple], latitudes: np.ndarray, longitudes: np.ndarray
) -> np.ndarray:
    query_lat, query_lon, reported_metres = np.array(measurements).T[:, :, None]
    query_lat, query_lon, latitudes, longitudes = map(
        np.radians, (query_lat, query_lon, latitudes, longitudes)
    )
    lon_term = (
        np.cos(query_lat)
        * np.cos(latitudes)
        * np.sin((longitudes - query_lon) / 2) ** 2
    )
    metres = (
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.sqrt(np.abs(np.sin((latitudes - query_lat) / 2) ** 2 + lon_term))
        )
    )
    return np.sqrt(((metres - reported_metres) ** 2).mean(axis=0))


def find_min_rms_error(measurements: list[tuple]) -> float:
    """Return the lower RMS error of two grid searches: one around the first query point and one global."""
    local_span = np.array(
        [1.5, min(180, 1.5 / math.cos(math.radians(measurements[0][0])))]
    )
    return min(
        grid_search_min_error(
            measurements, np.array(measurements[0][:2]), local_span, [161, 21, 21, 21]
        ),
        grid_search_min_error(
            measurements, np.zeros(2), np.array([90, 180]), [61, *[21] * 6]
        ),
    )


def grid_search_min_error(
    measurements: list[tuple],
    centre: np.ndarray,
    span: np.ndarray,
    grid_sizes: list[int],
) -> float:
    """Return the minimum RMS error of a coarse-to-fine search, centring each grid on the previous best point."""
    for grid_size in grid_sizes:
        offsets = (
            np.stack(np.meshgrid(*[np.linspace(-1, 1, grid_size)] * 2)).reshape(2, -1).T
        )
        grid = centre + offsets * span
        chunks = np.array_split(grid, 1 + len(measurements) // 50)
        errors = np.concatenate(
            [rms_errors(measurements, *chunk.T) for chunk in chunks]
        )
        centre = grid[errors.argmin()]
        span = span * 4 / grid_size
    return errors.min()


def assert_best_fits(
    estimates: list[tuple], measurements_by_station: dict[str, list[tuple]]
) -> None:
    assert [row[0] for row in estimates] == sorted(measurements_by_station)
    for station, point_count, latitude, longitude, reported_error in estimates:
        measurements = measurements_by_station[station]
        assert point_count == len({measurement[:2] for measurement in measurements})
        assert reported_error == pytest.approx(
            rms_errors(measurements, np.array([latitude]), np.array([longitude]))[0],
            abs=1e-3,
        )
        assert reported_error <= find_min_rms_error(measurements) + 10, station


def test_trilateration_handles_edge_case_geometries(spark):
    rng = Random(4)

    def simulate_measurements(station_point, points, noise=0.0):
        return [
            (*point, abs(haversine_metres(station_point, point) + rng.gauss(0, noise)))
            for point in points
        ]

    measurements_by_station = {
        "date line": simulate_measurements(
            (50.0, 179.99), generate_gaussian_points(rng, 4, (50, 180), 0.3)
        ),
        "pole": simulate_measurements(
            (89.95, 30.0), [(89.5, -170.0), (89.7, 0.0), (89.6, 100.0)]
        ),
        "in a line": simulate_measurements(
            (0.3, 10.1), [(0.0, 10.0), (0.0, 10.2), (0.0, 10.5)]
        ),
        "far from a huddle": simulate_measurements(
            (20.8, 20.0), generate_gaussian_points(rng, 5, (20, 20), 0.003), 5
        ),
        "on a point": simulate_measurements(
            (5.0, 5.0), [(5.0, 5.0), (5.1, 5.0), (5.0, 5.2)]
        ),
        "contradictory": [
            (1.0, 1.0, 0.0),
            (1.0, 1.0, 80_000.0),
            (1.2, 1.0, 70_000.0),
            (1.0, 1.3, 60_000.0),
        ],
        "widely seen": simulate_measurements(
            (-30.0, 40.0), generate_gaussian_points(rng, 1500, (-30.2, 40), 0.25), 300
        ),
        **{
            f"noisy {i}": simulate_measurements(
                (40.0, i), generate_gaussian_points(rng, 4, (40, i), 0.3), 8000
            )
            for i in range(25)
        },
        "id used twice": [
            *simulate_measurements(
                (11.0, 114.0), generate_gaussian_points(rng, 4, (11, 114), 0.4)
            ),
            (0.2, -167.5, 27_000.0),
        ],
        "on three continents": [
            (50.0, 10.0, 1000.0),
            (-30.0, -60.0, 90_000.0),
            (-25.0, 130.0, 40_000.0),
        ],
        "widely seen, one stray": [
            *simulate_measurements(
                (5.2, 9.0), generate_gaussian_points(rng, 900, (5, 9), 0.25)
            ),
            (60.0, 90.0, 500.0),
        ],
    }
    for longitude in (60.0, 70.0, 80.0):
        accurate = simulate_measurements(
            (10.0, longitude),
            generate_gaussian_points(rng, 3000, (10.2, longitude), 0.2),
        )
        outliers = [
            (*measurement[:2], rng.uniform(0, 1e5)) for measurement in accurate[:600]
        ]
        measurements_by_station[f"a fifth wrong {longitude}"] = [
            *accurate[600:],
            *outliers,
        ]
    listings = [
        (station, str(measurement[:2]), measurement[2])
        for station, measurements in measurements_by_station.items()
        for measurement in measurements
    ]
    ignored = [
        ("pole", "(91.0, 0.0)", 1.0),
        ("pole", "north", 1.0),
        ("pole", "(1.0, 1.0)", NAN),
    ]
    ignored += [
        ("two points", f"({latitude}, 1.0)", 5.0 + len(latitude))
        for latitude in ("1.0", "1.00", "2.0")
    ]
    ignored += [(None, f"({latitude}.0, 1.0)", 5.0) for latitude in range(3)]
    columns = ("id", "query_coordinates", "distance")
    rows = [
        dict(zip(columns, row, strict=True))
        for row in [*listings, *listings[::3], *ignored]
    ]
    assert_best_fits(
        collect_sorted(estimate_positions(make_df(spark, rows, STATIONS))),
        measurements_by_station,
    )


def test_extreme_distance_still_yields_valid_coordinates(spark):
    distance_by_point = {
        "(10.0, 20.0)": 1e300,
        "(11.0, 20.0)": 5.0,
        "(10.0, 21.0)": 7.0,
    }
    rows = [
        {"id": "s", "query_coordinates": point, "distance": metres}
        for point, metres in distance_by_point.items()
    ]
    (point,) = collect_sorted(
        estimate_positions(make_df(spark, rows, STATIONS)), "latitude", "longitude"
    )
    assert abs(point[0]) <= 90 and abs(point[1]) <= 180


def test_sample_station_estimates_match_grid_search_accuracy(spark, sample_dir):
    statement = """
        SELECT id, list([point[1], point[2], distance]) AS seen
        FROM (SELECT DISTINCT id, split(query_coordinates[2:-2], ', ')::DOUBLE[] AS point, distance
              FROM nearest_stations WHERE id IS NOT NULL AND distance >= 0 AND NOT isnan(distance))
        GROUP BY id HAVING count(DISTINCT point) >= 3"""
    measurements_by_station = {
        row["id"]: list(map(tuple, row["seen"]))
        for row in run_sql(statement, sample_dir).to_pylist()
    }
    assert_best_fits(
        collect_sorted(places.locate_stations(spark, sample_dir)),
        measurements_by_station,
    )

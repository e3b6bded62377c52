"""Estimate station positions by trilateration from their reported distances to the query points."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_distance_m,
    is_valid_point,
    parse_point_text,
    to_cartesian,
)
from skyledger.operators.grid import grid_cell_id
from skyledger.operators.grouping import prevent_inlining, union_all
from skyledger.operators.joins import join_lookup
from skyledger.operators.stations import filter_valid_listings
from skyledger.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fit has converged when no step reduces its root mean square error (RMSE) by more than this.
CONVERGENCE_TOLERANCE_M = 0.01

# Each iteration evaluates all of these damping factors at once. The last one keeps the current position.
_DAMPINGS = [1e-10, 1e-6, 1e-4, 1e-2, 1.0, 1e30]

# For the initial estimate, observations are binned into cubic cells. A cell's side is about this fraction of its
# distance from the observations' centroid, so that a distant outlier does not coarsen the other cells.
_CELL_FRACTION = 1 / 8

# Cap distances so that their products do not overflow.
_MAX_DISTANCE_M = 1e100

_STARTS_PER_RING = 4
_MAX_ITERATIONS = 30
_ANGLE_EPSILON = 1e-12
_STATIONS_PER_FIT = 100


def estimate_positions(stations: DataFrame, min_points: int = 3) -> DataFrame:
    """Estimate the least-squares position of each station observed from at least `min_points` distinct points.

    An observation is a distinct (station, point, distance) tuple. Initial estimates come from a bounded-size summary
    per station. Damped Newton steps, computed over all observations by a join and an aggregation, then refine them
    until convergence.
    """
    latitude, longitude = parse_point_text(F.col("query_coordinates"))
    distinct_listings = (
        filter_valid_listings(stations)
        .select("id", "query_coordinates", "distance")
        .distinct()
    )
    observations = materialize(
        distinct_listings.withColumn(
            "point",
            prevent_inlining(
                F.struct(latitude.alias("north"), longitude.alias("east"))
            ),
        )
        .select("id", "point.*", "distance")
        .filter(is_valid_point(F.col("north"), F.col("east")))
        .distinct()
        .withColumn("site", to_cartesian(F.col("north"), F.col("east"))),
        "sightings",
    )
    station_stats = (
        observations.groupBy("id")
        .agg(
            F.count_distinct("north", "east").alias("point_count"),
            F.greatest(F.max("distance"), F.lit(1.0)).alias("scale"),
            F.struct(*(F.avg(f"site.{axis}").alias(axis) for axis in AXES)).alias(
                "middle"
            ),
        )
        .filter(F.col("point_count") >= min_points)
    )
    station_stats = materialize(station_stats, "extents")
    summaries = _collect_sightings(join_lookup(observations, station_stats, ["id"]))
    initial_positions = summaries.mapInArrow(
        _fit_initial_positions, "id string, phi double, lam double"
    )
    candidates = (
        station_stats.drop("middle")
        .join(initial_positions, "id")
        .withColumn("to_beat", F.lit(float("inf")))
    )

    converged = []
    has_improved = F.col("rms_error_m") + CONVERGENCE_TOLERANCE_M < F.col("to_beat")
    while True:
        estimates = materialize(
            _select_best_trials(observations, candidates), "estimates"
        )
        converged.append(estimates.filter(~has_improved))
        if estimates.filter(has_improved).isEmpty():
            coordinates = F.degrees("phi").alias("latitude"), F.degrees("lam").alias(
                "longitude"
            )
            return union_all(converged).select(
                "id", "point_count", *coordinates, "rms_error_m"
            )
        candidates = _newton_steps(estimates.filter(has_improved))


def _select_best_trials(observations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each station's candidate (`phi`, `lam`) with the lowest `rms_error_m`, with gradient and Hessian terms."""
    station_columns = ["id", "point_count", "scale", "to_beat"]
    candidates_by_station = candidates.groupBy(*station_columns).agg(
        F.collect_set(F.struct("phi", "lam")).alias("trials")
    )
    point_phi = F.radians("north")
    delta_lam = F.radians("east") - F.col("lam")
    phi = F.col("phi")
    east = F.cos(point_phi) * F.sin(delta_lam)
    north = F.cos(phi) * F.sin(point_phi) - F.sin(phi) * F.cos(point_phi) * F.cos(
        delta_lam
    )
    up = F.sin(phi) * F.sin(point_phi) + F.cos(phi) * F.cos(point_phi) * F.cos(
        delta_lam
    )
    horizontal_norm = F.greatest(F.hypot(east, north), F.lit(_ANGLE_EPSILON))
    angle = F.atan2(horizontal_norm, up)
    x = east / horizontal_norm
    y = north / horizontal_norm
    residual = angle - F.least("distance", F.lit(_MAX_DISTANCE_M)) / EARTH_RADIUS_M
    curvature = F.greatest(residual * up / horizontal_norm, F.lit(0.0))
    derivative_terms = {
        "pull_x": x * residual,
        "pull_y": y * residual,
        "xx": x * x + curvature * y * y,
        "yy": y * y + curvature * x * x,
        "xy": x * y * (1 - curvature),
    }
    rmse = F.sqrt(
        F.avg(((angle * EARTH_RADIUS_M - F.col("distance")) / F.col("scale")) ** 2)
    ) * F.col("scale")
    return (
        join_lookup(observations, candidates_by_station, ["id"])
        .select("*", F.inline("trials"))
        .groupBy(*station_columns, "phi", "lam")
        .agg(
            rmse.alias("rms_error_m"),
            *(F.avg(value).alias(name) for name, value in derivative_terms.items()),
        )
        .groupBy(*station_columns)
        .agg(
            F.min(F.struct("rms_error_m", "phi", "lam", *derivative_terms)).alias(
                "best"
            )
        )
        .select(*station_columns, "best.*")
    )


def _newton_steps(estimates: DataFrame) -> DataFrame:
    """Generate the next candidates by taking one Newton step from each estimate per damping factor."""
    xx = F.col("xx") + F.col("damping")
    yy = F.col("yy") + F.col("damping")
    xy = F.col("xy")
    phi = F.col("phi")
    east_step, north_step = (
        F.coalesce(
            F.try_divide(
                cofactor * F.col(rhs) - xy * F.col(other_rhs), xx * yy - xy * xy
            ),
            F.lit(0.0),
        )
        for cofactor, rhs, other_rhs in (
            (yy, "pull_x", "pull_y"),
            (xx, "pull_y", "pull_x"),
        )
    )
    radial = F.cos(phi) - north_step * F.sin(phi)
    lam = F.col("lam") + F.atan2(east_step, radial)
    return estimates.withColumn("damping", F.explode(F.lit(_DAMPINGS))).withColumns(
        {
            "to_beat": F.col("rms_error_m"),
            "phi": F.atan2(
                F.sin(phi) + north_step * F.cos(phi), F.hypot(radial, east_step)
            ),
            "lam": F.atan2(F.sin(lam), F.cos(lam)),
        }
    )


def _collect_sightings(observations: DataFrame) -> DataFrame:
    """Return one row per station with a bounded list of binned, weighted observations, sorted by distance."""
    site = F.col("site")
    cell_size = (
        F.pow(F.lit(2), F.ceil(F.log2(chord_distance_m(site, F.col("middle")) + 1)))
        * _CELL_FRACTION
    )
    # Correct for spread perpendicular to the line of sight (half the variance), which puts points further from the station than their centroid.
    squared_distance = (
        F.avg(F.least("distance", F.lit(_MAX_DISTANCE_M))) ** 2
        - sum(F.var_pop(site[axis]) for axis in AXES) / 2
    )
    bins = observations.groupBy(
        "id", F.xxhash64(cell_size, grid_cell_id(site, cell_size))
    ).agg(
        F.struct(
            F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"),
            *(F.avg(site[axis]).alias(axis) for axis in AXES),
            F.count("*").cast("double").alias("weight"),
        ).alias("sighting")
    )
    return bins.groupBy("id").agg(
        F.sort_array(F.collect_list("sighting")).alias("sightings")
    )


def _fit_initial_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _STATIONS_PER_FIT):
            stations = batch.slice(start, _STATIONS_PER_FIT)
            observations = stations["sightings"].flatten()
            x, y, z = _fit(
                points=np.column_stack(
                    [observations.field(axis).to_numpy() for axis in AXES]
                ),
                angles=observations.field("distance").to_numpy() / EARTH_RADIUS_M,
                weights=observations.field("weight").to_numpy(),
                counts=stations["sightings"].value_lengths().to_numpy(),
            ).T
            yield pa.record_batch(
                {
                    "id": stations["id"],
                    "phi": np.arctan2(z, np.hypot(x, y)),
                    "lam": np.arctan2(y, x),
                }
            )


def _fit(
    points: np.ndarray, angles: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit station positions with a vectorised, multi-start damped Newton method and return them as unit vectors.

    Station `i` has the next `counts[i]` observations, with distances given as central `angles`. Each position is
    parameterised by angular radius and bearing from the nearest observation: when the points are tightly clustered,
    the low-cost positions form an arc around them, which becomes a straight line in these coordinates.
    """
    offsets = np.cumsum(counts) - counts
    station_idx = np.repeat(np.arange(len(counts)), counts)
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    bases = _orthonormal_bases(points[offsets])
    local_points = np.einsum("nij,nj->in", bases[station_idx], points)[:, :, None]
    normalized_weights = (weights / np.add.reduceat(weights, offsets)[station_idx])[
        :, None
    ]
    observed = angles[:, None]

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * normalized_weights, offsets)

    def compute_distances(radius: np.ndarray, bearing: np.ndarray) -> np.ndarray:
        chords = np.linalg.norm(
            _direction(radius, bearing)[:, station_idx] - local_points, axis=0
        )
        return np.clip(
            2 * np.arcsin(np.minimum(chords / 2, 1)),
            _ANGLE_EPSILON,
            np.pi - _ANGLE_EPSILON,
        )

    def take_newton_step(
        radius: np.ndarray, bearing: np.ndarray, damping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distance = compute_distances(radius, bearing)
        residual = distance - observed
        # Compute each distance's radial and tangential derivatives, and the curvature term perpendicular to its direction.
        axes = _direction(radius + np.pi / 2, bearing), _direction(
            np.full_like(radius, np.pi / 2), bearing + np.pi / 2
        )
        radial, tangential = (
            -(local_points * axis[:, station_idx]).sum(axis=0) / np.sin(distance)
            for axis in axes
        )
        curvature = np.maximum(residual / np.tan(distance), 0)
        a = weighted_mean(radial**2 + curvature * tangential**2) + damping
        c = weighted_mean(tangential**2 + curvature * radial**2) + damping
        b = weighted_mean(radial * tangential * (1 - curvature))
        u = weighted_mean(radial * residual)
        v = weighted_mean(tangential * residual)
        radial_step = (b * v - c * u) / (a * c - b * b)
        tangential_step = (b * u - a * v) / (a * c - b * b)
        return radius + radial_step, bearing + np.arctan(
            tangential_step / (np.sin(radius) + _ANGLE_EPSILON)
        )

    # The widest ring of starting positions reaches the centre of inconsistent observations spread across the globe.
    ring_radii = [
        observed[offsets],
        weighted_mean(observed),
        weighted_mean(np.maximum(observed, np.arccos(np.clip(local_points[0], -1, 1)))),
    ]
    radius = np.tile(np.hstack(ring_radii), _STARTS_PER_RING)
    bearing = np.zeros_like(radius) + np.linspace(
        0.1, 0.1 + 2 * np.pi, radius.shape[1], endpoint=False
    )
    damping = np.full_like(radius, 1e-3)
    cost = weighted_mean((compute_distances(radius, bearing) - observed) ** 2)
    for _ in range(_MAX_ITERATIONS):
        candidate = take_newton_step(radius, bearing, damping)
        candidate_cost = weighted_mean((compute_distances(*candidate) - observed) ** 2)
        has_improved = candidate_cost < cost
        radius, bearing, cost = np.where(
            has_improved, (*candidate, candidate_cost), (radius, bearing, cost)
        )
        damping = np.maximum(np.where(has_improved, damping / 5, damping * 10), 1e-10)

    best_idx = np.arange(len(counts)), cost.argmin(axis=1)
    return np.einsum(
        "in,nij->nj", _direction(radius[best_idx], bearing[best_idx]), bases
    )


def _orthonormal_bases(normals: np.ndarray) -> np.ndarray:
    """Build an orthonormal basis for each unit vector, with that vector as the first axis."""
    tangents = np.cross(normals, np.eye(3)[np.abs(normals).argmin(axis=1)])
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    return np.stack([normals, tangents, np.cross(normals, tangents)], axis=1)


def _direction(polar_angle: np.ndarray, bearing: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.cos(polar_angle),
            np.sin(polar_angle) * np.cos(bearing),
            np.sin(polar_angle) * np.sin(bearing),
        ]
    )

"""Cluster cities into climate types using k-means on standardized weather features."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.thresholds import TOLERANCE
from skyledger.lake import Lake, TableSpec
from skyledger.literals import create_small_df
from skyledger.operators.grouping import with_global_offset
from skyledger.schemas import DOUBLE, INT, WEATHER_MEASURES, columns

FEATURES = ("temp_avg", "temp_std", "precipitation_avg", "windspeed_avg")

# One row per cluster, with arrays in FEATURES order: the unscaled centroid, and the feature means and standard
# deviations over all cities. Distances are scaled by the standard deviation; the mean does not affect them.
MODEL = TableSpec(
    "models",
    "climate_types",
    columns(
        cluster_id=INT,
        centre=ArrayType(DOUBLE),
        mean=ArrayType(DOUBLE),
        deviation=ArrayType(DOUBLE),
    ),
    key=["cluster_id"],
)

Centroids = Mapping[int, Sequence[float]]


def compute_city_features(hourly: DataFrame, min_hours: int = 72) -> DataFrame:
    """Compute `FEATURES` for each city with at least `min_hours` settled hours that have all three measures."""
    return (
        hourly.dropna(subset=list(WEATHER_MEASURES))
        .groupBy("city")
        .agg(
            F.avg("temperature_2m").alias("temp_avg"),
            F.stddev_pop("temperature_2m").alias("temp_std"),
            F.avg("precipitation").alias("precipitation_avg"),
            F.avg("windspeed_10m").alias("windspeed_avg"),
            F.count("*").alias("hours"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("hours")
    )


def fit(
    lake: Lake,
    cities: DataFrame,
    clusters: int = 5,
    reassignment_tol: float = 0.01,
    max_steps: int = 100,
) -> None:
    """Run Lloyd's algorithm until the fraction of cities reassigned in an iteration is at most `reassignment_tol`.

    Centroids are initialized from quantile bins of mean temperature, which MLlib's `KMeans` does not support. The
    result is therefore independent of partitioning, never fits worse than those bins, and has cluster IDs ordered
    roughly from cold to warm. Each iteration is one aggregation. Raises `RuntimeError` if the fit does not
    converge within `max_steps`.
    """
    num_cities, means, stddevs = cities.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    temp_bin = F.floor(F.col("rows_before") * clusters / max(num_cities, 1)).cast(INT)
    prev_centroids, _ = _update_centroids(
        with_global_offset(cities, ["temp_avg", "city"]), temp_bin, temp_bin
    )
    centroids, _ = _update_centroids(
        cities, _nearest_cluster(prev_centroids, stddevs), F.lit(-1)
    )
    for _ in range(max_steps):
        next_centroids, num_reassigned = _update_centroids(
            cities,
            _nearest_cluster(centroids, stddevs),
            _nearest_cluster(prev_centroids, stddevs),
        )
        prev_centroids, centroids = centroids, next_centroids
        if num_reassigned <= reassignment_tol * num_cities:
            break
    else:
        raise RuntimeError(f"the clusters did not settle in {max_steps} steps")
    rows = [
        (cluster_id, centroid, means, stddevs)
        for cluster_id, centroid in centroids.items()
    ]
    lake.table(MODEL).overwrite(create_small_df(lake.spark, rows, MODEL.schema))


def assign_clusters(lake: Lake, cities: DataFrame) -> DataFrame:
    """Add the `cluster_id` of the nearest stored centroid. Requires the `FEATURES` columns."""
    model = lake.table(MODEL).read().collect()
    centroids = {row.cluster_id: row.centre for row in model}
    return cities.withColumn(
        "cluster_id", _nearest_cluster(centroids, model[0].deviation if model else [])
    )


def _update_centroids(
    cities: DataFrame, cluster_id: Column, prev_cluster_id: Column
) -> tuple[Centroids, int]:
    """Return each cluster's centroid and the number of cities that changed cluster."""
    cluster_stats = (
        cities.withColumns({"cluster": cluster_id, "former": prev_cluster_id})
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("centre"),
            F.count_if(F.col("cluster") != F.col("former")).alias("moved"),
        )
        .collect()
    )
    return {row.cluster: row.centre for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    )


def _nearest_cluster(centroids: Centroids, stddevs: Sequence[float]) -> Column:
    """Return the ID of the nearest centroid in standardized feature space, ignoring constant features."""
    if not centroids:
        return F.lit(None).cast(INT)
    weights = [stddev**-2 if stddev > TOLERANCE else 0.0 for stddev in stddevs]
    squared_distance = " + ".join(
        f"pow({name} - c.at[{i}], 2) * {weights[i]!r}D"
        for i, name in enumerate(FEATURES)
    )
    # A single literal keeps the centroids out of the generated code, so every iteration reuses the compiled stages.
    centroids_json = json.dumps(
        [
            {"id": cluster_id, "at": centroid}
            for cluster_id, centroid in centroids.items()
        ]
    )
    centroids_sql = (
        f"from_json('{centroids_json}', 'array<struct<id: int, at: array<double>>>')"
    )
    return F.expr(
        f"array_min(transform({centroids_sql}, c -> struct({squared_distance} AS gap, c.id))).id"
    )

"""Health alert analysis: forecast revisions, daily streaks and regional events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import arc_to_chord
from skyledger.functions.scoring import alert_severity
from skyledger.functions.times import to_epoch_days
from skyledger.operators.components import assign_connected_components
from skyledger.operators.grid import (
    DISTANCE_TOLERANCE_M,
    grid_cell_id,
    bounding_sphere,
    get_city_sites,
    join_points_to_spheres,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.proximity import filter_pairs_within_radius
from skyledger.operators.reports import filter_alert_days
from skyledger.scratch import materialize


def find_alert_revisions(scored_snapshots: DataFrame) -> DataFrame:
    """Find changes to a day's alert between consecutive snapshots. Expects per-snapshot gold rows."""
    window = Window.partitionBy("date", "city").orderBy("date_retrieved")
    alert = F.col("health_alert")
    prev_alert = F.col("previous_alert")
    direction = F.when(
        alert_severity(alert) > alert_severity(prev_alert), "raised"
    ).otherwise("lowered")
    with_previous = scored_snapshots.select(
        "date",
        "city",
        "date_retrieved",
        F.lag("date_retrieved").over(window).alias("previous_retrieved"),
        F.lag(alert).over(window).alias("previous_alert"),
        alert,
    )
    return with_previous.filter(alert != prev_alert).withColumn("direction", direction)


def find_alert_streaks(gold: DataFrame) -> DataFrame:
    """Find each city's streaks of consecutive days with a high or moderate alert."""
    day = F.col("date").cast("date")
    # Gaps and islands: day minus row number is constant across consecutive days, so it identifies the streak.
    run_id = to_epoch_days(day) - F.row_number().over(
        Window.partitionBy("city").orderBy("date")
    )
    return (
        filter_alert_days(gold)
        .withColumn("run", run_id)
        .groupBy("city", "run")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count("*").alias("day_count"),
            F.count_if(F.col("health_alert") == "HIGH_ALERT").alias("high_days"),
            F.max("aqi_simplified").alias("peak_aqi"),
            F.min("outdoor_score").alias("lowest_score"),
        )
        .drop("run")
    )


def find_regional_events(
    gold: DataFrame, catalogue: DataFrame, radius_m: float = 100_000.0
) -> DataFrame:
    """Assign each alert day to an event: a connected component of alerts linked within `radius_m` and one day.

    Cities in a grid cell whose diagonal equals the radius are all connected, so each (cell, day) pair is a single
    graph node regardless of how many cities it contains.
    """
    cell_size = (arc_to_chord(radius_m) - DISTANCE_TOLERANCE_M) / math.sqrt(3)
    alert_days = materialize(
        filter_alert_days(gold)
        .join(get_city_sites(catalogue), "city")
        .select("date", "city", "site", to_epoch_days(F.col("date")).alias("day"))
        .withColumn(
            "node", F.concat_ws("/", "date", grid_cell_id(F.col("site"), cell_size))
        ),
        "alert-days",
    )
    members = assign_connected_components(
        alert_days, _find_adjacent_nodes(alert_days, radius_m)
    ).select("date", "city", "component")
    events = members.groupBy("component").agg(
        F.min(F.struct("date", "city")).alias("origin"),
        F.max("date").alias("last_date"),
        F.count_distinct("city").alias("city_count"),
        F.count("*").alias("city_days"),
    )
    return join_lookup(members, events, ["component"]).select(
        "date",
        "city",
        F.col("origin.date").alias("origin_date"),
        F.col("origin.city").alias("origin_city"),
        "last_date",
        "city_count",
        "city_days",
    )


def _find_adjacent_nodes(alert_days: DataFrame, radius_m: float) -> DataFrame:
    """Return edges (`a` < `b`) between nodes at most one day apart that have a pair of cities within `radius_m`."""
    chord_m = arc_to_chord(radius_m)
    nodes = (
        alert_days.groupBy(F.col("node").alias("b"), "day")
        .agg(*bounding_sphere(F.col("site")))
        .withColumn("reach", F.col("radius") + chord_m)
        .withColumn("day", F.explode(F.array(F.col("day") - 1, "day")))
    )
    sites = alert_days.select("node", "day", "site").distinct()
    candidates = join_points_to_spheres(
        sites.withColumnRenamed("node", "a"), nodes, 2 * chord_m, on=["day"]
    )
    return filter_pairs_within_radius(
        sites,
        candidates.filter(F.col("a") < F.col("b")).select("a", "b").distinct(),
        radius_m,
    )

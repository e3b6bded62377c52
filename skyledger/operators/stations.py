"""Station name history, city coverage and shared-station groups derived from the daily station lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import present
from skyledger.functions.text import normalize_city
from skyledger.operators.components import assign_connected_components
from skyledger.operators.grouping import keep_greatest, build_validity_periods
from skyledger.operators.joins import join_lookup
from skyledger.scratch import materialize

NEARBY_RADIUS_M = 25_000


def filter_valid_listings(stations: DataFrame) -> DataFrame:
    """Keep rows with a station ID and a valid, non-negative distance."""
    return stations.filter(F.col("id").isNotNull() & (present("distance") >= 0))


def build_name_history(stations: DataFrame) -> DataFrame:
    """Build each station's name history with validity periods, using the latest generated listing per day."""
    name_columns = ["name", "name_language"]
    listings = stations.filter(F.col("id").isNotNull()).select(
        "id",
        F.col("date_retrieved").cast("date").alias("retrieved"),
        "generated_at",
        *name_columns,
    )
    daily_names = keep_greatest(
        listings, ["id", "retrieved"], ["generated_at", *name_columns]
    )
    return build_validity_periods(daily_names, ["id"], name_columns).select(
        "id", "valid_from", "valid_to", "last_seen", *name_columns
    )


def compute_city_coverage(stations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return station counts and the nearest station from each catalogue city's latest station list.

    Listings are matched on the normalised city name.
    """
    daily_coverage = (
        filter_valid_listings(stations)
        .groupBy(normalize_city(F.col("city")).alias("city"), "date_retrieved", "id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("city", "date_retrieved")
        .agg(
            F.count("*").alias("station_count"),
            F.count_if(F.col("distance") <= NEARBY_RADIUS_M).alias("within_25km"),
            F.min_by("id", F.struct("distance", "id")).alias("nearest_id"),
            F.min("distance").alias("nearest_distance"),
        )
    )
    latest_coverage = keep_greatest(daily_coverage, ["city"], ["date_retrieved"])
    return (
        catalogue.select("city")
        .join(latest_coverage, "city", "left")
        .fillna(0, ["station_count", "within_25km"])
    )


def group_cities_by_shared_stations(stations: DataFrame) -> DataFrame:
    """Group cities that share stations, directly or transitively, into connected components.

    Each station's cities are linked only to the one that sorts first, which connects them without generating all pairs.
    """
    listings = materialize(stations.select("city", "id").distinct(), "listings")
    owners = (
        listings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("city").alias("owner"))
    )
    edges = join_lookup(listings, owners, ["id"]).select(
        F.col("city").alias("a"), F.col("owner").alias("b")
    )
    nodes = (
        listings.select(F.col("city").alias("node"), F.lit(0).alias("owned"))
        .unionByName(
            owners.select(F.col("owner").alias("node"), F.lit(1).alias("owned"))
        )
        .groupBy("node")
        .agg(F.sum("owned").alias("owned"))
    )
    members = materialize(
        assign_connected_components(nodes, edges).withColumnRenamed("node", "city"),
        "members",
    )
    component_stats = members.groupBy("component").agg(
        F.min("city").alias("group_city"),
        F.count("*").alias("group_size"),
        F.sum("owned").alias("station_count"),
    )
    return join_lookup(members, component_stats, ["component"]).select(
        "city", "group_city", "group_size", "station_count"
    )

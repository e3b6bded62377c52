"""Data quality checks for bronze tables: invalid rows, incomplete snapshots and runs, spellings, grid cell changes."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import bitsets
from skyledger.functions.geo import geohash, geohash_cell, is_valid_point, unpack_point
from skyledger.functions.measures import is_out_of_range, present
from skyledger.functions.text import normalize_city
from skyledger.functions.times import (
    from_hour_number,
    hour_number,
    parse_day,
    parse_time,
)
from skyledger.operators.grouping import (
    prevent_inlining,
    union_with_label,
    union_all,
    build_validity_periods,
)
from skyledger.operators.joins import join_lookup
from skyledger.schemas import SNAPSHOT_KEY, get_measure_columns
from skyledger.scratch import materialize


def with_rejection_reason(hourly: DataFrame, check_values: bool = True) -> DataFrame:
    """Add a `reason` column with the first failed check (`bad_time`, `bad_point`, `out_of_range`), or null if valid.

    Missing measures are allowed. If `check_values` is false, only the timestamp and coordinates are validated.
    """
    reason = F.when(parse_day(F.col("time")).isNull(), "bad_time").when(
        ~is_valid_point(*unpack_point(F.col("station_coordinates"))), "bad_point"
    )
    if check_values:
        reason = reason.when(
            reduce(
                operator.or_, map(is_out_of_range, get_measure_columns(hourly.schema))
            ),
            "out_of_range",
        )
    return hourly.withColumn("reason", reason)


def faulty_hours(hourly: DataFrame, check_values: bool = True) -> DataFrame:
    """Return the rows that fail validation, with all original columns and the rejection `reason`."""
    return with_rejection_reason(hourly, check_values).filter(
        F.col("reason").isNotNull()
    )


def filter_valid_hours(hourly: DataFrame) -> DataFrame:
    """Return the rows that pass validation, the complement of `faulty_hours`."""
    return with_rejection_reason(hourly).filter(F.col("reason").isNull()).drop("reason")


def audit_snapshots(hourly: DataFrame) -> DataFrame:
    """Compute data quality metrics for each snapshot.

    Reports the row count, invalid timestamps, time range, missing hours, duplicates per point and hour, and empty rows.
    """
    hour = F.col("hour")
    is_empty = F.coalesce(*map(present, get_measure_columns(hourly.schema))).isNull()
    point_stats = (
        hourly.withColumn("hour", prevent_inlining(parse_time(F.col("time"))))
        .withColumn("hour", hour_number(hour))
        .groupBy(
            *SNAPSHOT_KEY,
            bitsets.bitmap_bucket(hour).alias("block"),
            *unpack_point(F.col("requested_coordinates")),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count(hour).alias("timed_rows"),
            F.count_if(hour.isNotNull() & is_empty).alias("empty_rows"),
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            bitsets.bitmap_agg(hour).alias("hours"),
        )
        .withColumn("point_hours", F.coalesce(F.bit_count("hours"), F.lit(0)))
    )
    rollup_aggregates = [
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "timed_rows", "empty_rows", "point_hours")
        ),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
    ]
    block_stats = point_stats.groupBy(*SNAPSHOT_KEY, "block").agg(
        *rollup_aggregates, F.bit_or("hours").alias("hours")
    )
    snapshot_stats = block_stats.groupBy(*SNAPSHOT_KEY).agg(
        *rollup_aggregates, F.sum(F.bit_count("hours")).alias("hours")
    )
    expected_hours = F.col("last_hour") - F.col("first_hour") + 1
    return snapshot_stats.select(
        *SNAPSHOT_KEY,
        "row_count",
        (F.col("row_count") - F.col("timed_rows")).alias("invalid_times"),
        from_hour_number(F.col("first_hour")).alias("first_hour"),
        from_hour_number(F.col("last_hour")).alias("last_hour"),
        F.coalesce(expected_hours - F.col("hours"), F.lit(0)).alias("absent_hours"),
        (F.col("timed_rows") - F.col("point_hours")).alias("surplus_rows"),
        "empty_rows",
    )


def find_incomplete_runs(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return runs missing from any table, with the first such table and the city's previous complete run.

    `feeds` maps table names to DataFrames, in load order.
    """
    snapshots = union_with_label(
        {name: df.select(*SNAPSHOT_KEY) for name, df in feeds.items()}, "feed"
    )
    missing_feeds = (F.when(~F.bool_or(F.col("feed") == name), name) for name in feeds)
    runs = snapshots.groupBy(*SNAPSHOT_KEY).agg(
        F.array_compact(F.array(*missing_feeds)).alias("lacking")
    )
    is_complete = F.size("lacking") == 0
    city_window = Window.partitionBy("city").orderBy("date_retrieved")
    return (
        runs.withColumn(
            "last_complete",
            F.max(F.when(is_complete, F.col("date_retrieved"))).over(city_window),
        )
        .filter(~is_complete)
        .select(
            *SNAPSHOT_KEY,
            (len(feeds) - F.size("lacking")).alias("feeds_present"),
            F.get("lacking", 0).alias("resume_from"),
            "last_complete",
        )
    )


def snapshot_freshness(rows: DataFrame) -> DataFrame:
    """Return each city's snapshot count, longest gap in days, and lag behind the table's latest snapshot."""
    snapshots = rows.select(*SNAPSHOT_KEY).distinct()
    previous_date = F.lag("date_retrieved").over(
        Window.partitionBy("city").orderBy("date_retrieved")
    )
    return (
        snapshots.withColumn("interval", F.datediff("date_retrieved", previous_date))
        .groupBy("city")
        .agg(
            F.count("*").alias("snapshots"),
            F.max("interval").alias("longest_interval_days"),
            F.max("date_retrieved").alias("last_retrieved"),
        )
        .withColumn(
            "days_behind",
            F.datediff(
                snapshots.agg(F.max("date_retrieved")).scalar(), "last_retrieved"
            ),
        )
    )


def summarize_city_spellings(
    tables: Iterable[DataFrame], catalogue: DataFrame
) -> DataFrame:
    """Return each stored city spelling with its row count, normalised name and that name's number of spellings."""
    row_counts = (
        union_all(df.select("city") for df in tables)
        .groupBy("city")
        .agg(F.count("*").alias("row_count"))
    )
    spellings = materialize(
        row_counts.withColumn("canonical_city", normalize_city(F.col("city"))),
        "spellings",
    )
    spelling_counts = spellings.groupBy("canonical_city").agg(
        F.count("*").alias("spellings")
    )
    catalogue_cities = catalogue.select(
        F.col("city").alias("canonical_city"), F.lit(True).alias("listed")
    )
    return join_lookup(
        spellings,
        spelling_counts.join(catalogue_cities, "canonical_city", "left"),
        ["canonical_city"],
    ).select(
        "city",
        "canonical_city",
        "row_count",
        "spellings",
        F.isnotnull("listed").alias("in_catalogue"),
    )


def build_grid_cell_history(hourly: DataFrame) -> DataFrame:
    """Build validity periods for the grid cell returned for each city and requested point."""
    series_key = ["city", "requested_latitude", "requested_longitude"]
    station_coords = F.col("station_latitude"), F.col("station_longitude")
    daily_cells = (
        hourly.select(
            "city",
            "date_retrieved",
            *_coordinate_columns("requested"),
            *_coordinate_columns("station"),
        )
        .filter(
            is_valid_point(*station_coords)
            & is_valid_point(F.col("requested_latitude"), F.col("requested_longitude"))
        )
        .groupBy(*series_key, "date_retrieved", geohash_cell(*station_coords))
        .agg(geohash(*map(F.min, station_coords)).alias("geohash"))
        .repartition(*series_key)
        .groupBy(*series_key, F.col("date_retrieved").cast("date").alias("retrieved"))
        .agg(F.max("geohash").alias("geohash"))
    )
    periods = build_validity_periods(daily_cells, series_key, ["geohash"])
    return periods.select(
        *series_key, "valid_from", "valid_to", "geohash", "retrieval_days"
    )


def _coordinate_columns(prefix: str) -> tuple[Column, Column]:
    latitude, longitude = unpack_point(F.col(f"{prefix}_coordinates"))
    return latitude.alias(f"{prefix}_latitude"), longitude.alias(f"{prefix}_longitude")

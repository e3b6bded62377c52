"""Bronze to silver: aggregate hourly rows by day and by hour of the day.

All snapshots are aggregated together without deduplication. Because snapshots overlap, daily means mix
older and newer values, and a day's precipitation is summed once for every snapshot that covers it. For
metrics from the latest snapshot only, see `skyledger.operators.outlook`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import bitsets
from skyledger.functions.geo import geohash, geohash_cell, is_valid_point, unpack_point
from skyledger.functions.measures import present, sum_or_zero
from skyledger.functions.scoring import simplified_aqi
from skyledger.functions.times import to_epoch_days, format_date, parse_day
from skyledger.operators.grouping import prevent_inlining, keep_greatest

DAY_KEY = ("date", "city")


def daily_weather(hourly: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """Aggregate forecast or archive temperature, precipitation and wind by date, city and geohash."""
    cells = aggregate_daily_cells(
        hourly, weather_aggregates(), ["retrieved"] if per_snapshot else []
    )
    return cells.selectExpr(*schemas.DAILY_WEATHER.names)


def aggregate_daily_air_quality(
    hourly: DataFrame, per_snapshot: bool = False
) -> DataFrame:
    """Compute pollutant levels and the simplified AQI by date, city and geohash."""
    cells = aggregate_daily_cells(
        hourly, air_aggregates(), ["retrieved"] if per_snapshot else []
    )
    return cells.selectExpr(*schemas.DAILY_AIR.names)


@cache
def weather_aggregates() -> tuple[Column, ...]:
    """Return the aggregate expressions for the metrics in `schemas.DAILY_WEATHER`."""
    temperature = present("temperature_2m")
    return (
        *_min_max_avg(temperature, "temp"),
        (F.max(temperature) - F.min(temperature)).alias("temp_range"),
        sum_or_zero(present("precipitation")).alias("total_precipitation"),
        F.avg(present("windspeed_10m")).alias("avg_windspeed"),
    )


@cache
def air_aggregates() -> tuple[Column, ...]:
    """Return the aggregate expressions for the metrics in `schemas.DAILY_AIR`."""
    return (
        *_min_max_avg(present("pm10"), "pm10"),
        *_min_max_avg(present("pm2_5"), "pm2_5"),
        *_min_max_avg(present("carbon_monoxide"), "co"),
        simplified_aqi(F.avg(present("pm2_5"))).alias("aqi_simplified"),
    )


def aggregate_daily_cells(
    hourly: DataFrame, aggregates: Sequence[Column], also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by date, city and geohash of the returned grid point.

    Rows with an invalid timestamp or coordinates are dropped. Each group uses its earliest `date_retrieved`
    and its most south-westerly point, so that neither depends on row order.

    Grouping and aggregation use numeric and date types, formatted as strings once per group. This lets
    Spark use hash aggregation, whereas a minimum over strings or structs would force a sort.
    """
    return (
        hourly.withColumns(_cell_key_columns())
        .filter("date IS NOT NULL")
        .groupBy("date", "city", "cell", *also_by)
        .agg(*aggregates, *_provenance_aggregates())
        .withColumns(_date_and_geohash_columns())
        .drop("cell")
    )


def preaggregate_cells(hourly: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Pre-aggregate hourly rows in a single pass for `get_valid_cells` and `get_snapshots_with_invalid_rows`."""
    is_valid = F.isnotnull("date")
    cell = F.when(is_valid, geohash_cell(F.col("latitude"), F.col("longitude"))).alias(
        "cell"
    )
    invalid_row_snapshot = F.when(~is_valid, F.col("date_retrieved")).alias(
        "unplaced_in"
    )
    return (
        hourly.withColumns(_cell_key_columns())
        .groupBy("date", "city", cell, invalid_row_snapshot)
        .agg(*aggregates, *_provenance_aggregates())
    )


def get_valid_cells(preaggregated: DataFrame) -> DataFrame:
    """Return the valid cells from `preaggregate_cells`, matching the output of `aggregate_daily_cells`."""
    return (
        preaggregated.filter("date IS NOT NULL")
        .withColumns(_date_and_geohash_columns())
        .drop("cell", "unplaced_in")
    )


def get_snapshots_with_invalid_rows(preaggregated: DataFrame) -> DataFrame:
    """Return the `date_retrieved` and `city` of snapshots containing rows that `aggregate_daily_cells` drops."""
    return preaggregated.filter("date IS NULL").select(
        F.col("unplaced_in").alias("date_retrieved"), "city"
    )


def select_latest_cells(daily: DataFrame, key: Sequence[str] = DAY_KEY) -> DataFrame:
    """Deduplicate on `key` (date and city by default), keeping the grid cell with the latest `date_retrieved`."""
    return keep_greatest(daily, key, ["date_retrieved", "geohash"])


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Aggregate weather by city and hour of the day, with an exact count of distinct dates for each hour."""
    temperature = present("temperature_2m")
    partial_aggregates = (
        hourly.withColumn(
            "day", prevent_inlining(to_epoch_days(parse_day(F.col("time"))))
        )
        .filter(F.col("day").isNotNull())
        .withColumn("hour", F.substring("time", 12, 2).try_cast("int"))
        .groupBy("hour", "city", bitsets.bitmap_bucket(F.col("day")))
        .agg(
            F.min(temperature).alias("temp_min"),
            F.max(temperature).alias("temp_max"),
            *(
                F.sum(present(name)).alias(f"{name}_sum")
                for name in schemas.WEATHER_MEASURES
            ),
            *(
                F.count(present(name)).alias(f"{name}_count")
                for name in schemas.WEATHER_MEASURES
            ),
            bitsets.bitmap_agg(F.col("day")).alias("days"),
        )
    )

    def mean(measure: str) -> Column:
        return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))

    return partial_aggregates.groupBy("hour", "city").agg(
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        mean("temperature_2m").alias("temp_avg"),
        mean("precipitation").alias("precipitation_avg"),
        mean("windspeed_10m").alias("windspeed_avg"),
        F.sum(F.bit_count("days")).alias("days_count"),
    )


@cache
def _cell_key_columns() -> dict[str, Column]:
    """Return an hourly row's location and date columns. `date` is null if the timestamp or coordinates are invalid."""
    latitude, longitude = unpack_point(F.col("station_coordinates"))
    return {
        "latitude": latitude,
        "longitude": longitude,
        "cell": geohash_cell(latitude, longitude),
        "retrieved": F.col("date_retrieved").cast("date"),
        "date": prevent_inlining(
            F.when(is_valid_point(latitude, longitude), parse_day(F.col("time")))
        ),
    }


@cache
def _provenance_aggregates() -> tuple[Column, ...]:
    # An irrational weight prevents ties between distinct points in the same cell.
    sort_key = F.col("latitude") * math.pi + F.col("longitude")
    return (
        F.min_by("latitude", sort_key).alias("latitude"),
        F.min_by("longitude", sort_key).alias("longitude"),
        format_date(F.min("retrieved")).alias("date_retrieved"),
    )


@cache
def _date_and_geohash_columns() -> dict[str, Column]:
    return {
        "date": format_date(F.col("date")),
        "geohash": geohash(F.col("latitude"), F.col("longitude")),
    }


def _min_max_avg(value: Column, prefix: str) -> list[Column]:
    return [
        F.min(value).alias(f"{prefix}_min"),
        F.max(value).alias(f"{prefix}_max"),
        F.avg(value).alias(f"{prefix}_avg"),
    ]

"""Daily rollups, the scored forecast, and reports built on them. Aggregates pool all snapshots unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import alerts, profiling, reports, rollups
from skyledger.operators.scored_forecast import (
    compute_aqi_and_score,
    score_hourly_feeds,
)
from skyledger.sources.datasets import read_dataset


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical weather by date, city and grid cell.

    A cell is the geohash of the grid point returned by the API, so a city polled at several points can have several.
    """
    return rollups.daily_weather(read_dataset(spark, data_dir, "historical"))


def weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast weather by date, city and grid cell."""
    return rollups.daily_weather(read_dataset(spark, data_dir, "forecast"))


def air_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast pollutants by date, city and grid cell, and add the simplified AQI."""
    return rollups.aggregate_daily_air_quality(
        read_dataset(spark, data_dir, "air_quality")
    )


def hourly_historical_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical weather by city and hour of day."""
    return rollups.hour_of_day_profile(read_dataset(spark, data_dir, "historical"))


def forecast_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health alert, allergy risk and outdoor score for each city and forecast day.

    These are the rows of the gold table. Only days with both a weather and an air quality forecast are included.
    """
    return score_hourly_feeds(*_read_forecast_feeds(spark, data_dir))


def high_alert_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast days with a high or moderate health alert."""
    return reports.alert_day_list(forecast_combined(spark, data_dir))


def high_allergy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast days with a high or moderate allergy risk."""
    return reports.allergy_day_list(forecast_combined(spark, data_dir))


def best_outdoor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five days by outdoor score across all cities."""
    return reports.best_days(forecast_combined(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean forecast temperature, AQI and outdoor score, and its total precipitation."""
    return reports.compare_cities(forecast_combined(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecast days per health alert level and per allergy risk level."""
    return reports.count_labels(forecast_combined(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the daily simplified AQI and the outdoor score."""
    weather_df = rollups.select_latest_cells(weather_forecast(spark, data_dir))
    air_quality_df = rollups.select_latest_cells(air_quality_daily(spark, data_dir))
    return profiling.describe(
        compute_aqi_and_score(weather_df, air_quality_df),
        ["aqi_simplified", "outdoor_score"],
    )


def morning_profile(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the historical temperature profile for hours 6 to 12, optionally filtered to one city."""
    return reports.hours_of_profile(hourly_historical_analysis(spark, data_dir), city)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the scored forecast, ordered by date and city."""
    columns = [
        "date",
        "city",
        "temp_avg",
        "aqi_simplified",
        "health_alert",
        "allergy_risk",
        "outdoor_score",
    ]
    return reports.preview(forecast_combined(spark, data_dir), rollups.DAY_KEY, columns)


def geohash_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scored forecast by geohash cell at three precision levels."""
    return reports.area_rollup(forecast_combined(spark, data_dir))


def breakpoint_aqi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakpoint-based PM2.5 AQI and its category alongside the simplified AQI.

    The simplified AQI is capped at 100, so it cannot distinguish unhealthy days from hazardous ones.
    """
    return reports.with_breakpoint_index(air_quality_daily(spark, data_dir))


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecast updates that raised or lowered the alert for a city and day.

    Each snapshot is scored separately to show how early alerts were issued and how stable they were.
    """
    return alerts.find_alert_revisions(
        score_hourly_feeds(*_read_forecast_feeds(spark, data_dir), per_snapshot=True)
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive alert days for each city."""
    return alerts.find_alert_streaks(forecast_combined(spark, data_dir))


def _read_forecast_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "forecast"), read_dataset(
        spark, data_dir, "air_quality"
    )

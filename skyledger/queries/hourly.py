"""Hourly time series deduplicated to the latest snapshot: observations, the outlook, and forecast verification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import observations, outlook, verification
from skyledger.operators.settling import get_latest_hours
from skyledger.queries import daily
from skyledger.schemas import AIR_MEASURES, WEATHER_MEASURES
from skyledger.sources.datasets import read_dataset


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid observation per city, hour and measure.

    The most recent archive days are initially null and revised later, so the latest valid value takes precedence.
    """
    return get_latest_hours(read_dataset(spark, data_dir, "historical"))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's temperature history, with the request parameters to backfill each one."""
    return observations.find_temperature_gaps(
        _read_latest_observations(spark, data_dir, "temperature_2m")
    )


def plan_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan archive requests of at most 31 days each to backfill all gaps."""
    return observations.build_backfill_requests(observation_gaps(spark, data_dir))


def fill_observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly temperature series per city, interpolating short gaps and flagging long ones."""
    return observations.fill_temperature_gaps(
        _read_latest_observations(spark, data_dir, "temperature_2m")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours with a constant observed temperature.

    Real temperatures fluctuate, so these runs suggest a stuck sensor.
    """
    return observations.detect_stuck_temperatures(
        _read_latest_observations(spark, data_dir, "temperature_2m")
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed temperatures that are outliers for their city and hour of day."""
    return observations.detect_temperature_anomalies(
        _read_latest_observations(spark, data_dir, "temperature_2m")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rain events with their duration and their total and peak precipitation."""
    return observations.sessionize_rain_events(
        _read_latest_observations(spark, data_dir, "precipitation")
    )


def climate_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's observed weather by week, month and year."""
    return observations.summarize_by_period(
        _read_latest_observations(spark, data_dir, *WEATHER_MEASURES)
    )


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to archived temperatures by observation age.

    The age at which values stabilize determines the lookback window that requests need.
    """
    return verification.summarize_revisions_by_age(
        read_dataset(spark, data_dir, "historical")
    )


def current_hourly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather and air quality forecast for each city and hour."""
    return _read_hourly_outlook(spark, data_dir, by_city=False)


def current_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day using only the latest forecast.

    Each hour's precipitation is counted once, whereas the gold table counts it once per snapshot.
    """
    return outlook.build_daily_outlook(_read_hourly_outlook(spark, data_dir))


def pooling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily precipitation, score and alert between pooled snapshots and the latest forecast."""
    return outlook.compare_with_pooled(
        current_daily_outlook(spark, data_dir), daily.forecast_combined(spark, data_dir)
    )


def best_outdoor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour window with the highest outdoor score per city and day."""
    return outlook.find_best_outdoor_windows(
        _read_hourly_outlook(spark, data_dir, ["pm2_5"])
    )


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's weather measures with PM2.5 at lags of 0, 3 and 6 hours."""
    return outlook.compute_pollution_correlations(
        _read_hourly_outlook(spark, data_dir, ["pm2_5"])
    )


def rolling_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour particulate matter means and 8-hour carbon monoxide means."""
    hourly_df = get_latest_hours(
        read_dataset(spark, data_dir, "air_quality"), AIR_MEASURES, by_city=True
    )
    return outlook.compute_rolling_pollution(hourly_df)


def forecast_observation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hourly forecasts of every snapshot to the corresponding observations."""
    return _read_verification_pairs(spark, data_dir, WEATHER_MEASURES)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias and error by city, measure and lead time in days."""
    return verification.compute_errors_by_lead(
        _read_verification_pairs(spark, data_dir, WEATHER_MEASURES)
    )


def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rain forecast hits, misses and false alarms by lead time and precipitation threshold."""
    return verification.compute_rain_skill(
        _read_verification_pairs(spark, data_dir, ["precipitation"])
    )


def forecast_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of successive temperature forecasts for the same hour.

    A larger spread indicates greater forecast uncertainty.
    """
    return verification.compute_temperature_spread(
        read_dataset(spark, data_dir, "forecast")
    )


def _read_latest_observations(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return get_latest_hours(
        read_dataset(spark, data_dir, "historical"), measures, by_city=True
    )


def _read_hourly_outlook(
    spark: SparkSession,
    data_dir: str,
    pollutants: Sequence[str] = AIR_MEASURES,
    by_city: bool = True,
) -> DataFrame:
    forecast_df, air_quality_df = (
        read_dataset(spark, data_dir, name) for name in ("forecast", "air_quality")
    )
    return outlook.build_hourly_outlook(
        forecast_df, air_quality_df, pollutants, by_city
    )


def _read_verification_pairs(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    forecast_df, historical_df = (
        read_dataset(spark, data_dir, name) for name in ("forecast", "historical")
    )
    return verification.pair_with_observations(forecast_df, historical_df, measures)

"""Queries on weather stations and spatial relationships between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import alerts, neighbours, polling, stations, trilateration
from skyledger.operators.observations import aggregate_daily_observations
from skyledger.operators.settling import get_latest_hours
from skyledger.queries import daily, hourly
from skyledger.sources.datasets import read_dataset


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name history with validity periods (SCD Type 2)."""
    return stations.build_name_history(
        read_dataset(spark, data_dir, "nearest_stations")
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count and nearest station from each catalogue city's latest station list."""
    return stations.compute_city_coverage(
        read_dataset(spark, data_dir, "nearest_stations"),
        _read_catalogue(spark, data_dir),
    )


def station_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into connected components linked by shared stations.

    Cities in one group share errors and outages, so they cannot validate each other independently.
    """
    return stations.group_cities_by_shared_stations(
        read_dataset(spark, data_dir, "nearest_stations")
    )


def locate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station positions by trilateration from at least three polled points.

    The station lists contain distances but no coordinates.
    """
    return trilateration.estimate_positions(
        read_dataset(spark, data_dir, "nearest_stations")
    )


def nearby_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's 50 nearest neighbours within 100 km."""
    return neighbours.find_nearest_cities(_read_catalogue(spark, data_dir))


def interpolate_unpolled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, air quality and health alert from neighbours for cities without a forecast."""
    outlook = hourly.current_daily_outlook(spark, data_dir)
    return neighbours.interpolate_outlook(nearby_cities(spark, data_dir), outlook)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily temperature with the median of its neighbours and flag outliers.

    Nearby cities have similar weather, so an outlier suggests incorrect coordinates or a faulty time series.
    """
    hours = get_latest_hours(
        read_dataset(spark, data_dir, "historical"), ["temperature_2m"], by_city=True
    )
    return neighbours.check_against_neighbours(
        aggregate_daily_observations(hours), _read_catalogue(spark, data_dir)
    )


def alert_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alert days connected across nearby cities and consecutive dates into regional pollution events."""
    return alerts.find_regional_events(
        daily.forecast_combined(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def thin_polling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select well-spaced cities to poll so that every city is within 25 km of a polled city."""
    return polling.choose_polled_cities(_read_catalogue(spark, data_dir))


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "locations")

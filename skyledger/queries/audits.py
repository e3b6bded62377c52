"""Data quality audits and approximate statistics for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.lake.tables import BRONZE, HOURLY_BRONZE
from skyledger.operators import profiling, quality, sketches
from skyledger.queries.workspace import apply_to_extracts
from skyledger.sources.datasets import read_dataset


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing value count of every column in the four raw tables."""
    return apply_to_extracts(spark, data_dir, BRONZE, profiling.profile_columns)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid timestamps, missing hours, duplicate hours and empty rows in each hourly snapshot.

    A truncated or duplicated snapshot silently biases the roll-ups that aggregate across snapshots.
    """
    return apply_to_extracts(spark, data_dir, HOURLY_BRONZE, quality.audit_snapshots)


def unfinished_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that stopped before all four feeds were stored, and the feed to resume each from."""
    return quality.find_incomplete_runs(
        {spec.name: read_dataset(spark, data_dir, spec.name) for spec in BRONZE}
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot cadence and the latest snapshot's lag in days, per raw table and city.

    A city that is no longer polled keeps its rows in gold, so nothing else shows that they are stale.
    """
    return apply_to_extracts(spark, data_dir, BRONZE, quality.snapshot_freshness)


def grid_point_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of forecast grid cells for each requested point.

    When the API switches to another cell, the city's daily rows split in two. This history explains those splits.
    """
    return quality.build_grid_cell_history(read_dataset(spark, data_dir, "forecast"))


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each pollutant per city."""
    return sketches.compute_city_quantiles(read_dataset(spark, data_dir, "air_quality"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct city and city-hour counts of each hourly table per day, per month and overall.

    The number of rows per city-hour indicates how much the snapshots overlap.
    """
    return apply_to_extracts(spark, data_dir, HOURLY_BRONZE, sketches.distinct_coverage)


def measure_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between consecutive retrieval dates.

    A unit change or a broken feed shows as a jump towards 1, even if every individual value is plausible.
    """
    return apply_to_extracts(
        spark, data_dir, HOURLY_BRONZE, sketches.distribution_drift
    )

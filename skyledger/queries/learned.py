"""Queries that fit a model, persist it, and load it again for scoring.

Predictive models train only on the hours before `cutoff`, so later hours can serve as a holdout set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.lake.tables import HOURLY_BRONZE
from skyledger.models import (
    climate_types,
    fine_particles,
    rain_probability,
    snapshot_anomalies,
    temperature_bias,
)
from skyledger.operators.settling import HOUR_KEY, get_latest_hours
from skyledger.operators.verification import pair_with_observations
from skyledger.queries.workspace import apply_to_extracts, create_scratch_lake
from skyledger.schemas import AIR_MEASURES, TIMESTAMP
from skyledger.scratch import materialize
from skyledger.sources.datasets import read_dataset

DEFAULT_CUTOFF = "2024-03-02"

_FORECAST_KEY = ("city", "date_retrieved", "hour_start")


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Apply per-city bias correction to temperature forecasts retrieved on or after the cutoff."""
    lake = create_scratch_lake(spark)
    train_df, test_df = _split_pairs(spark, data_dir, "temperature_2m", cutoff)
    temperature_bias.fit(lake, train_df)
    corrected = temperature_bias.correct_bias(lake, test_df)
    return corrected.select(
        *_FORECAST_KEY, "forecast_temp", "observed_temp", "corrected_temp"
    )


def rain_probability_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the hourly probability of rain for forecasts retrieved on or after the cutoff."""
    lake = create_scratch_lake(spark)
    train_df, test_df = _split_pairs(spark, data_dir, "precipitation", cutoff)
    rain_probability.fit(lake, train_df)
    was_wet = (F.col("observed_precipitation") > 0).alias("was_wet")
    predictions = rain_probability.predict(lake, test_df)
    return predictions.select(
        *_FORECAST_KEY, "forecast_precipitation", was_wet, "probability"
    )


def impute_missing_pm25(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate PM2.5 from the other pollutants for hours where it is missing and hours on or after the cutoff."""
    lake = create_scratch_lake(spark)
    latest_hours = get_latest_hours(
        read_dataset(spark, data_dir, "air_quality"), AIR_MEASURES
    )
    hours = materialize(
        latest_hours.dropna(subset=list(fine_particles.PREDICTORS)).drop("snapshots"),
        "hours",
    )
    is_training = _is_before(cutoff) & F.col("pm2_5").isNotNull()
    fine_particles.fit(lake, hours.filter(is_training))
    return fine_particles.estimate_pm2_5(lake, hours.filter(~is_training)).select(
        *HOUR_KEY, "pm2_5", "estimated_pm2_5"
    )


def cluster_city_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's observed climate features and assign it to one of five clusters."""
    lake = create_scratch_lake(spark)
    hours = get_latest_hours(read_dataset(spark, data_dir, "historical"), by_city=True)
    city_features = materialize(climate_types.compute_city_features(hours), "climates")
    climate_types.fit(lake, city_features)
    return climate_types.assign_clusters(lake, city_features)


def detect_anomalous_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hourly snapshots by anomaly score and report the most anomalous feature of each."""
    lake = create_scratch_lake(spark)
    extracted_features = apply_to_extracts(
        spark, data_dir, HOURLY_BRONZE, snapshot_anomalies.snapshot_features
    )
    features = materialize(extracted_features, "features")
    snapshot_anomalies.fit(lake, features)
    return snapshot_anomalies.rank_by_anomaly_score(lake, features)


def _split_pairs(
    spark: SparkSession, data_dir: str, measure: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split one measure's forecast-observation pairs into training and test sets.

    The training set holds the hours before the cutoff; the test set holds forecasts retrieved on or after it.
    """
    forecast, historical = (
        read_dataset(spark, data_dir, name) for name in ("forecast", "historical")
    )
    is_test = F.col("date_retrieved") >= cutoff
    pairs = pair_with_observations(
        forecast, historical, [measure], keep_unobserved=True
    )
    filtered_pairs = materialize(pairs.filter(_is_before(cutoff) | is_test), "pairs")
    return filtered_pairs.filter(_is_before(cutoff)), filtered_pairs.filter(is_test)


def _is_before(cutoff: str) -> Column:
    return F.col("hour_start") < F.lit(cutoff).cast(TIMESTAMP)

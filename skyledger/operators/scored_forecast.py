"""Silver to gold: join daily weather and air quality to derive alerts, allergy risk and an outdoor score."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.scoring import allergy_risk, health_alert, outdoor_score
from skyledger.operators.rollups import (
    DAY_KEY,
    aggregate_daily_air_quality,
    daily_weather,
    select_latest_cells,
)


def with_scores(daily: DataFrame) -> DataFrame:
    """Add `health_alert`, `allergy_risk` and `outdoor_score` to daily weather and air quality metrics."""
    return daily.withColumns(_score_columns())


def combine_forecast(
    weather: DataFrame, air: DataFrame, key: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Inner join the daily tables on `key` and add scores. Location and retrieval date come from `weather`."""
    air_metrics = air.select(*key, "pm10_avg", "pm2_5_avg", "co_avg", "aqi_simplified")
    return with_scores(weather.join(air_metrics, list(key))).selectExpr(
        *schemas.SCORED_FORECAST.names
    )


def compute_aqi_and_score(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return `aqi_simplified` for every day in `air`, with `outdoor_score` where `weather` has a matching row."""
    joined = air.join(
        weather.withColumn("has_weather", F.lit(True)), list(DAY_KEY), "left"
    )
    score = F.when(F.col("has_weather"), _score_columns()["outdoor_score"])
    return joined.select(*DAY_KEY, "aqi_simplified", score.alias("outdoor_score"))


def score_hourly_feeds(
    forecast: DataFrame, air_quality: DataFrame, per_snapshot: bool = False
) -> DataFrame:
    """Build gold rows directly from the two bronze feeds, either across all snapshots or per snapshot."""
    key = (*DAY_KEY, "date_retrieved") if per_snapshot else DAY_KEY
    weather = select_latest_cells(daily_weather(forecast, per_snapshot), key)
    air = select_latest_cells(
        aggregate_daily_air_quality(air_quality, per_snapshot), key
    )
    return combine_forecast(weather, air, key)


@cache
def _score_columns() -> dict[str, Column]:
    aqi = F.col("aqi_simplified")
    temperature = F.col("temp_avg")
    wind = F.col("avg_windspeed")
    return {
        "health_alert": health_alert(aqi, temperature),
        "allergy_risk": allergy_risk(F.col("pm10_avg"), F.col("pm2_5_avg"), wind),
        "outdoor_score": outdoor_score(
            aqi, temperature, F.col("total_precipitation"), wind
        ),
    }

"""Reports over the gold table and the silver roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_or_zero
from skyledger.functions.scoring import (
    SERIOUS_ALERTS,
    SERIOUS_ALLERGY_RISKS,
    severity_to_alert,
    alert_severity,
    breakpoint_aqi,
)
from skyledger.functions.thresholds import at_least, round_half_even
from skyledger.operators.selection import Cities, select_cities


def filter_alert_days(gold: DataFrame) -> DataFrame:
    """Return the gold rows with a high or moderate health alert."""
    return gold.filter(F.col("health_alert").isin(*SERIOUS_ALERTS))


def alert_day_list(gold: DataFrame) -> DataFrame:
    """List alert days with the mean temperature and AQI that determine the alert."""
    return filter_alert_days(gold).select(
        "date", "city", "temp_avg", "aqi_simplified", "health_alert"
    )


def allergy_day_list(gold: DataFrame) -> DataFrame:
    """List days with a high or moderate allergy risk, along with the metrics that determine it."""
    return gold.filter(F.col("allergy_risk").isin(*SERIOUS_ALLERGY_RISKS)).select(
        "date", "city", "allergy_risk", "pm10_avg", "pm2_5_avg", "avg_windspeed"
    )


def best_days(gold: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` days by outdoor score across all cities, breaking ties by ascending date, then city."""
    sort_order = [F.desc("outdoor_score"), F.asc("date"), F.asc("city")]
    top_days = (
        gold.orderBy(*sort_order)
        .limit(count)
        .filter(F.col("outdoor_score").isNotNull())
    )
    return top_days.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
        "date",
        "city",
        "outdoor_score",
        "temp_avg",
        "aqi_simplified",
        "total_precipitation",
        "health_alert",
    )


def compare_cities(gold: DataFrame) -> DataFrame:
    """Compute each city's mean temperature, AQI and outdoor score and its total precipitation, to two decimals."""
    return gold.groupBy("city").agg(
        round_half_even(F.avg("temp_avg")).alias("avg_temp"),
        round_half_even(F.avg("aqi_simplified")).alias("avg_aqi"),
        round_half_even(F.avg("outdoor_score")).alias("avg_outdoor_score"),
        round_half_even(sum_or_zero("total_precipitation")).alias(
            "total_precipitation"
        ),
    )


def count_labels(
    days: DataFrame, kinds: Sequence[str] = ("health_alert", "allergy_risk")
) -> DataFrame:
    """Count days per label for each column in `kinds` and rank the labels by descending frequency."""
    rank_window = Window.partitionBy("label_kind").orderBy(F.desc("day_count"), "label")
    return (
        days.unpivot([], list(kinds), "label_kind", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("label_kind", "label")
        .agg(F.count("*").alias("day_count"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def hours_of_profile(
    profile: DataFrame, cities: Cities = None, first: int = 6, last: int = 12
) -> DataFrame:
    """Return the temperature profile for hours `first` to `last` inclusive, defaulting to the morning."""
    selected_hours = select_cities(profile, cities).filter(
        F.col("hour").between(first, last)
    )
    return selected_hours.select(
        "hour", "city", "temp_min", "temp_max", "temp_avg", "days_count"
    )


def preview(
    df: DataFrame,
    sort_key: Sequence[str],
    columns: Sequence[str] = ("*",),
    count: int = 10,
) -> DataFrame:
    """Return the first `count` rows, ordered by `sort_key` so that the preview is deterministic."""
    return df.orderBy(*sort_key).limit(count).select(*columns)


def area_rollup(gold: DataFrame, cell_lengths: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """Aggregate the scored forecast by date and geohash prefix, for each prefix length in `cell_lengths`."""
    return (
        gold.withColumn("cell_length", F.explode(F.lit(list(cell_lengths))))
        .groupBy("date", F.left("geohash", "cell_length").alias("cell"), "cell_length")
        .agg(
            F.count("*").alias("city_count"),
            F.count_if(F.col("health_alert").isin(*SERIOUS_ALERTS)).alias(
                "alert_cities"
            ),
            F.avg("temp_avg").alias("avg_temp"),
            F.avg("aqi_simplified").alias("avg_aqi"),
            F.avg("outdoor_score").alias("avg_outdoor_score"),
            severity_to_alert(F.max(alert_severity(F.col("health_alert")))).alias(
                "worst_alert"
            ),
        )
    )


def with_breakpoint_index(daily_air: DataFrame) -> DataFrame:
    """Return the breakpoint PM2.5 AQI alongside the simplified AQI for days with a non-negative PM2.5 mean."""
    return (
        daily_air.filter(at_least(F.col("pm2_5_avg"), 0))
        .withColumn("graded", breakpoint_aqi(F.col("pm2_5_avg")))
        .select(
            "date",
            "city",
            "geohash",
            "pm2_5_avg",
            "aqi_simplified",
            "graded.aqi",
            "graded.category",
        )
    )

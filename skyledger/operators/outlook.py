"""Outlooks built from the latest forecasts, deduplicated so that each hour counts once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_or_zero
from skyledger.functions.scoring import outdoor_score, simplified_aqi
from skyledger.functions.thresholds import READING_TOLERANCE, clamp
from skyledger.functions.times import format_date, hour_number
from skyledger.operators.grouping import top_n_per_key
from skyledger.operators.scored_forecast import with_scores
from skyledger.operators.settling import (
    HOUR_KEY,
    resolve_latest_versions,
    build_version_blocks,
)
from skyledger.schemas import AIR_MEASURES, WEATHER_MEASURES

# Output column -> (pollutant, trailing window length in hours, minimum number of non-null values).
ROLLING_MEANS = {
    "pm10_24h": ("pm10", 24, 18),
    "pm2_5_24h": ("pm2_5", 24, 18),
    "co_8h": ("carbon_monoxide", 8, 6),
}


def build_hourly_outlook(
    forecast: DataFrame,
    air_quality: DataFrame,
    pollutants: Sequence[str] = AIR_MEASURES,
    by_city: bool = False,
) -> DataFrame:
    """Combine the latest weather and pollutant values per hour. Resolving both feeds together avoids a join."""
    versions = build_version_blocks(forecast, WEATHER_MEASURES).unionByName(
        build_version_blocks(air_quality, pollutants), allowMissingColumns=True
    )
    return resolve_latest_versions(
        versions, [*WEATHER_MEASURES, *pollutants], by_city
    ).drop("snapshots")


def build_daily_outlook(hourly: DataFrame) -> DataFrame:
    """Aggregate an hourly outlook by day and score the days that have both weather and pollutant values."""
    daily = hourly.groupBy("city", F.col("hour_start").cast("date").alias("date")).agg(
        F.avg("temperature_2m").alias("temp_avg"),
        sum_or_zero("precipitation").alias("total_precipitation"),
        F.avg("windspeed_10m").alias("avg_windspeed"),
        F.avg("pm10").alias("pm10_avg"),
        F.avg("pm2_5").alias("pm2_5_avg"),
        simplified_aqi(F.avg("pm2_5")).alias("aqi_simplified"),
        F.least(
            F.count(F.coalesce(*WEATHER_MEASURES)), F.count(F.coalesce(*AIR_MEASURES))
        ).alias("covered"),
    )
    return with_scores(daily.filter(F.col("covered") > 0).drop("covered"))


def compare_with_pooled(daily_outlook: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare a daily outlook's precipitation, score and alert with the gold table, which pools all snapshots."""

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "city",
            format_date(F.col("date")).alias("date"),
            F.col("total_precipitation").alias(f"{prefix}_precipitation"),
            F.col("outdoor_score").alias(f"{prefix}_score"),
            F.col("health_alert").alias(f"{prefix}_alert"),
        )

    joined = select_metrics(gold, "pooled").join(
        select_metrics(daily_outlook, "newest"), ["city", "date"]
    )
    return joined.withColumn(
        "alert_differs", F.col("pooled_alert") != F.col("newest_alert")
    )


def find_best_outdoor_windows(hourly: DataFrame, window_hours: int = 3) -> DataFrame:
    """Find the `window_hours` consecutive hours with the highest outdoor score per city and day (earliest on ties)."""
    complete_hours = _with_hour_number(
        hourly.dropna(subset=[*WEATHER_MEASURES, "pm2_5"])
    ).withColumn("date", F.col("hour_start").cast("date"))
    window = _hour_range_window(0, window_hours - 1, "date")
    candidates = complete_hours.select(
        "city",
        "date",
        F.col("hour_start").alias("window_start"),
        F.count("*").over(window).alias("hour_count"),
        F.avg("temperature_2m").over(window).alias("temp_avg"),
        F.sum("precipitation").over(window).alias("total_precipitation"),
        F.avg("windspeed_10m").over(window).alias("wind"),
        F.avg("pm2_5").over(window).alias("pm2_5"),
    ).filter(F.col("hour_count") == window_hours)
    scored = candidates.withColumn(
        "aqi_simplified", simplified_aqi(F.col("pm2_5"))
    ).withColumn(
        "outdoor_score",
        outdoor_score(
            F.col("aqi_simplified"),
            F.col("temp_avg"),
            F.col("total_precipitation"),
            F.col("wind"),
        ),
    )
    return top_n_per_key(
        scored, ["city", "date"], [F.desc("outdoor_score"), "window_start"], 1
    ).select(
        "city",
        "date",
        "window_start",
        "outdoor_score",
        "temp_avg",
        "total_precipitation",
        "aqi_simplified",
    )


def compute_rolling_pollution(hourly: DataFrame) -> DataFrame:
    """Compute `ROLLING_MEANS` of deduplicated pollutant values. Windows span clock hours, so gaps never extend them."""
    means = []
    for name, (pollutant, window_hours, min_count) in ROLLING_MEANS.items():
        window = _hour_range_window(1 - window_hours, 0)
        means.append(
            F.when(
                F.count(pollutant).over(window) >= min_count,
                F.avg(pollutant).over(window),
            ).alias(name)
        )
    return _with_hour_number(hourly).select(*HOUR_KEY, *means)


def compute_pollution_correlations(
    hourly: DataFrame, lags: Sequence[int] = (0, 3, 6), min_pairs: int = 24
) -> DataFrame:
    """Compute the per-city Pearson correlation of each weather measure with PM2.5 `lags` clock hours later."""
    lead_structs = (
        F.struct(
            F.lit(lag).alias("lag_hours"),
            F.max("pm2_5").over(_hour_range_window(lag, lag)).alias("later_pm2_5"),
        )
        for lag in lags
    )
    correlations = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col("lag_hours"),
            *_pearson(F.col(measure), F.col("later_pm2_5")),
        )
        for measure in WEATHER_MEASURES
    )
    return (
        _with_hour_number(hourly)
        .withColumn("later", F.array(*lead_structs))
        .select("city", *WEATHER_MEASURES, F.inline("later"))
        .filter(F.col("later_pm2_5").isNotNull())
        .groupBy("city", "lag_hours")
        .agg(F.array(*correlations).alias("results"))
        .select("city", F.inline("results"))
        .filter(F.col("pair_count") >= min_pairs)
    )


def _pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """Return aggregates for the non-null pair count and the correlation, which is null if either column is constant."""
    x = F.when(b.isNotNull(), a)
    y = F.when(a.isNotNull(), b)
    both_vary = F.least(F.max(x) - F.min(x), F.max(y) - F.min(y)) >= READING_TOLERANCE
    # The built-in `corr` raises on a constant column in ANSI mode.
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.count(x).alias("pair_count"), F.when(
        both_vary, clamp(coefficient, -1.0, 1.0)
    ).alias("correlation")


def _with_hour_number(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("hour", hour_number(F.col("hour_start")))


def _hour_range_window(start: int, end: int, *partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy("city", *partition_cols)
        .orderBy("hour")
        .rangeBetween(start, end)
    )

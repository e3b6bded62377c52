"""Forecast accuracy metrics, and revision statistics across forecast and archive snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.thresholds import (
    READING_TOLERANCE,
    TOLERANCE,
    at_least,
    zero_if_under,
)
from skyledger.functions.times import format_date
from skyledger.operators.settling import (
    BLOCK_KEY,
    HOUR_KEY,
    explode_blocks,
    get_latest_blocks,
    build_version_history,
    build_version_blocks,
)
from skyledger.schemas import WEATHER_MEASURES

# Maps each measure to its suffix in the paired `forecast_` and `observed_` columns.
SHORT_NAMES = {
    "temperature_2m": "temp",
    "precipitation": "precipitation",
    "windspeed_10m": "wind",
}

RAIN_THRESHOLDS_MM = (0.1, 1.0, 2.5)


def pair_with_observations(
    forecast: DataFrame,
    historical: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    keep_unobserved: bool = False,
) -> DataFrame:
    """Join each snapshot's hourly forecasts, from its retrieval date onward, to the latest archived observations."""
    forecast_blocks = build_version_blocks(forecast, measures).alias("forecast")
    observed_blocks = get_latest_blocks(
        build_version_blocks(historical, measures), measures
    ).alias("observed")
    blocks = forecast_blocks.join(
        observed_blocks, list(BLOCK_KEY), "left" if keep_unobserved else "inner"
    )
    forecast_cols, observed_cols = (
        {f"{side}_{SHORT_NAMES[name]}": f"{side}.{name}" for name in measures}
        for side in ("forecast", "observed")
    )
    pairs = (
        explode_blocks(blocks, forecast_cols | observed_cols, "retrieved")
        .select(
            "city",
            format_date(F.col("retrieved")).alias("date_retrieved"),
            "hour_start",
            F.datediff(F.col("hour_start").cast("date"), "retrieved").alias(
                "lead_days"
            ),
            *forecast_cols,
            *observed_cols,
        )
        .filter(F.col("lead_days") >= 0)
        .dropna("all", subset=list(forecast_cols))
    )
    return pairs if keep_unobserved else pairs.dropna("all", subset=list(observed_cols))


def compute_errors_by_lead(pairs: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per city, lead time and measure."""

    def build_error_metrics(measure: str, suffix: str) -> Column:
        error = zero_if_under(
            F.col(f"forecast_{suffix}") - F.col(f"observed_{suffix}"), TOLERANCE
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(error).alias("pair_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    return (
        pairs.groupBy("city", "lead_days")
        .agg(
            F.array(
                *(build_error_metrics(*names) for names in SHORT_NAMES.items())
            ).alias("errors")
        )
        .select("city", "lead_days", F.inline("errors"))
        .filter(F.col("pair_count") > 0)
    )


def compute_rain_skill(
    pairs: DataFrame, thresholds_mm: Sequence[float] = RAIN_THRESHOLDS_MM
) -> DataFrame:
    """Compute the hourly rain contingency table and skill scores per lead time and threshold."""
    rain_forecast = at_least(F.col("forecast_precipitation"), F.col("threshold_mm"))
    rain_observed = at_least(F.col("observed_precipitation"), F.col("threshold_mm"))
    counts = (
        pairs.dropna(subset=["forecast_precipitation", "observed_precipitation"])
        .withColumn(
            "threshold_mm",
            F.explode(F.lit([float(threshold) for threshold in thresholds_mm])),
        )
        .groupBy("lead_days", "threshold_mm")
        .agg(
            F.count_if(rain_forecast & rain_observed).alias("hits"),
            F.count_if(~rain_forecast & rain_observed).alias("misses"),
            F.count_if(rain_forecast & ~rain_observed).alias("false_alarms"),
            F.count_if(~rain_forecast & ~rain_observed).alias("correct_negatives"),
        )
    )
    hits = F.col("hits")
    misses = F.col("misses")
    false_alarms = F.col("false_alarms")
    return counts.withColumns(
        {
            "detection_rate": F.try_divide(hits, hits + misses),
            "false_alarm_ratio": F.try_divide(false_alarms, hits + false_alarms),
            "threat_score": F.try_divide(hits, hits + misses + false_alarms),
        }
    )


def compute_temperature_spread(forecast: DataFrame) -> DataFrame:
    """Compute the temperature spread across versions for each hour that was forecast more than once."""
    spread = F.max("temperature_2m") - F.min("temperature_2m")
    return (
        _temperature_changes(forecast)
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("temperature_2m", "retrieved").alias("first_temp"),
            F.max_by("temperature_2m", "retrieved").alias("last_temp"),
            zero_if_under(spread, READING_TOLERANCE).alias("spread"),
            zero_if_under(F.max("change"), READING_TOLERANCE).alias("largest_jump"),
        )
        .filter(F.col("versions") > 1)
    )


def summarize_revisions_by_age(historical: DataFrame) -> DataFrame:
    """Summarise the frequency and size of archived temperature revisions per city and age in days."""
    change = F.when(F.col("change") > READING_TOLERANCE, F.col("change")).otherwise(0.0)
    return (
        _temperature_changes(historical)
        .filter(F.col("change").isNotNull())
        .groupBy(
            "city",
            F.datediff("retrieved", F.col("hour_start").cast("date")).alias("age_days"),
        )
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(change > 0).alias("revised"),
            F.avg(change).alias("mean_abs_change"),
            F.max(change).alias("max_abs_change"),
        )
    )


def _temperature_changes(hourly: DataFrame) -> DataFrame:
    """Return each version of an hour's temperature with its absolute `change` from the previous version."""
    versions = build_version_history(hourly, "temperature_2m")
    return versions.withColumn(
        "change", F.abs(F.col("temperature_2m") - F.col("previous"))
    )

"""Time series operations on observed weather. Hourly input must be deduplicated to one row per city and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.measures import sum_or_zero
from skyledger.functions.thresholds import (
    READING_TOLERANCE,
    TOLERANCE,
    above,
    at_least,
    below,
)
from skyledger.functions.times import to_epoch_days, from_hour_number, hour_number
from skyledger.operators.grouping import with_run_id

PERIODS = ("week", "month", "year")

# Long gaps are exploded in chunks of this many hours to keep array sizes bounded.
_HOURS_PER_STEP = 4096


def find_temperature_gaps(hourly: DataFrame) -> DataFrame:
    """Find runs of hours with no temperature, along with the request parameters to backfill each one."""
    gaps = (
        _non_null_temperatures(hourly)
        .withColumn("next_hour", F.lead("hour").over(_city_hour_window()))
        .filter(F.col("next_hour") > F.col("hour") + 1)
        .select(
            "city",
            from_hour_number(F.col("hour") + 1).alias("gap_start"),
            from_hour_number(F.col("next_hour") - 1).alias("gap_end"),
            (F.col("next_hour") - F.col("hour") - 1).alias("hours_missing"),
        )
        .withColumn("end_date", F.col("gap_end").cast("date"))
    )
    return gaps.withColumn(
        "lookback_window_days", F.datediff("end_date", F.col("gap_start").cast("date"))
    )


def build_backfill_requests(gaps: DataFrame, days_per_request: int = 31) -> DataFrame:
    """Batch all gaps from `find_temperature_gaps` into non-overlapping archive requests for consecutive days."""
    day = F.col("day")
    day_window = Window.partitionBy("city").orderBy("day")
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    hours_missing = (
        F.least(hour_number(gap_end), day * 24 + 23)
        - F.greatest(hour_number(gap_start), day * 24)
        + 1
    )
    gap_days = gaps.withColumn(
        "day", F.explode(F.sequence(to_epoch_days(gap_start), to_epoch_days(gap_end)))
    )
    run_start = F.max(F.when(F.col("starts_run"), day)).over(day_window)
    return (
        gap_days.withColumn(
            "starts_run", F.coalesce(day > F.lag(day).over(day_window) + 1, F.lit(True))
        )
        .withColumn("first_day", day - (day - run_start) % days_per_request)
        .groupBy("city", "first_day")
        .agg(
            F.date_from_unix_date(F.max(day)).alias("end_date"),
            (F.max(day) - F.col("first_day")).alias("lookback_window_days"),
            F.sum(hours_missing).alias("hours_missing"),
        )
        .drop("first_day")
    )


def fill_temperature_gaps(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return every hour from a city's first temperature to its last, labelled `observed`, `interpolated` or `missing`.

    Gaps of up to `max_gap_hours` are linearly interpolated; longer gaps stay null.
    """
    temperature = F.col("temperature_2m")
    span = F.col("span")
    offset = F.col("offset")
    intervals = _non_null_temperatures(hourly).withColumns(
        {
            "span": F.coalesce(
                F.lead("hour").over(_city_hour_window()) - F.col("hour"), F.lit(1)
            ),
            "rise": F.lead(temperature).over(_city_hour_window()) - temperature,
        }
    )
    resampled = intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), span - 1, F.lit(_HOURS_PER_STEP)))
    ).withColumn(
        "offset",
        F.explode(F.sequence(offset, F.least(offset + _HOURS_PER_STEP, span) - 1)),
    )
    is_observed = offset == 0
    can_interpolate = span - 1 <= max_gap_hours
    interpolated = temperature + F.col("rise") * offset / span
    return resampled.select(
        "city",
        from_hour_number(F.col("hour") + offset).alias("hour_start"),
        F.when(is_observed, temperature)
        .when(can_interpolate, interpolated)
        .alias("temperature_2m"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("quality"),
    )


def detect_stuck_temperatures(hourly: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with an unchanged temperature."""
    is_consecutive = F.col("hour") - F.lag("hour").over(_city_hour_window()) == 1
    is_unchanged = (
        F.abs(
            F.col("temperature_2m") - F.lag("temperature_2m").over(_city_hour_window())
        )
        <= READING_TOLERANCE
    )
    return (
        with_run_id(
            _non_null_temperatures(hourly),
            _city_hour_window(),
            is_consecutive & is_unchanged,
        )
        .groupBy("city", "run")
        .agg(
            F.min("hour_start").alias("run_start"),
            F.max("hour_start").alias("run_end"),
            F.count("*").alias("hour_count"),
            F.min_by("temperature_2m", "hour").alias("temperature_2m"),
        )
        .filter(F.col("hour_count") >= min_hours)
        .drop("run")
    )


def detect_temperature_anomalies(
    hourly: DataFrame, z_threshold: float = 2.0, min_days: int = 7
) -> DataFrame:
    """Find temperatures whose absolute z-score for their city and hour of day exceeds `z_threshold`."""
    baseline_window = Window.partitionBy("city", F.hour("hour_start"))
    scored = (
        _non_null_temperatures(hourly)
        .select(
            "city",
            "hour_start",
            "temperature_2m",
            F.avg("temperature_2m").over(baseline_window).alias("usual_temp"),
            F.stddev_samp("temperature_2m").over(baseline_window).alias("usual_std"),
            F.count("*").over(baseline_window).alias("days"),
        )
        .filter((F.col("days") >= min_days) & (F.col("usual_std") >= READING_TOLERANCE))
        .withColumn(
            "z_score",
            F.try_divide(F.col("temperature_2m") - F.col("usual_temp"), "usual_std"),
        )
    )
    return scored.filter(F.abs("z_score") >= z_threshold + READING_TOLERANCE / 2).drop(
        "days"
    )


def sessionize_rain_events(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Group wet hours into events. A new event starts when the previous wet hour began over `max_gap_hours` earlier."""
    wet_hours = hourly.filter(F.col("precipitation") > 0).withColumn(
        "hour", hour_number(F.col("hour_start"))
    )
    return (
        with_run_id(
            wet_hours,
            _city_hour_window(),
            F.col("hour") - F.lag("hour").over(_city_hour_window()) <= max_gap_hours,
        )
        .groupBy("city", "run")
        .agg(
            F.min("hour_start").alias("event_start"),
            F.max("hour_start").alias("event_end"),
            F.count("*").alias("wet_hours"),
            F.sum("precipitation").alias("total_precipitation"),
            F.max("precipitation").alias("peak_precipitation"),
        )
        .drop("run")
    )


def aggregate_daily_observations(hourly: DataFrame) -> DataFrame:
    """Compute temperature min, max, mean and count per city and date, plus total precipitation if available."""
    precipitation_aggs = (
        [sum_or_zero("precipitation").alias("total_precipitation")]
        if "precipitation" in hourly.columns
        else []
    )
    return hourly.groupBy("city", F.col("hour_start").cast("date").alias("date")).agg(
        F.min("temperature_2m").alias("temp_min"),
        F.max("temperature_2m").alias("temp_max"),
        F.avg("temperature_2m").alias("temp_avg"),
        F.count("temperature_2m").alias("temp_hours"),
        *precipitation_aggs,
    )


def summarize_by_period(hourly: DataFrame) -> DataFrame:
    """Aggregate each city's weather by week (from Monday), month and year, with counts of wet, frost and hot days."""
    periods = (
        F.struct(
            F.lit(name).alias("period"), F.trunc("date", name).alias("period_start")
        )
        for name in PERIODS
    )
    return (
        aggregate_daily_observations(hourly)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("city", "period", "period_start")
        .agg(
            F.count("*").alias("days_count"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
            F.try_divide(
                F.sum(F.col("temp_avg") * F.col("temp_hours")), F.sum("temp_hours")
            ).alias("temp_avg"),
            F.sum("total_precipitation").alias("total_precipitation"),
            F.count_if(at_least(F.col("total_precipitation"), 1)).alias("wet_days"),
            F.count_if(below(F.col("temp_min"), 0)).alias("frost_days"),
            F.count_if(above(F.col("temp_max"), 30)).alias("hot_days"),
        )
    )


def degree_days(daily_weather: DataFrame, base: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days relative to `base`, with year-to-date totals."""
    ytd_window = Window.partitionBy("city", F.substring("date", 1, 4)).orderBy("date")
    temp_diff = F.col("temp_avg") - base
    daily_degrees = daily_weather.filter(F.col("temp_avg").isNotNull()).select(
        "date",
        "city",
        F.when(temp_diff <= -TOLERANCE, -temp_diff)
        .otherwise(0.0)
        .alias("heating_degrees"),
        F.when(temp_diff >= TOLERANCE, temp_diff)
        .otherwise(0.0)
        .alias("cooling_degrees"),
    )
    return daily_degrees.withColumns(
        {
            f"{kind}_to_date": F.sum(f"{kind}_degrees").over(ytd_window)
            for kind in ("heating", "cooling")
        }
    )


def _non_null_temperatures(hourly: DataFrame) -> DataFrame:
    return hourly.filter(F.col("temperature_2m").isNotNull()).withColumn(
        "hour", hour_number(F.col("hour_start"))
    )


def _city_hour_window() -> WindowSpec:
    return Window.partitionBy("city").orderBy("hour")

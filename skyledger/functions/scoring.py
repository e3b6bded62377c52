"""Air-quality indices, alerts and the outdoor score.

Comparisons with null are treated as false, so missing weather data never triggers an alert or a score penalty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.thresholds import (
    TOLERANCE,
    above,
    at_least,
    below,
    floor_with_tolerance,
)

# Health alert levels in ascending severity, followed by the levels that require action.
ALERT_LEVELS = ("GOOD", "LOW_ALERT", "MODERATE_ALERT", "HIGH_ALERT")
SERIOUS_ALERTS = ("MODERATE_ALERT", "HIGH_ALERT")
SERIOUS_ALLERGY_RISKS = ("MODERATE", "HIGH")

# Daily mean PM2.5, in micrograms per cubic metre, at which the simplified AQI reaches 100.
PM2_5_LIMIT = 25.0

# US EPA 2012 PM2.5 breakpoints: (min concentration, max concentration, min AQI, max AQI, category).
PM2_5_BANDS = (
    (0.0, 12.0, 0, 50, "GOOD"),
    (12.1, 35.4, 51, 100, "MODERATE"),
    (35.5, 55.4, 101, 150, "UNHEALTHY_SENSITIVE"),
    (55.5, 150.4, 151, 200, "UNHEALTHY"),
    (150.5, 250.4, 201, 300, "VERY_UNHEALTHY"),
    (250.5, 350.4, 301, 400, "HAZARDOUS"),
    (350.5, 500.4, 401, 500, "HAZARDOUS"),
)


def simplified_aqi(pm2_5: Column) -> Column:
    """Return mean PM2.5 as a percentage of `PM2_5_LIMIT`, capped at 100. Null or NaN input yields null."""
    return F.when(
        pm2_5.isNotNull() & ~F.isnan(pm2_5),
        F.least(pm2_5 / PM2_5_LIMIT * 100, F.lit(100.0)),
    )


def breakpoint_aqi(pm2_5: Column) -> Column:
    """Return the piecewise linear PM2.5 AQI as a struct of `aqi` and `category`; null for missing or negative input."""
    tenths = F.floor((F.least(pm2_5, F.lit(PM2_5_BANDS[-1][1])) + TOLERANCE) * 10)
    aqi_expr = F.when(pm2_5.isNull() | F.isnan(pm2_5) | below(pm2_5, 0), None)
    for low, high, aqi_low, aqi_high, category in PM2_5_BANDS:
        low_tenths = round(low * 10)
        high_tenths = round(high * 10)
        interpolated = (tenths - low_tenths) * (aqi_high - aqi_low) / (
            high_tenths - low_tenths
        ) + aqi_low
        aqi_struct = F.struct(
            floor_with_tolerance(interpolated + 0.5).cast("int").alias("aqi"),
            F.lit(category).alias("category"),
        )
        aqi_expr = aqi_expr.when(tenths <= high_tenths, aqi_struct)
    return aqi_expr


def health_alert(aqi: Column, temperature: Column) -> Column:
    """Return one of `ALERT_LEVELS`. Heat or cold escalates a pollution alert; extremes alone trigger a low alert."""
    is_polluted = at_least(aqi, 50)
    return (
        F.when(at_least(aqi, 75), "HIGH_ALERT")
        .when(is_polluted & _is_out_of_range(temperature, 10, 30), "MODERATE_ALERT")
        .when(is_polluted | _is_out_of_range(temperature, 5, 35), "LOW_ALERT")
        .otherwise("GOOD")
    )


def alert_severity(alert: Column) -> Column:
    """Return the alert's 1-based position in `ALERT_LEVELS`."""
    return F.array_position(F.lit(list(ALERT_LEVELS)), alert).cast("int")


def severity_to_alert(severity: Column) -> Column:
    """Return the alert level for a 1-based severity. Inverse of `alert_severity`."""
    return F.element_at(F.lit(list(ALERT_LEVELS)), severity)


def allergy_risk(pm10: Column, pm2_5: Column, wind: Column) -> Column:
    """Classify allergy risk as LOW, MODERATE or HIGH. PM10 only contributes in windy conditions; PM2.5 always does."""
    return (
        F.when(above(pm10, 50) & above(wind, 20), "HIGH")
        .when(above(pm2_5, 15) | (above(pm10, 30) & above(wind, 10)), "MODERATE")
        .otherwise("LOW")
    )


def outdoor_score(
    aqi: Column, temperature: Column, rain: Column, wind: Column
) -> Column:
    """Score outdoor conditions as an integer from 0 (worst) to 100 (ideal), or null if the AQI is null."""
    weather_penalties = (
        F.when(above(temperature, 30), (temperature - 30) * 2),
        F.when(below(temperature, 15), (15 - temperature) * 1.5),
        F.when(above(rain, 0), F.least(rain * 10, F.lit(20.0))),
        F.when(above(wind, 30), wind - 30),
    )
    total_penalty = sum(
        (penalty.otherwise(0.0) for penalty in weather_penalties), aqi * 0.5
    )
    return F.when(
        aqi.isNotNull(),
        floor_with_tolerance(
            F.greatest(F.least(100 - total_penalty, F.lit(100.0)), F.lit(0.0))
        ),
    )


def _is_out_of_range(value: Column, low: float, high: float) -> Column:
    return below(value, low) | above(value, high)
